"""Find every repeated window of a fixed number of symbols in a collection of sequences.

Comparing all windows with each other would mean sorting the whole collection.
Instead every window is represented by one short run of symbols inside it, the one
with the smallest hash (its anchor). Equal windows choose the same anchor, and
neighbouring windows mostly share theirs, so a stretch of windows with one anchor
is a single row, a path. The search then has two steps:

1. Paths are compared by content. All windows of a path that occurs twice are repeated.
2. Where different paths share an anchor, some of their windows may still be equal.
   Only there are windows looked at more closely, in smaller pieces down to single
   windows, and only for the first occurrence of each path, because the windows of
   later occurrences are already settled.

Every task first settles the paths that repeat within its own batch of texts and
passes on one of each. A passage found in a third of all texts therefore reaches
the shuffle once per batch, not once per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.storage import written
from starload.llm.text import MULTIPLIER, ROWS_AT_ONCE, hash_windows, mix, to_signed

SECOND_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 1 << 64))


class RangeHash:
    """Hashes of any ranges of one sequence, from running sums of a polynomial."""

    def __init__(self, symbols: np.ndarray, base: np.uint64 = MULTIPLIER):
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers(base, len(symbols)), out=self.sums[1:])
        self.back = powers(inverse(base), len(symbols) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every `width` neighbours, from minima that run up and down fixed blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    down = np.minimum.accumulate(blocks, axis=1).ravel()
    up = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(up[:n], down[width - 1 : width - 1 + n])


@dataclass(frozen=True)
class Search:
    """What counts as a window.

    `width` symbols make a window and `anchor` symbols an anchor. `symbols` turns a
    text into hashes of its symbols. `pieces` lists how many windows are compared at
    once in each closer look; the last must be 1.
    """

    width: int
    anchor: int
    symbols: Callable[[str | None], np.ndarray]
    pieces: tuple[int, ...] = (1,)

    def paths(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """(key, content, first window, windows, anchor place) of every stretch of windows with one anchor."""
        n = len(symbols) - self.width + 1
        if n <= 0:
            return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
        anchors = hash_windows(symbols, self.anchor)
        places = np.uint64(len(anchors).bit_length())
        ranked = (anchors >> places << places) | np.arange(len(anchors), dtype=np.uint64)
        chosen = window_minimum(ranked, self.width - self.anchor + 1) & ((np.uint64(1) << places) - np.uint64(1))
        starts = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        counts = np.diff(np.r_[starts, n])
        at = chosen[starts].astype(np.int64)
        contents = RangeHash(symbols).of(starts, starts + counts + self.width - 1)
        return anchors[at], mix(contents + (at - starts).astype(np.uint64)), starts, counts, at

    def cut(self, symbols: np.ndarray, spans: list[dict], size: int) -> tuple[np.ndarray, ...]:
        """The spans cut into pieces of `size` windows, counted from their anchors.

        Windows of one piece have the middle of their text in common; its hash is
        the key, so only pieces that could hold equal windows meet.
        """
        first, windows, at = (np.array([s[k] for s in spans], np.int64) for k in ("start", "windows", "at"))
        low, high = (first - at) // size, (first + windows - 1 - at) // size
        counts = high - low + 1
        owner = np.repeat(np.arange(len(spans)), counts)
        slot = (low[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * size + at[owner]
        starts, ends = np.maximum(slot, first[owner]), np.minimum(slot + size, (first + windows)[owner])
        ranges = RangeHash(symbols)
        keys = ranges.of(slot + size - 1, slot + self.width)
        contents = ranges.of(starts, ends + self.width - 1)
        if size == 1:  # the key has all of the text: a second hash makes equality certain
            contents = RangeHash(symbols, SECOND_MULTIPLIER).of(starts, ends + self.width - 1)
        return keys, mix(contents + (starts - slot).astype(np.uint64)), starts, ends - starts, at[owner]


ROWS = "key bigint, content bigint, {id} {type}, start bigint, windows int, at bigint, settled boolean"


def settle_batch(found: list[tuple[np.ndarray, ...]], ids: pa.Array, only_later: bool) -> list[pa.Array]:
    """Columns of `ROWS` for one batch of texts, with what repeats inside the batch marked as settled.

    One occurrence of each content, the first by id and place, stays to be compared
    with other batches. The others get a key of their own, so that they spread evenly.
    An occurrence with the id and place of the first, from a repeated row, is not later.
    """
    order_of_id = pa.compute.rank(ids, tiebreaker="dense").to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
    keys, contents, starts, windows, at = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((starts, order_of_id[text], contents, keys))
    again = np.zeros(len(order), bool)
    again[1:] = (keys[order[1:]] == keys[order[:-1]]) & (contents[order[1:]] == contents[order[:-1]])
    settled = again.copy()
    if only_later:
        first = order[np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))]
        settled &= (order_of_id[text[order]] != order_of_id[text[first]]) | (starts[order] != starts[first])
    else:
        settled[:-1] |= again[1:]
    text, keys, contents, starts, windows, at = (c[order] for c in (text, keys, contents, starts, windows, at))
    keys = np.where(again, mix(contents + mix(starts.astype(np.uint64) + mix(text.astype(np.uint64) + keys))), keys)
    return [
        pa.array(to_signed(keys)), pa.array(to_signed(contents)), ids.take(pa.array(text)), pa.array(starts),
        pa.array(windows.astype(np.int32)), pa.array(at), pa.array(settled),
    ]


def find_repeats(
    docs: DataFrame, search: Search, only_later: bool, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Spans of repeated windows: (id, start, windows), where `start` counts symbols of the text.

    With `only_later` the first occurrence of a window (smallest id, then place) is
    not reported; otherwise every occurrence is. Texts that share an id are reported
    together; with `only_later`, rows that occur twice are not later than each other.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = ROWS.format(id="id", type=texts.schema["id"].dataType.simpleString())
    names = [f.split()[0] for f in schema.split(", ")]

    def rows(look: Callable[..., tuple[np.ndarray, ...]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                    columns = (c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns[1:])
                    found += [look(search.symbols(text), *spans) for text, *spans in zip(*columns)]
                if found:
                    yield pa.RecordBatch.from_arrays(settle_batch(found, batch.column(0), only_later), names)

        return run

    occurrences = texts.mapInArrow(rows(search.paths), schema)
    reported = []
    for size in (*search.pieces, None):
        by_key = Window.partitionBy("key")
        in_order = by_key.orderBy("content", "id", "start")
        in_content = Window.partitionBy("key", "content").orderBy("id", "start").rowsBetween(Window.unboundedPreceding, 0)
        moved = ~(F.first("id").over(in_content).eqNullSafe(F.col("id")) & (F.first("start").over(in_content) == F.col("start")))
        same = lambda other: F.coalesce(other.over(in_order) == F.col("content"), F.lit(False))
        judged = written(occurrences.select(
            "id", "start", "windows", "at", "settled", same(F.lag("content")).alias("again"), same(F.lead("content")).alias("earlier"),
            (moved if only_later else F.lit(True)).alias("moved"),
            (F.min("content").over(by_key) != F.max("content").over(by_key)).alias("branches"),
        ).select(
            "id", "start", "windows", "at",
            (F.col("settled") | (F.col("again") & F.col("moved")) | (F.lit(not only_later) & F.col("earlier"))).alias("repeated"),
            (F.col("branches") & ~F.col("again")).alias("open"),
        ).where("repeated or open"), "repeats")
        reported.append(judged.where("repeated").select("id", "start", "windows"))
        if size is None:
            break
        spans = judged.where("open").groupBy("id").agg(F.collect_list(F.struct("start", "windows", "at")).alias("spans"))
        occurrences = texts.join(spans, "id").select("id", "text", "spans").mapInArrow(
            rows(lambda symbols, spans, size=size: search.cut(symbols, spans, size)), schema
        )
    return reduce(DataFrame.unionByName, reported).withColumnRenamed("id", id_column)
