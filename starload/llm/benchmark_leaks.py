"""Find benchmark items inside training documents, also when a few words differ.

An item counts as found when most of its word shingles, weighted by how few items
hold them, stand together in a document. Such a document cannot lack all of the
item's rarest shingles once these weigh more than what may be missing. Only those,
the item's anchors, are indexed. Each place where one occurs is mapped back to where
the item would begin and verified exactly, so no copy is missed, wherever it was edited. Items of a few words
have too few shingles for that and are looked for word by word.

Spark counts once, over the whole benchmark, how many items hold a shingle. Items are
then taken in blocks of bounded size, each applied to all documents; which items share
a block changes no result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload.llm.storage import written
from starload.llm.text import ROWS_AT_ONCE, batch_of, encode, hash_windows, hash_words, map_rows, to_signed

SHINGLE = 5
SIMILARITY = 0.8
#: Items with fewer words count as found only where all of their words follow each other unchanged.
SHORTEST_ITEM = 8
#: A copy may be longer than its item by the item's length divided by this, at either end.
SLACK = 4
#: Documents are read once for every block of items with this many characters.
CHARACTERS_AT_ONCE = 2_000_000
#: Pairs of a place and an item held in memory at a time.
PAIRS_AT_ONCE = 1_000_000
#: Window hashes are looked up by this many leading bits before any exact comparison.
TABLE_BITS = 22
#: Keeps sums of weights that should be equal from differing by rounding.
ROUNDING = 1e-6
PUNCTUATION = bytes.maketrans(*(bytes(x) for x in zip(*((c, 32) for c in b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))))


def plain_words(text: str | None) -> list[bytes]:
    """Words in lower case without ASCII punctuation."""
    return encode((text or "").lower()).translate(PUNCTUATION).split()


@dataclass
class WindowIndex:
    """Hashes of word windows, each with an item and the place of the window in it."""

    hashes: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def build(cls, entries: list[tuple[int, int, int]]) -> WindowIndex:
        entries = sorted(entries)
        hashes = np.array([e[0] for e in entries], np.uint64)
        return cls(hashes, *(np.array([e[k] for e in entries], np.int64) for k in (1, 2)))

    @cached_property
    def known(self) -> np.ndarray:
        return table_of(self.hashes)

    def matches(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(places, items, offsets) of all windows that are listed, in parts of bounded size."""
        places = np.flatnonzero(self.known[windows >> np.uint64(64 - TABLE_BITS)])
        low, high = (np.searchsorted(self.hashes, windows[places], side) for side in ("left", "right"))
        places, low, counts = (x[high > low] for x in (places, low, high - low))
        borders = np.flatnonzero(np.diff(np.cumsum(counts) // PAIRS_AT_ONCE)) + 1
        for part in np.split(np.arange(len(places)), borders):
            n = counts[part]
            entries = np.repeat(low[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
            yield np.repeat(places[part], n), self.items[entries], self.offsets[entries]


def table_of(hashes: np.ndarray) -> np.ndarray:
    """Which leading bits occur among the hashes."""
    known = np.zeros(1 << TABLE_BITS, bool)
    known[hashes >> np.uint64(64 - TABLE_BITS)] = True
    return known


class Items:
    """A block of benchmark items, ready to be looked for.

    `shared` tells how many items of the whole benchmark hold a shingle, for those that
    several hold.
    """

    def __init__(self, rows: list[tuple[object, str | None]], shared: dict[int, int]):
        hashed = [(key, hash_words(plain_words(text))) for key, text in rows]
        self.items = [(key, h) for key, h in hashed if len(h) >= SHORTEST_ITEM]
        windows = [hash_windows(h, SHINGLE).tolist() for _, h in self.items]
        self.shingles = [Counter(w) for w in windows]
        self.holders = {s: shared.get(s, 1) for c in self.shingles for s in c}
        self.known = table_of(np.array(list(self.holders), np.uint64))
        self.sizes = np.array([len(h) for _, h in self.items], np.int64)
        self.totals = [self.weight(c) for c in self.shingles]
        self.needed = np.array([self.fewest(n) for n in range(len(self.items))], np.int64)
        chosen = [self.anchors(n) for n in range(len(self.items))]
        self.index = WindowIndex.build([(s, n, at) for n, w in enumerate(windows) for at, s in enumerate(w) if s in chosen[n]])
        self.short = [(key, h) for key, h in hashed if 0 < len(h) < SHORTEST_ITEM]
        by_length: dict[int, list[tuple[int, int, int]]] = {}
        for number, (_, h) in enumerate(self.short):
            by_length.setdefault(len(h), []).append((int(hash_windows(h, len(h))[0]), number, 0))
        self.short_indexes = {n: WindowIndex.build(entries) for n, entries in by_length.items()}

    def weight(self, counts: Counter) -> float:
        """Shingles that few items hold weigh more."""
        return sum(n / self.holders[s] for s, n in counts.items())

    def anchors(self, item: int) -> set[int]:
        """The item's rarest shingles, as many as no copy can lack together."""
        chosen, weight = set(), 0.0
        for shingle, n in sorted(self.shingles[item].items(), key=lambda x: (self.holders[x[0]], x[0])):
            if weight > (1 - SIMILARITY) * self.totals[item] + ROUNDING:
                break
            chosen.add(shingle)
            weight += n / self.holders[shingle]
        return chosen

    def fewest(self, item: int) -> int:
        """How many shingles a copy has in common with the item at least."""
        weights = np.sort([1 / self.holders[s] for s in self.shingles[item].elements()])[::-1]
        return int(np.searchsorted(np.cumsum(weights), SIMILARITY * self.totals[item] - ROUNDING)) + 1

    def find(self, texts: list[str | None]) -> Iterator[tuple[int, object, float]]:
        """(number of the text, item key, best similarity) for every item found in a text."""
        hashes = [hash_words(plain_words(t)) for t in texts]
        sizes = np.array([len(h) for h in hashes])
        ends, stream, best = np.cumsum(sizes), np.concatenate(hashes), {}
        shingles = hash_windows(stream, SHINGLE)
        known = np.zeros(len(shingles) + 1, np.int64)
        np.cumsum(self.known[shingles >> np.uint64(64 - TABLE_BITS)], out=known[1:])
        for places, items, offsets in self.index.matches(shingles):
            owners = np.searchsorted(ends, places, side="right")
            starts, slack = places - offsets, self.sizes[items] // SLACK
            left = np.maximum(starts - slack, (ends - sizes)[owners])
            right = np.minimum(starts + self.sizes[items] + slack, ends[owners]) - SHINGLE + 1
            possible = (places < right) & (known[np.maximum(right, left)] - known[left] >= self.needed[items])
            found = np.stack([owners, items, left, right])[:, possible]
            for text, item, first, last in np.unique(found, axis=1).T.tolist():
                if best.get((text, item), 0.0) < 1:
                    there = Counter(shingles[first:last].tolist())
                    score = self.weight(self.shingles[item] & there) / self.totals[item]
                    best[text, item] = max(score, best.get((text, item), 0.0))
        for (text, item), score in sorted(best.items()):
            if score >= SIMILARITY:
                yield text, self.items[item][0], score
        for length, index in self.short_indexes.items():
            whole = set()
            for places, items, _ in index.matches(hash_windows(stream, length)):
                owners = np.searchsorted(ends, places, side="right")
                inside = places + length <= ends[owners]
                whole.update(zip(owners[inside].tolist(), items[inside].tolist()))
            for text, item in sorted(whole):
                yield text, self.short[item][0], 1.0


def shingles_of(text: str | None) -> list[int]:
    """The different shingles of an item, as signed integers."""
    return np.unique(to_signed(hash_windows(hash_words(plain_words(text)), SHINGLE))).tolist()


def with_shared_shingles(benchmark: DataFrame, id_column: str) -> DataFrame:
    """Every item with those of its shingles that other items hold too, and by how many."""
    items = written(benchmark.select(F.col(id_column).alias("key"), "text", F.monotonically_increasing_id().alias("row")), "benchmark-items")
    schema = StructType().add("row", "long").add("shingle", "long")
    shingles = map_rows(items, ["row", "text"], lambda row, text: ((row, s) for s in shingles_of(text)), schema)
    holders = shingles.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = shingles.join(holders, "shingle").groupBy("row").agg(F.collect_list(F.struct("shingle", "holders")).alias("shared"))
    return items.join(shared, "row", "left").select("key", "text", "shared")


def item_blocks(benchmark: DataFrame, id_column: str) -> Iterator[Items]:
    rows, shared, size = [], {}, 0
    for key, text, known in with_shared_shingles(benchmark, id_column).toLocalIterator():
        rows.append((key, text))
        shared.update((shingle % (1 << 64), holders) for shingle, holders in known or ())
        size += len(text or "")
        if size >= CHARACTERS_AT_ONCE:
            yield Items(rows, shared)
            rows, shared, size = [], {}, 0
    if rows:
        yield Items(rows, shared)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", item_column: str = "item_id") -> DataFrame:
    """One row for every document and benchmark item found in it, with their similarity.

    Null and empty texts hold no items. Documents without items give no row; an
    item that occurs in the benchmark twice is reported for each of its rows.
    """
    schema = StructType().add(id_column, docs.schema[id_column].dataType)
    schema.add(item_column, benchmark.schema[item_column].dataType).add("similarity", "double")
    arrow = to_arrow_schema(schema)

    def finder(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                    keys, texts = (c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns)
                    yield batch_of([(keys[i], item, score) for i, item, score in items.find(texts)], arrow)

        return run

    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark, item_column):
        found = found.unionByName(docs.select(id_column, "text").mapInArrow(finder(items), schema))
    return found


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """The documents in which no benchmark item is found; rows and columns are otherwise unchanged."""
    for items in item_blocks(benchmark, item_column):

        @F.pandas_udf("boolean")
        def leaked(texts, items=items):
            found = np.zeros(len(texts), bool)
            for start in range(0, len(texts), ROWS_AT_ONCE):
                for number, _, _ in items.find(texts.iloc[start : start + ROWS_AT_ONCE].tolist()):
                    found[start + number] = True
            return texts.__class__(found)

        docs = docs.where(~leaked(text_column))
    return docs
