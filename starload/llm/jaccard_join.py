"""Join documents whose sets of word shingles are almost equal, and name their groups.

Equal sets are one set from the start. Two different sets whose Jaccard similarity
reaches the threshold differ in few shingles. Sort both alike: every shingle that
only one has can come between just one pair of neighbours they share, so among the
first neighbour pairs at least one must be the same in both. These pairs are the
keys of the index lists, and only positions up to that bound are entered; the rest
of every set is skipped. Common shingles are sorted to the end, because lists of
texts that merely share a licence or a menu would be long and useless.

Lists are not compared all against all. First every set is compared with one set of
each of its lists, picked at random. Sets found similar to the same one belong together, whatever they
are to each other, so their answers follow from its answer. What is left are sets in
one list that still belong to different groups. Short lists are compared exactly. In
long ones, families of copies with many edits, each set is described by how it differs
from one center, and only sets with differences in common are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.components import connected_components
from starload.llm.storage import written
from starload.llm.text import MULTIPLIER, ROWS_AT_ONCE, encode, hash_windows, hash_words, mix, split_words, to_signed

SHINGLE = 3
#: Similarity in percent, so that comparisons are exact.
PERCENT = 90
SKETCH_BITS = 1024
#: Longer lists are split by how their sets differ from a common center before sets are paired.
SHORT_LIST = 16
ROWS_COMPARED = 100_000
#: A shingle is common when at least so many of `ROWS_AT_ONCE` different texts hold it.
COMMON_FROM = 4
#: Most common shingles that are sent to all tasks; they only decide an order, never a result.
MOST_COMMON = 200_000
COMMON_BITS = 22


def shingle_set(text: str | None, width: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, one without words none."""
    hashes = hash_words(split_words(encode(text).lower()))
    return np.unique(hash_windows(hashes, max(1, min(width, len(hashes)))))


def set_hash(shingles: np.ndarray) -> int | None:
    """One number for a set; None for the empty set, which is like nothing."""
    if not len(shingles):
        return None
    total = np.sum(mix(shingles * MULTIPLIER), keepdims=True)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0])


def indexed_positions(size: int, percent: int = PERCENT) -> int:
    """How many neighbour pairs of a set must be entered so that every similar set shares one.

    A set of n that shares o of its shingles with one of m has n - o of its own, and
    the other has m - o. At worst each of these n + m - 2o spoils one shared pair, and
    the n - o also take up positions of their own. That is most for small m; a few
    sizes are tried because of rounding.
    """
    smallest = -(-size * percent // 100)
    most = 0
    for other in range(smallest, min(size * 100 // percent, smallest + 8) + 1):
        shared = -(-percent * (size + other) // (100 + percent))
        most = max(most, 2 * (size - shared) + other - shared)
    return most + 1


def index_keys(shingles: np.ndarray, common: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of one set; `common` marks by leading bits which shingles are put last."""
    order = np.argsort(common[shingles >> np.uint64(64 - COMMON_BITS)], kind="stable")
    head = shingles[order[: indexed_positions(len(shingles), percent) + 1]]
    return mix(head[:-1] * MULTIPLIER + head[1:])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def describe(texts: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, set, common) per document; `common` lists shingles that many of its neighbours hold too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                sets = [shingle_set(text, width) for text in part.column(1).to_pylist()]
                hashes = [set_hash(s) for s in sets]
                values, counts = np.unique(np.concatenate(list(dict(zip(hashes, sets)).values())), return_counts=True)
                common = [to_signed(values[counts >= COMMON_FROM]).tolist()] + [None] * (len(sets) - 1)
                columns = [pa.array(map(len, sets), pa.int64()), pa.array(hashes, pa.int64()), pa.array(common, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", "n_shingles", "set", "common"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n_shingles bigint, set bigint, common array<bigint>")


def common_shingles(described: DataFrame) -> np.ndarray:
    """The shingles found common in most places, at most `MOST_COMMON`."""
    counted = described.select(F.explode("common").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"))
    rows = counted.orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).select("shingle").toArrow()
    return rows.column(0).to_numpy().astype(np.int64).view(np.uint64)


def index_entries(texts: DataFrame, common: np.ndarray, width: int, percent: int) -> DataFrame:
    """(key, set) for the indexed positions of every set; equal sets of one batch are entered once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_common = np.zeros(1 << COMMON_BITS, bool)
        is_common[common >> np.uint64(64 - COMMON_BITS)] = True
        for batch in batches:
            seen = set()
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                keys, sets = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
                for text in batch.column(1).slice(start, ROWS_AT_ONCE).to_pylist():
                    shingles = shingle_set(text, width)
                    if len(shingles) > 1 and (name := set_hash(shingles)) not in seen:
                        seen.add(name)
                        keys.append(index_keys(shingles, is_common, percent))
                        sets.append(np.full(len(keys[-1]), name))
                yield pa.RecordBatch.from_arrays([pa.array(to_signed(np.concatenate(keys))), pa.array(np.concatenate(sets))], ["key", "set"])

    return texts.mapInArrow(run, "key bigint, set bigint")


def sketch(shingles: np.ndarray) -> bytes:
    """Parity of the number of shingles at each of `SKETCH_BITS` places.

    A shingle that only one of two sets has changes one bit at most, so the bits in
    which sketches differ are never more than the shingles in which the sets do.
    """
    counts = np.bincount((shingles >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(counts & 1).tobytes()


def sketched(texts: DataFrame, width: int) -> DataFrame:
    """(set, size, sketch, text) for texts that stand for a set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sketches = [], []
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                for text in batch.column(1).slice(start, ROWS_AT_ONCE).to_pylist():
                    shingles = shingle_set(text, width)
                    sizes.append(len(shingles))
                    sketches.append(sketch(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary()), batch.column(1)], ["set", "size", "sketch", "text"]
            )

    return texts.select("set", "text").mapInArrow(run, "set bigint, size bigint, sketch binary, text string")


def both_sides(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """The pairs (a, b) with columns of both sets, named a_... and b_..."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in columns)), side)
    return pairs.select("a", "b", *(f"{side}_{c}" for c in columns for side in ("a", "b")))


def pairs_batch(a: list, b: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def verify(pairs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough.

    Sizes and sketches rule out most others; the texts of the rest are compared.
    """

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n, m = (c.to_numpy() for c in batch.columns[:4])
            left, right = (np.frombuffer(b"".join(c.to_pylist()), np.uint64).reshape(len(n), -1) for c in batch.columns[4:])
            differ = np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)
            most = n + m - 2 * -(-percent * (n + m) // (100 + percent))
            keep = (differ <= most) & (100 * np.minimum(n, m) >= percent * np.maximum(n, m))
            yield pairs_batch(a[keep], b[keep])

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, known = None, None
        for batch in batches:
            kept = []
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                for a, b, left, right in zip(*(c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns)):
                    if b != name:
                        name, known = b, shingle_set(right, width)
                    if similar(shingle_set(left, width), known, percent):
                        kept.append((a, b))
            yield pairs_batch([p[0] for p in kept], [p[1] for p in kept])

    close = both_sides(pairs, sets, "size", "sketch").mapInArrow(possible, "a bigint, b bigint")
    return both_sides(close, sets, "text").mapInArrow(exact, "a bigint, b bigint")


def most_different(size: int, percent: int) -> int:
    """Most shingles that only one of two similar sets can have, when one has `size`."""
    return (100 - percent) * (size + size * 100 // percent) // (100 + percent)


def difference_lists(members: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """(key, set) lists by what sets do not share with the center of their family.

    `members` has a set and a center in each row. Similar sets differ from the same
    center in nearly the same shingles, so they meet among the first few of these;
    sets that merely resemble the center differ from it in other ways and do not.
    Shingles that the center lacks come first, being the rarer ones. Sets close to
    the center might share no difference at all and get one more list.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, center = None, None
        for batch in batches:
            keys, sets = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                for a, b, left, right in zip(*(c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns)):
                    if b != name:
                        name, center = b, shingle_set(right, width)
                    own = shingle_set(left, width)
                    apart = np.concatenate([np.setdiff1d(own, center, True), np.setdiff1d(center, own, True)])
                    most = most_different(len(own), percent)
                    first = apart[: most + 1]
                    first = np.append(first, np.uint64(0)) if len(apart) <= most else first
                    keys.append(mix(first + np.array([b]).view(np.uint64) * MULTIPLIER))
                    sets.append(np.full(len(first), a))
            yield pa.RecordBatch.from_arrays([pa.array(to_signed(np.concatenate(keys))), pa.array(np.concatenate(sets))], ["key", "set"])

    return both_sides(members, sets, "text").mapInArrow(run, "key bigint, set bigint")


def mixed_lists(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Lists whose sets are not all in one group yet, with their lengths."""
    grouped = lists.join(groups.withColumnRenamed("node", "set"), "set", "left").select("key", "set", F.coalesce("root", "set").alias("group"))
    counted = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("length"))
    return grouped.join(counted.where("low != high").select("key", "length"), "key")


def unsettled_pairs(mixed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a list but no group yet, and may be similar by size and sketch.

    Pairs of one group are skipped, and pairs that cannot be similar are never
    written out.
    """

    def pair(entries: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, names, groups, sizes = (entries[c].to_numpy() for c in ("key", "set", "group", "size"))
        sketches = np.frombuffer(b"".join(entries["sketch"].to_pylist()), np.uint64).reshape(len(names), -1)
        left, apart = np.arange(len(names)), 0
        while len(left):  # neighbours in a list, then those two places apart, and so on
            apart += 1
            left = left[left + apart < len(names)]
            left = left[keys[left] == keys[left + apart]]
            for start in range(0, len(left), ROWS_COMPARED):
                a = left[start : start + ROWS_COMPARED]
                a = a[groups[a] != groups[a + apart]]
                both = sizes[a] + sizes[a + apart]
                differ = np.bitwise_count(sketches[a] ^ sketches[a + apart]).sum(axis=1, dtype=np.int64)
                a = a[differ <= both - 2 * -(-percent * both // (100 + percent))]
                yield pairs_batch(np.minimum(names[a], names[a + apart]), np.maximum(names[a], names[a + apart]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            keys = table["key"].to_numpy()
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield from pair(table.slice(0, last))
            rest = table.slice(last)
        if rest is not None:
            yield from pair(rest)

    entries = mixed.join(sets.select("set", "size", "sketch"), "set").select("key", "set", "group", "size", "sketch")
    return entries.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a bigint, b bigint").distinct()


def join_similar(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """Set size and component of every document; the component is named by its smallest id.

    Null texts and texts without words have no shingles and are components of their
    own. Equal texts are always linked. Rows that repeat an id stay repeated.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    described = written(describe(texts, width), "sets")
    entries = written(index_entries(texts, common_shingles(described), width, percent), "entries")
    shared = entries.groupBy("key").agg(F.min("set").alias("first"), F.max("set").alias("last")).where("first != last").select("key")
    lists = written(entries.join(shared, "key").distinct(), "lists")

    holders = described.groupBy("set").agg(F.min("id").alias("id")).join(lists.select("set").distinct(), "set")
    compared = written(sketched(texts.join(holders, "id"), width), "texts")
    heads = lists.groupBy("key").agg(F.min("set").alias("center"), F.min_by("set", F.xxhash64("key", "set")).alias("leader"))
    headed = lists.join(heads, "key").select("set", F.explode(F.array("center", "leader")).alias("head")).where("set != head")
    to_heads = headed.select(F.least("set", "head").alias("a"), F.greatest("set", "head").alias("b")).distinct()
    links = written(verify(to_heads, compared, width, percent), "links")
    groups = connected_components(links)

    mixed = written(mixed_lists(lists, groups), "lists")
    long = mixed.where(F.col("length") > SHORT_LIST)
    members = long.join(heads, "key").select(F.col("set").alias("a"), F.col("center").alias("b")).distinct()
    finer = mixed_lists(written(difference_lists(members, compared, width, percent), "lists"), groups)
    open_lists = mixed.where(F.col("length") <= SHORT_LIST).unionByName(finer)
    pairs = written(unsettled_pairs(open_lists, compared, percent), "pairs")
    groups = connected_components(links.unionByName(written(verify(pairs, compared, width, percent), "links")))

    named = described.where("set is not null").groupBy("set").agg(F.min("id").alias("first")).join(groups.withColumnRenamed("node", "set"), "set", "left")
    named = named.select("set", "first", F.coalesce("root", "set").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    by_set = named.join(smallest, "root").select("set", "component_id")
    return described.join(by_set, "set", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
