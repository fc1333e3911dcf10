"""Helpers shared by the text operators: words, shingles and row-wise Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows turned into Python objects at a time, so that long texts do not add up.
ROWS_AT_ONCE = 256

#: Size of the batches that a task gives back, by the binary values in them.
BATCH_BYTES = 8 << 20

#: Odd 64-bit multiplier for combining word hashes into window hashes.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def encode(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def split_words(data: bytes) -> list[bytes]:
    """Runs of anything but space, tab, line feed, vertical tab, form feed and carriage return."""
    return data.split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and comparisons of them behave randomly."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One order-dependent hash per run of `width` words; empty when there are fewer."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for offset in range(width):
        out = out * MULTIPLIER + hashes[offset : offset + n]
    return mix(out)


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n items lie in a window of `width` items that begins at a marked start."""
    edges = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(starts)
    edges[at] += 1
    np.subtract.at(edges, np.minimum(at + width, n), 1)
    return np.cumsum(edges[:n]) > 0


def to_signed(values: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the 64-bit integers that Spark stores."""
    return values.view(np.int64)


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([] for _ in schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema
    )


def map_rows(
    df: DataFrame, columns: list[str], function: Callable[..., Iterable[tuple]], schema: StructType
) -> DataFrame:
    """Apply `function(*columns)`, which gives any number of result rows, to every row.

    Only the named columns leave the JVM. Each row is handled alone, so a lost
    task is simply run again.
    """
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                values = zip(*(c.to_pylist() for c in part.columns))
                yield batch_of([row for v in values for row in function(*v)], arrow)

    return df.select(*columns).mapInArrow(run, schema)


def map_table(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: StructType) -> DataFrame:
    """Apply a function to the rows of each partition, which it takes and gives one by one.

    The function may keep state between rows, so their order counts: sort the
    partitions first where it matters.
    """
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE))
        rows, size = [], 0
        for row in function(r for part in parts for r in zip(*(c.to_pylist() for c in part.columns))):
            rows.append(row)
            size += 64 + sum(len(v) for v in row if isinstance(v, bytes))
            if size > BATCH_BYTES:
                yield batch_of(rows, arrow)
                rows, size = [], 0
        yield batch_of(rows, arrow)

    return df.mapInArrow(run, schema)
