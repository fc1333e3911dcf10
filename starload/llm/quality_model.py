"""Quality classifier: a small convolutional network over bytes, trained and run in numpy.

Every byte has a learned vector. Filters slide over chunks of the text, each chunk
keeps the strongest answer of every filter, and a text is described by the
strongest and the mean answer over all its chunks. A logistic layer turns that
into the probability that the text is good. Chunks overlap by the filter width, so
no place in the text is missed, and long texts need no more memory than short ones.

Training uses a bounded sample of labelled rows on the driver, each with its whole
text; scoring runs where the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload.llm.storage import written
from starload.llm.text import ROWS_AT_ONCE, batch_of, encode

WIDTH = 6
FILTERS = 16
VECTOR = 8
CHUNK = 1024
#: Most labelled texts that the driver trains on, picked by a hash of the id.
TRAINING_ROWS = 2000
#: Most bytes of text in that sample. Texts are taken whole or not at all.
TRAINING_BYTES = 8_000_000
#: Longer texts are not trained on.
LONGEST_EXAMPLE = 1_000_000
CHUNKS_AT_ONCE = 64
EPOCHS = 8
BATCH = 32
RATE = 0.01
GOOD_FROM = 0.3


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def chunks_of(data: bytes) -> np.ndarray:
    """All chunks of a text, one per row; they overlap so that no filter position is lost."""
    step = CHUNK - WIDTH + 1
    n = max(1, -(-(len(data) - WIDTH + 1) // step))
    padded = np.zeros((n - 1) * step + CHUNK, np.uint8)
    padded[: len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


@dataclass
class ByteNetwork:
    vectors: np.ndarray  # 256 x VECTOR
    filters: np.ndarray  # WIDTH x VECTOR x FILTERS
    bias: np.ndarray  # FILTERS
    weights: np.ndarray  # 2 * FILTERS
    offset: np.ndarray  # 1

    @classmethod
    def fresh(cls, seed: int = 7) -> ByteNetwork:
        draw = np.random.default_rng(seed).normal
        return cls(
            draw(0, 0.5, (256, VECTOR)).astype(np.float32), draw(0, 0.2, (WIDTH, VECTOR, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32), draw(0, 0.1, 2 * FILTERS).astype(np.float32), np.zeros(1, np.float32),
        )

    def tables(self) -> np.ndarray:
        """What each byte adds to each filter at each place: the convolution as a lookup."""
        return np.einsum("bv,wvf->wbf", self.vectors, self.filters)

    def strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest answer of every filter in every chunk, and where it occurs; worked out a few chunks at a time."""
        tables = self.tables()
        parts = [self.answers(tables, chunks[i : i + CHUNKS_AT_ONCE]) for i in range(0, len(chunks), CHUNKS_AT_ONCE)]
        return tuple(np.concatenate(x) for x in zip(*parts))

    def answers(self, tables: np.ndarray, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = CHUNK - WIDTH + 1
        answers = tables[0][chunks[:, :n]]
        for place in range(1, WIDTH):
            answers += tables[place][chunks[:, place : place + n]]
        at = answers.argmax(axis=1)
        return np.take_along_axis(answers, at[:, None, :], 1)[:, 0] + self.bias, at

    def combine(self, peaks: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Features of texts from those of their chunks (grouped by owner), and the probabilities."""
        first = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
        active = np.maximum(peaks, 0)
        counts = np.diff(np.r_[first, len(owners)])[:, None]
        features = np.hstack([np.maximum.reduceat(active, first), np.add.reduceat(active, first) / counts])
        return features, sigmoid(features @ self.weights + self.offset)


def train(texts: list[bytes], labels: np.ndarray) -> ByteNetwork:
    """Fit by Adam on the log loss, with both classes weighted alike."""
    net, rng = ByteNetwork.fresh(), np.random.default_rng(11)
    names = ("vectors", "filters", "bias", "weights", "offset")
    first, second = ({k: np.zeros_like(getattr(net, k)) for k in names} for _ in range(2))
    pieces = [chunks_of(data) for data in texts]
    share = labels.mean()
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for begin in range(0, len(order), BATCH):
            rows = order[begin : begin + BATCH]
            step += 1
            for name, slope in slopes(net, [pieces[i] for i in rows], labels[rows], share).items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.001 * (slope * slope - second[name])
                change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
                setattr(net, name, (getattr(net, name) - RATE * change).astype(np.float32))
    return net


def slopes(net: ByteNetwork, pieces: list[np.ndarray], labels: np.ndarray, share: float) -> dict[str, np.ndarray]:
    """Gradients of the weighted log loss for one batch of texts."""
    chunks, owners = np.concatenate(pieces), np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    peaks, at = net.strongest(chunks)
    features, scores = net.combine(peaks, owners)
    weight = np.where(labels == 1, 0.5 / max(share, 1e-6), 0.5 / max(1 - share, 1e-6))
    error = (scores - labels) * weight / len(labels)
    back = error[:, None] * net.weights
    counts = np.bincount(owners)[:, None]
    is_peak = np.maximum(peaks, 0) == features[owners, :FILTERS]
    to_peaks = (back[owners, :FILTERS] * is_peak + (back[:, FILTERS:] / counts)[owners]) * (peaks > 0)
    seen = chunks[np.arange(len(chunks))[:, None, None], at[:, :, None] + np.arange(WIDTH)]  # chunk x filter x place
    vectors = net.vectors[seen]
    to_vectors = np.zeros_like(net.vectors)
    np.add.at(to_vectors, seen, to_peaks[:, :, None, None] * net.filters.transpose(2, 0, 1)[None])
    return {
        "vectors": to_vectors, "filters": np.einsum("cf,cfwv->wvf", to_peaks, vectors), "bias": to_peaks.sum(0),
        "weights": features.T @ error, "offset": error.sum(keepdims=True),
    }


def score_texts(net: ByteNetwork, texts: list[str | None]) -> np.ndarray:
    """Probability of every text."""
    pieces = [chunks_of(encode(t)) for t in texts]
    owners = np.repeat(np.arange(len(texts)), [len(p) for p in pieces])
    return net.combine(net.strongest(np.concatenate(pieces))[0], owners)[1]


def is_held_out(key) -> F.Column:
    """One row in five, by the checksum of its id, is never trained on."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", rows: int = TRAINING_ROWS) -> ByteNetwork:
    """Train on labelled texts outside the held-out fifth, half of them of either class if there are as many.

    At most `rows` texts are taken, in the order of a hash of their ids, until those of a
    class have half of `TRAINING_BYTES`.
    """
    known = labels.where(F.col("quality").isNotNull() & ~is_held_out(F.col(id_column))).select(id_column, "quality")
    picked = None
    for quality in (0, 1):
        own = known.where(F.col("quality") == quality).orderBy(F.xxhash64(id_column), id_column).limit(rows // 2)
        picked = own if picked is None else picked.unionByName(own)
    size = F.octet_length(F.coalesce("text", F.lit(""))).alias("size")
    sample = written(docs.select(id_column, "text", size).join(F.broadcast(picked), id_column).where(F.col("size") <= LONGEST_EXAMPLE), "training-texts")
    before = F.sum("size").over(Window.partitionBy("quality").orderBy(F.xxhash64(id_column), id_column)) - F.col("size")
    taken = sample.select(id_column, "quality", "size").withColumn("before", before).where(F.col("before") < TRAINING_BYTES // 2)
    texts = sample.join(F.broadcast(taken.select(id_column).distinct()), id_column, "left_semi").select("text", "quality")
    pairs = sorted((encode(r.text), r.quality) for r in texts.toLocalIterator())
    if not pairs:
        return ByteNetwork.fresh()
    return train([text for text, _ in pairs], np.array([q for _, q in pairs], np.float32))


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Probability that each text is good, and the verdict at `GOOD_FROM`.

    Null and empty texts are scored as a blank chunk. Without labelled rows the
    network stays untrained and its scores mean nothing. Repeated rows stay
    repeated; other columns are ignored.
    """
    net = fit_quality(docs, labels, id_column)
    schema = StructType().add(id_column, docs.schema[id_column].dataType)
    schema.add("held_out", "boolean").add("score", "double").add("predicted", "integer")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                keys, held_out, texts = (c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns)
                scores = score_texts(net, texts).astype(float).tolist()
                yield batch_of([(k, h, s, int(s >= GOOD_FROM)) for k, h, s in zip(keys, held_out, scores)], arrow)

    return docs.select(id_column, is_held_out(F.col(id_column)).alias("held_out"), "text").mapInArrow(run, schema)
