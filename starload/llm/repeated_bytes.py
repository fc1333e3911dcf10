"""Remove every passage of bytes that occurs more than once in a collection.

A suffix array would put equal passages next to each other, but sorting or merging
all suffixes costs as much for unique text as for copies. Here only sampled
suffixes are compared: each window of `WINDOW` bytes is represented by an anchor
inside it, chosen by content, and the places where copies begin to differ are
narrowed down piece by piece. The result is the same as from all suffixes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starload.llm.repeated_words import cover, with_spans
from starload.llm.repeats import Search, find_repeats
from starload.llm.text import MULTIPLIER, encode, map_rows, mix

WINDOW = 400
ANCHOR = 32
PIECES = (16, 1)
BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)


def byte_symbols(text: str | None) -> np.ndarray:
    return BYTE_HASHES[np.frombuffer(encode(text), np.uint8)]


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Kept bytes of every document, with the bytes it had, those it lost and in how many runs.

    A byte goes when a string of `WINDOW` bytes around it also starts anywhere else,
    in another document or the same one. Null and empty texts keep and lose nothing.
    """
    search = Search(WINDOW, ANCHOR, byte_symbols, PIECES)
    schema = StructType().add(id_column, docs.schema[id_column].dataType)
    schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")

    def rows(key, text, spans):
        data = encode(text)
        gone = cover(spans, WINDOW, len(data))
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        yield key, len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()

    repeats = find_repeats(docs, search, False, id_column, text_column)
    return map_rows(with_spans(docs, repeats, id_column, text_column), [id_column, text_column, "spans"], rows, schema)
