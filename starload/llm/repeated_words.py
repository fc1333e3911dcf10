"""Remove passages of words that an earlier text, or the same text, already holds.

Runs of `WINDOW` words are the edges of a de Bruijn graph whose nodes are the
shorter runs they share. Where a path has no branches its edges always occur
together, so it is compacted to one row and compared as a whole; only where paths
branch are single edges compared. The places of the first occurrence decide which
copy stays.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.llm.repeats import Search, find_repeats
from starload.llm.text import encode, hash_words, map_rows, split_words

WINDOW = 20
NODE = 6


def word_symbols(text: str | None) -> np.ndarray:
    return hash_words(split_words(encode(text)))


def cover(spans: list[dict] | None, width: int, n: int) -> np.ndarray:
    """Which of n symbols lie in a window that starts in one of the spans."""
    edges = np.zeros(n + 1, np.int64)
    for span in spans or ():
        edges[min(span["start"], n)] += 1
        edges[min(span["start"] + span["windows"] + width - 1, n)] -= 1
    return np.cumsum(edges[:n]) > 0


def with_spans(docs: DataFrame, repeats: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, text, spans) for every text; texts without repeats have null spans."""
    spans = repeats.groupBy(id_column).agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    return docs.select(F.col(id_column), F.col(text_column)).join(spans, id_column, "left")


def remove_repeated_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Kept text of every document, with the words it had and lost.

    A word goes when a run of `WINDOW` words around it starts earlier too, in a
    document with a smaller id or further up in the same one. Kept words are joined
    by single spaces. Null and empty texts keep nothing and lose nothing.
    """
    search = Search(WINDOW, NODE, word_symbols)
    schema = StructType().add(id_column, docs.schema[id_column].dataType)
    schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")

    def rows(key, text, spans):
        words = split_words(encode(text))
        gone = cover(spans, WINDOW, len(words))
        kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
        yield key, len(words), int(gone.sum()), kept.decode("utf-8", "surrogatepass")

    repeats = find_repeats(docs, search, True, id_column, text_column)
    return map_rows(with_spans(docs, repeats, id_column, text_column), [id_column, text_column, "spans"], rows, schema)
