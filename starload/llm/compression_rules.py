"""Quality rules: word counts, repetition, and how well a text compresses.

Prose compresses to a fairly steady share of its size. Text that repeats itself
compresses far better, and random strings or encoded data hardly at all. Both
ends are rejected by bands on the zstandard ratio, taken over the whole text
and over fixed chunks, because a long good text can hide a bad stretch and the
other way round. Short texts compress less, so the bands depend on length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.llm.text import covered, encode, map_rows, split_words

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"
WINDOW = 5
CHUNK_BYTES = 4096
LEVEL = 3

#: (texts of at least so many bytes, lowest ratio, highest ratio) of compressed to plain size.
#: From 700 bytes the upper limits lie between prose, also in scripts of many characters, and base64 of random
#: bytes, which nears 0.75 from above. Shorter texts of both kinds compress alike.
BANDS = (
    (0, 0.0, 9.9),
    (200, 0.30, 0.98),
    (700, 0.30, 0.79),
    (1000, 0.28, 0.77),
    (1500, 0.28, 0.74),
    (4000, 0.25, 0.70),
    (16000, 0.20, 0.70),
)
#: A text is also rejected when chunks outside the chunk band make up more than this share of it.
BAD_CHUNK_SHARE = 0.5

SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, ratio double, bad_chunks bigint"
)
#: Place of the verdict in what `judge` returns.
VERDICT = 6


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """How many words lie in a window of `width` words that the text holds at least twice."""
    n = len(words)
    if n <= width:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    key = ids
    for offset in range(1, width):
        joined = key[: n - offset] * len(numbers) + ids[offset:]
        _, key, counts = np.unique(joined, return_inverse=True, return_counts=True)
    return int(covered(counts[key] > 1, width, n).sum())


def duplicate_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [x for x in text.split("\n") if encode(x).strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def band(size: int) -> tuple[float, float]:
    return next((low, high) for least, low, high in reversed(BANDS) if size >= least)


def compression(data: bytes, press: zstandard.ZstdCompressor) -> tuple[float, int, int]:
    """Ratio of the whole text, chunks outside their band, and bytes that only these cover.

    Chunks follow each other; the last ends with the text and so reaches back into the
    one before. Texts shorter than a chunk have none.
    """
    if not data:
        return 0.0, 0, 0
    low, high = band(CHUNK_BYTES)
    bad = bad_bytes = 0
    for start in range(0, len(data), CHUNK_BYTES) if len(data) >= CHUNK_BYTES else ():
        end = min(start + CHUNK_BYTES, len(data))
        if not low <= len(press.compress(data[end - CHUNK_BYTES : end])) / CHUNK_BYTES <= high:
            bad, bad_bytes = bad + 1, bad_bytes + end - start
    return len(press.compress(data)) / len(data), bad, bad_bytes


def judge(text: str | None, press: zstandard.ZstdCompressor) -> tuple:
    """All counts and both verdicts of one text; a null text counts as empty."""
    text = text or ""
    data = encode(text)
    words = split_words(data)
    n, n_repeat = len(words), repeated_words(words)
    blanks = len(data) - len(data.translate(None, WHITE_SPACE))
    base_failed = n < 10 or 100 * n_repeat > 20 * n
    ratio, bad, bad_bytes = compression(data, press)
    low, high = band(len(data))
    good = low <= ratio <= high and bad_bytes <= BAD_CHUNK_SHARE * len(data)
    return (
        n, len(text) - blanks, len(data) - len(data.translate(None, SYMBOLS)), duplicate_lines(text),
        n_repeat, base_failed, good and not base_failed, ratio, bad,
    )


def score_quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts, compression ratio and verdict of every text.

    Null and empty texts have no words and are rejected. Rows are judged alone:
    repeated rows give repeated results, and other columns are ignored.
    """
    key = docs.select(docs[id_column].alias("id")).schema["id"].dataType
    schema = StructType().add(id_column, key)
    for field in StructType.fromDDL(SCHEMA):
        schema.add(field)
    press = {}

    def rows(doc_id, text):
        if not press:
            press["zstd"] = zstandard.ZstdCompressor(level=LEVEL)
        yield (doc_id, *judge(text, press["zstd"]))

    return map_rows(docs, [id_column, text_column], rows, schema)


def keep_good_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows whose text passes; columns are unchanged, null texts go."""
    press = {}

    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        if not press:
            press["zstd"] = zstandard.ZstdCompressor(level=LEVEL)
        return texts.map(lambda text: judge(text, press["zstd"])[VERDICT]).astype(bool)

    return docs.where(passes(text_column))
