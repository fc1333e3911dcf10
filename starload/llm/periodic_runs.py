"""Find and collapse passages that repeat back to back, such as a phrase said ten times over.

Words are appended one at a time. Every completed block of 1, 2, 4, ... words keeps a
catcher: when its words come again at a distance that suits its size, a stretch with
that period may have begun. The comparison of the stretch with itself is carried back
to where it starts, and is settled when two periods are complete: that is a square.
From then on each appended word either extends the run or ends it, so all squares of
one stretch merge into a single run.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Hashable, Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starload.llm.text import encode, map_rows, split_words

TIMES = 4
SHORTEST = 6
RUNS = ArrayType(StructType().add("start", "long").add("length", "long").add("period", "long"))


def agreeing(words: array, a: int, b: int) -> int:
    """How many words just before places a and b are the same, for a < b."""
    n, step = 0, 1
    same = lambda: n + step <= a and words[a - n - step : a - n] == words[b - n - step : b - n]
    while same():
        n, step = n + step, 2 * step
    while step := step // 2:
        if same():
            n += step
    return n


def find_runs(words: Iterable[Hashable], times: int = TIMES, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    A run is a stretch that its neighbouring words do not extend, in which words one
    period apart are equal. The period is the smallest possible one and fits `times`
    times (two at least); the stretch has `shortest` words or more.
    """
    numbers: dict[Hashable, int] = {}
    text = array("q")
    blocks: list = [text, []]  # by level k: a number for every completed block of 2**k words, equal for equal words
    pairs: list[dict[tuple[int, int], int]] = [{}, {}]  # by level: the numbers of the two halves of a block, and its own
    seen: list[dict[int, int]] = [{}, {}]  # by level: last word of a stretch that equals a completed block, and its number
    squares: dict[int, int] = {}  # periods of the runs that go on here, and where they start
    due: dict[int, set[tuple[int, int]]] = defaultdict(set)  # word that would complete a square: its period and start
    found = []
    before = number = -1  # of the two words before

    def end(period: int, place: int) -> None:
        start = squares.pop(period)
        if place - start >= max(shortest, times * period):
            found.append((start, place - start, period))

    def catch(place: int, period: int) -> None:
        """The words from `place` on came again `period` words later, up to the last word."""
        if period in squares or any(period % p == 0 and start <= place for p, start in squares.items()):
            return
        start = place - agreeing(text, place, place + period)
        if len(text) >= start + 2 * period:
            squares[period] = start
        else:
            due[start + 2 * period - 1].add((period, start))

    for i, word in enumerate(words):
        earlier, before, number = before, number, numbers.setdefault(word, i)
        text.append(number)
        if squares:
            for period in [p for p in squares if text[i - p] != number]:
                end(period, i)
        if due and i in due:
            for period, start in sorted(due.pop(i)):
                if period not in squares and text[start : start + period] == text[start + period :]:
                    catch(start, period)
        if before == number:
            catch(i - 1, 1)
        if earlier == number:
            catch(i - 2, 2)

        level, size, right = 1, 2, pairs[1].get((before, number))
        while right is not None:
            seen[level][i] = right
            first = i - size + 1
            last_block = (first - 2 * size + 1) // size
            for block in (last_block, last_block - 1):
                if block >= 0 and first - block * size <= 4 * size - 2 and blocks[level][block] == right:
                    catch(block * size, first - block * size)
            level, size = level + 1, 2 * size
            right = pairs[level].get((seen[level - 1].get(i - size // 2), right))

        level, done = 0, i + 1
        while not done & 1:
            level, done = level + 1, done >> 1
            if level + 1 == len(blocks):
                blocks.append([]), pairs.append({}), seen.append({})
            halves = blocks[level - 1][-2], blocks[level - 1][-1]
            blocks[level].append(pairs[level].setdefault(halves, len(pairs[level])))
    for period in list(squares):
        end(period, len(text))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse_runs(
    docs: DataFrame, times: int = TIMES, shortest: int = SHORTEST, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The runs of every text, and its words without those that only repeat: (id, runs, collapsed).

    Of each run the first period stays. Kept words are joined by single spaces. Null and
    empty texts have no runs and collapse to an empty text. Each row is judged alone,
    so rows may share an id; other columns are not read. Time grows almost in
    proportion to a text's words and memory with them, also for very long texts.
    """
    schema = StructType().add(id_column, docs.schema[id_column].dataType).add("runs", RUNS).add("collapsed", "string")

    def rows(key, text):
        words = split_words(encode(text))
        runs = find_runs(words, times, shortest)
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        rest = words if kept.all() else [words[i] for i in np.flatnonzero(kept)]
        spans = [{"start": s, "length": n, "period": p} for s, n, p in runs]
        yield key, spans, b" ".join(rest).decode("utf-8", "surrogatepass")

    return map_rows(docs, [id_column, text_column], rows, schema)


def _stronger_first(a, b):
    """Order of runs by exact length / period, then start, then period."""
    more = b["length"] * a["period"] - a["length"] * b["period"]
    by = F.coalesce(*(F.nullif(F.signum(d), F.lit(0.0)) for d in (more, a["start"] - b["start"], a["period"] - b["period"])), F.lit(0.0))
    return by.cast("int")


def summarize_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One compact row per text: how many runs, the one that repeats most often, and checksums.

    `start`, `length`, `period` and `exponent_milli` (1000 * length / period, rounded down)
    are null without runs. Ties go to the smallest start, then period.
    """
    runs = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    best = F.get(F.array_sort("runs", _stronger_first), F.lit(0))
    found = collapse_runs(docs, id_column=id_column, text_column=text_column).select(
        id_column, F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"),
        F.sha2(F.concat_ws("", runs), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    return found.select(
        id_column, "n_runs", "best.start", "best.length", "best.period", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )
