"""Runs of back-to-back repeats against a search over all periods, on words made up for the test."""

import random
from fractions import Fraction

from starload.llm.periodic_runs import collapse_runs, find_runs, summarize_runs


def all_runs(words, times, shortest):
    """Every period tried at every place."""
    n, found = len(words), []
    same = lambda start, end, period: all(words[i] == words[i + period] for i in range(start, end - period))
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(shortest, times * period) and not any(same(start, end, p) for p in range(1, period)):
                found.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(0, 70))]
    if words and rng.random() < 0.6:
        first, period = rng.randrange(len(words)), rng.randint(1, 12)
        words = [w if i < first else words[min(len(words) - 1, first + (i - first) % period)] for i, w in enumerate(words)]
        words[rng.randrange(len(words))] = rng.randrange(7)
    return words


def test_runs_match_a_search_over_all_periods():
    rng = random.Random(7)
    for _ in range(3000):
        words = made_up_words(rng)
        for times, shortest in ((4, 6), (2, 1)):
            assert find_runs(words, times, shortest) == all_runs(words, times, shortest), words


def test_long_texts():
    assert find_runs([0] * 60_000) == [(0, 60_000, 1)]
    assert find_runs(range(60_000)) == []
    assert find_runs((list(range(999)) + [5]) * 5) == [(0, 5000, 1000)]


def test_collapsed_texts(spark):
    texts = [None, "", " \n\t", "a", "a a a a a", "x a a  a a\na a y", "so it goes " * 6 + "so on", "so it goes " * 6 + "so on", "é " * 7]
    rows = spark.createDataFrame([(i % 8, t, [1], 2) for i, t in enumerate(texts)], "doc_id int, text string, runs array<int>, collapsed int")
    got = sorted((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(rows).collect())
    assert got == [
        (0, [], ""), (0, [(0, 7, 1)], "é"), (1, [], ""), (2, [], ""), (3, [], "a"), (4, [], "a a a a a"),
        (5, [(1, 6, 1)], "x a y"), (6, [(0, 19, 3)], "so it goes on"), (7, [(0, 19, 3)], "so it goes on"),
    ]
    assert collapse_runs(rows.limit(0)).collect() == []


def test_summary_names_the_run_that_repeats_most(spark):
    rng = random.Random(3)
    texts = {i: made_up_words(rng) for i in range(200)}
    texts[200] = [1] * 8 + [2, 3] * 8 + [4] * 8
    rows = spark.createDataFrame([(i, " ".join(map(str, w))) for i, w in texts.items()], "doc_id long, text string")
    for r in summarize_runs(rows).collect():
        runs = all_runs(texts[r["doc_id"]], 4, 6)
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None,) * 3)
        milli = 1000 * best[1] // best[2] if runs else None
        assert tuple(r)[1:6] == (len(runs), *best, milli)
