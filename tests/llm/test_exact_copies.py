"""Copies found with tries against a plain grouping, on texts made up for the test."""

import hashlib
import random
import re

import pytest

from starload.llm.exact_copies import RadixTrie, find_copies, single_spaces

SCHEMA = "doc_id bigint, text string, node int, rows string, kept string"


def expected(rows):
    """(id, keep_id, group_size, text_sha256) of every row, and how many rows stay."""
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(doc_id)
    found = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        found += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(found, key=repr), len(groups)


@pytest.mark.parametrize("trie_bytes", [1 << 20, 50])
def test_copies_match_a_plain_grouping(spark, trie_bytes):
    rng = random.Random(5)
    texts = [None, "", " ", "\n\t", "a", " a", "a ", "a\x0bb", "a b", "ab", "é b", "é  b", "é b", "x" * 300_000, "x" * 300_000 + "y"]
    texts += ["".join(rng.choices("ab ", k=rng.randint(1, 7))) for _ in range(300)]
    rows = [(rng.choice([None, *range(200)]), rng.choice(texts), 1, "x", None) for _ in range(900)]
    rows += [(500, "the same row", 1, "x", None)] * 3
    got = find_copies(spark.createDataFrame(rows, SCHEMA).repartition(5), trie_bytes=trie_bytes).collect()
    wanted, groups = expected(rows)
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got), key=repr) == wanted
    stay = [r for r in got if r["kept"]]
    assert len(stay) == groups and all(r["doc_id"] == r["keep_id"] for r in stay)


def test_empty_table(spark):
    assert find_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_ids_may_be_text(spark):
    rows = spark.createDataFrame([("b", "x"), ("a", "x"), (None, "x")], "url string, body string")
    got = find_copies(rows, "url", "body").collect()
    assert {(r["url"], r["keep_id"], r["kept"]) for r in got} == {("b", "a", False), ("a", "a", True), (None, "a", False)}


def test_trie_gives_back_every_text():
    texts = {b"", b"a", b"ab", b"abc", b"abd", b"b", b"a" * 999, b"a" * 998 + b"b"}
    trie = RadixTrie()
    for text in sorted(texts, key=hash):
        trie.insert(text).add(1, (0,), 0)
        trie.insert(text).add(1, (0,), 0)
    taken = dict(trie.take(1000))
    assert trie.size <= 1000
    taken |= dict(trie.take())
    assert taken.keys() == texts and all(n.rows == 2 for n in taken.values()) and trie.size == 0


def test_white_space_at_the_ends_counts():
    assert [single_spaces(t) for t in (None, "", " \n", " a \t b\r\n")] == [b"", b"", b" ", b" a b "]
