"""The prefix trie against a plain search over all beginnings, on chat turns made up for the test."""

import hashlib
import random

import pytest

from starload.llm.prefix_trie import ZFastTrie, handle_depth, prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, key int, depth int"


def beginnings(conversations):
    """Expected rows from {id: [(role, text), ...]}, with members listed for every beginning."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        rows.append((min(convs), len(node), parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def made_up_conversations(rng, n):
    found = {0: []}
    for conv in rng.sample(range(1, 10 * n), n):
        start = rng.choice(list(found.values()))
        start = start[: rng.randint(0, len(start))]
        found[conv] = start + [(rng.choice(["user", ""]), rng.choice(["", "hi", "é", "so"])) for _ in range(rng.choice([0, 1, 2, 9]))]
    return found


@pytest.mark.parametrize("batch", [200_000, 7])
def test_trie_matches_all_beginnings(spark, batch):
    conversations = made_up_conversations(random.Random(batch), 120)
    conversations |= {5000 + i: [("user", "the same")] * 3 for i in range(40)}
    rows = [(c, d if d else None, r or None, t or None, 1, 2) for c, turns in conversations.items() for d, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", 1, 2))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), ids, batch).collect()
    assert sorted((tuple(r) for r in got), key=repr) == beginnings(conversations)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_conversation(spark):
    rows = [(c, d, "user", str(d), 1, 2) for c in (1, 2) for d in range(3000 * c)]
    got = {r["depth"]: r for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 6001 and got[3000]["n_convs"] == 2 and got[3001]["n_convs"] == 1
    assert got[0]["saved_tokens"] == sum(len(str(d)) for d in range(3000)) and got[0]["n_leaves"] == 1


def test_exit_nodes_are_found_by_handles():
    """Inserted one by one in any order, every beginning is counted as often as it occurs."""
    rng = random.Random(2)
    for _ in range(200):
        trie, counts = ZFastTrie(), {}
        for conv in range(rng.randint(1, 40)):
            word = "".join(rng.choices("ab", k=rng.randint(0, 20)))
            path = [word[:d].encode() for d in range(len(word) + 1)]
            trie.insert(path, [0] * len(path), conv)
            for key in path:
                counts[key] = counts.get(key, 0) + 1
        assert {row[0]: row[4] for row in trie.expand()} == counts


def test_handles():
    for low in range(40):
        for high in range(low + 1, 60):
            assert handle_depth(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)
