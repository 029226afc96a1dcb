"""Prefix tree of conversations against a direct count. All turns are made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np

from tensorweave.llm.prefix_trie import prefix_trie


def brute_force(chats):
    """Rows of all nodes from each conversation's list of (role, text)."""
    members = {}
    for conv, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {p: sum(len(q) == len(p) + 1 and q[: len(p)] == p for q in members) for p in members}
    rows = []
    for path, ids in members.items():
        under = [q for q in members if q[: len(path)] == path]
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in under if q)
        ends = ",".join(str(c) for c in sorted(ids) if len(chats[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        leaves = sum(not children[q] for q in under)
        rows.append((min(ids), len(path), parent, len(ids), children[path], leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def table(spark, chats):
    rows = [(c, None if i == 0 else i, r or None, t or None, "clash") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    return spark.createDataFrame([*rows, (None, 1, "user", "no id", "")], "conv_id long, turn int, role string, text string, depth string")


def test_trie_equals_brute_force(spark):
    draw = np.random.default_rng(6)
    texts = ["", "a", "bb", "größe", "😀😀", "user:a"]
    chats = {int(c): [("user" if i % 2 == 0 else "", texts[draw.integers(0, 6)]) for i in range(draw.integers(1, 6))] for c in draw.permutation(400)[:250]}
    chats |= {1000 + i: [("user", "a"), ("", "bb"), ("user", "common")] for i in range(120)} | {-5: [("user", "a")], 900_000: [("user", "a")] * 40}
    turnless = [5000, 5001]
    ids = spark.createDataFrame([(c,) for c in [*turnless, 1000]], "conv_id long")
    want = brute_force(chats | {c: [] for c in turnless})
    for per_tree in (2_000_000, 60):
        got = prefix_trie(table(spark, chats).repartition(4), ids, per_tree).collect()
        assert sorted(map(tuple, got), key=lambda r: r[:2]) == want


def test_trie_of_few_conversations(spark):
    none = table(spark, {})
    assert prefix_trie(none).count() == 0
    only = prefix_trie(none, spark.createDataFrame([(3,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(3, 0, None, 1, 0, 1, 0)]
