"""Ranked word search against a direct count over all documents. All texts are made up for the test."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from tensorweave.llm import lexical_search
from tensorweave.session import ship_package

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(docs, items, best):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    texts = [(key, Counter(WORD.findall((text or "").translate(lower)))) for key, text in docs if key is not None]
    full, total = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts)
    asked, rows = {}, []
    for item, text in items:
        asked.setdefault(item, set()).update(WORD.findall((text or "").translate(lower)))
    for item, words in asked.items():
        scores = []
        for key, count in texts:
            fill, score = 10 + 90 * count.total() * full // max(total, 1), 0
            for word in words & count.keys():
                weight = math.floor(1000 * math.log((2 * full + 2) / (2 * sum(word in c for _, c in texts) + 1)))
                score += weight * (10**9 * count[word] // (1000 * count[word] + 8 * fill))
            if score > 0:
                scores.append((-score, key))
        rows += [(item, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:best])]
    return rows


def order(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is not None, *r[:2]) if r[0] is not None else (False, 0, r[1]))


def test_search_equals_brute_force(spark, monkeypatch):
    ship_package(spark)
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", 2_000)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 16)
    draw = np.random.default_rng(4)
    names = [f"w{i}" for i in range(300)] + ["Größe", "ÉTÉ", "x1_y2"]

    def text(n):
        return " ".join(draw.choice(names, n, p=np.arange(len(names), 0, -1) / sum(range(len(names) + 1))))

    docs = [(i, text(int(draw.integers(1, 60)))) for i in range(400)] + [(1000 + i, "W5 w6, w7!") for i in range(60)]
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, "w1 w2"), (7, "w250 w251"), (3000, "w9 " * 20_000)]
    items = [(i, text(12)) for i in range(20)] + [(50, "w5 W6 w7 w5"), (51, None), (52, "nothing_here"), (None, "w250"), (50, "w8")]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, item_id string").repartition(5)
    asked = spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, doc_id string")
    assert order(lexical_search.ranked_search(table, asked, 7).collect()) == order(brute_force(docs, items, 7))


def test_search_in_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lexical_search.ranked_search(docs, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert lexical_search.ranked_search(some, items).count() == 0
