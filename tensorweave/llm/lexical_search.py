"""Ranked search for the words of each item in all documents, with exact integer scores.

One pass over the documents counts the searched words and packs their places
into shards. The words are then dealt to owners, the rarest words first. A
bundle of found documents and their scores so far travels from owner to owner for
each item and shard; every owner adds what its words contribute. A document is
dropped on the way only once all words still to come cannot lift it to the best
ones, so the final choice is exact.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tensorweave.llm.tables import keep
from tensorweave.session import read_table

# ASCII letters and digits and everything beyond ASCII, as UTF-8 bytes.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
BEST = 10
# Shares of the documents that hold a word, at which the next owner takes over.
OWNER_SHARES = (0.01, 0.1)
# Items, and bytes of their texts, that one pass over the documents looks for.
ITEMS_AT_ONCE = 2_000
ITEM_BYTES = 16_000_000
SHARD_BYTES = 32_000_000
LENGTHS = -1  # in place of a word: the row that holds a shard's document ids and lengths
POSTINGS = "shard long, word int, docs binary, counts binary, n_docs long, n_words long"
BUNDLES = "shard long, item int, docs binary, scores binary"
# A word's contribution is below its weight times this.
MOST_GAIN = 1_000_000


def words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8, of which only A-Z are lower-cased."""
    return WORD.findall((text or "").encode().lower())


class Plan(NamedTuple):
    """What every owner knows of the items; its size is bounded by that of the items."""

    ids: list[int | None]
    weights: np.ndarray
    words: list[list[np.ndarray]]  # by owner and item
    rest: np.ndarray  # by owner and item, what later owners can add at most
    n_docs: int
    n_words: int


def _pack(shard: int, keys: list[int], lengths: list[int], docs: list[int], found: list[int], counts: list[int]) -> pd.DataFrame:
    """Rows of a shard: one per searched word, and one for the documents themselves."""
    found, docs, counts = (np.array(x, np.int32) for x in (found, docs, counts))
    order = np.argsort(found, kind="stable")
    word, start = np.unique(found[order], return_index=True)
    ends = [*start[1:], len(order)] if len(start) else []
    parts = [order[a:b] for a, b in zip(start, ends, strict=True)]
    return pd.DataFrame(
        {
            "shard": shard,
            "word": np.append(word, LENGTHS).astype(np.int32),
            "docs": [*(docs[p].tobytes() for p in parts), np.array(keys, np.int64).tobytes()],
            "counts": [*(counts[p].tobytes() for p in parts), np.array(lengths, np.int64).tobytes()],
            "n_docs": [*map(len, parts), np.count_nonzero(lengths)],
            "n_words": [*(0 for _ in parts), sum(lengths)],
        }
    )


def index_documents(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Where the words in ``numbers`` stand, packed by shard and word."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, shard = shared.value, TaskContext.get().partitionId() << 32
        held, rows = 0, ([], [], [], [], [])
        for batch in batches:
            for key, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
                count = Counter(words(text))
                keys, lengths, at, found, times = rows
                for word in count.keys() & numbers.keys():
                    at.append(len(keys))
                    found.append(numbers[word])
                    times.append(count[word])
                keys.append(key)
                lengths.append(count.total())
                held += len(text or "")
                if held >= SHARD_BYTES:
                    yield _pack(shard, *rows)
                    shard, held, rows = shard + 1, 0, ([], [], [], [], [])
        if rows[0]:
            yield _pack(shard, *rows)

    return docs.mapInPandas(index, POSTINGS)


def _add_owner(plan: Plan, owner: int, best: int, bundles: pd.DataFrame, postings: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Item, documents, their ids and scores in one shard once ``owner`` has added its words."""
    lengths = postings[postings["word"] == LENGTHS].iloc[0]
    keys, length = np.frombuffer(lengths["docs"], np.int64), np.frombuffer(lengths["counts"], np.int64)
    fill = 10 + 90 * length * plan.n_docs // max(1, plan.n_words)
    gains = {}
    for word, docs, counts in zip(postings["word"], postings["docs"], postings["counts"], strict=True):
        if word != LENGTHS:
            at, times = np.frombuffer(docs, np.int32), np.frombuffer(counts, np.int32).astype(np.int64)
            gains[word] = at, plan.weights[word] * (10**9 * times // (1000 * times + 8 * fill[at]))
    carried = {i: (np.frombuffer(d, np.int32), np.frombuffer(s, np.int64)) for i, d, s in zip(bundles["item"], bundles["docs"], bundles["scores"], strict=True)}
    for item, own in enumerate(plan.words[owner]):
        score = np.zeros(len(keys), np.int64)
        if item in carried:
            at, score_so_far = carried[item]
            score[at] = score_so_far
        for at, gain in (gains[w] for w in own.tolist() if w in gains):
            score[at] += gain
        found = np.flatnonzero(score)
        if len(found) > best:
            least = np.partition(score[found], -best)[-best]
            found = found[score[found] + plan.rest[owner, item] >= least]
        if len(found):
            yield item, found.astype(np.int32), keys[found], score[found]


def _search(docs: DataFrame, items: DataFrame, best: int) -> DataFrame:
    """The best documents for a bounded number of items."""
    spark, asked = docs.sparkSession, {}
    for item, text in items.toLocalIterator():
        asked.setdefault(item, set()).update(words(text))
    numbers = {word: i for i, word in enumerate(sorted(set().union(*asked.values())))}
    postings = keep(index_documents(docs, numbers), "postings")
    totals = {r["word"]: r for r in postings.groupBy("word").agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).collect()}
    n_docs, n_words = (totals[LENGTHS]["docs"], totals[LENGTHS]["words"]) if totals else (0, 0)
    held = np.array([totals[i]["docs"] if i in totals else 0 for i in range(len(numbers))], np.int64)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    owner = np.searchsorted(OWNER_SHARES, held / max(1, n_docs))
    own = [np.array(sorted(numbers[w] for w in found), np.int64) for found in asked.values()]
    owned = [[w[owner[w] == o] for w in own] for o in range(len(OWNER_SHARES) + 1)]
    most = np.array([[MOST_GAIN * weights[w].sum() for w in part] for part in owned], np.int64)
    plan = spark.sparkContext.broadcast(Plan(list(asked), weights, owned, most[::-1].cumsum(0)[::-1] - most, n_docs, n_words))
    owners = spark.createDataFrame([(i, int(o)) for i, o in enumerate(owner)] + [(LENGTHS, o) for o in range(len(owned))], "word int, owner int")
    dealt = postings.join(F.broadcast(owners), "word").select("owner", "shard", "word", "docs", "counts")
    bundles = spark.createDataFrame([], BUNDLES)

    def add(o: int):
        def one(carried: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
            rows = [(postings["shard"].iloc[0], i, d.tobytes(), s.tobytes()) for i, d, _, s in _add_owner(plan.value, o, best, carried, postings)]
            return pd.DataFrame(rows, columns=["shard", "item", "docs", "scores"])

        return one

    def choose(carried: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for item, _, keys, score in _add_owner(plan.value, len(OWNER_SHARES), best, carried, postings):
            top = np.lexsort((keys, -score))[:best]
            rows += [(plan.value.ids[item], k, s) for k, s in zip(keys[top].tolist(), score[top].tolist(), strict=True)]
        return pd.DataFrame(rows, columns=["item_id", "doc_id", "score"]).astype({"item_id": "Int64"})

    for o in range(len(owned)):
        pair = bundles.groupBy("shard").cogroup(dealt.where(F.col("owner") == o).drop("owner").groupBy("shard"))
        bundles = pair.applyInPandas(choose, "item_id long, doc_id long, score long") if o == len(OWNER_SHARES) else pair.applyInPandas(add(o), BUNDLES)
    return bundles


def ranked_search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: item_id, rank from 1, doc_id and score.

    Documents without any word of the item, or with a score of 0, are not
    returned, and equal scores go by ascending doc_id. Needs doc_id and text of
    the documents and item_id and text of the items; other columns are ignored.
    Null texts have no words. Documents without an id take no part, repeated ones
    are ranked each. All texts of one item_id, null included, count as one item.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    items = items.select(F.col("item_id").cast("long"), "text")
    n, size = items.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    passes = max(1, -(-n // ITEMS_AT_ONCE), -(-(size or 0) // ITEM_BYTES))
    parts = [items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i) for i in range(passes)]
    found = reduce(DataFrame.unionByName, [_search(docs, part, best) for part in parts])
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to look for leaked test questions."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
