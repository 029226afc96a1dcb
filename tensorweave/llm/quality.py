"""Selection of documents that resemble good text, by importance resampling.

Two generative models, for texts labelled as good and for all texts, give each
hashed n-gram of words and punctuation a probability. The logarithm of their
ratio, summed over a document, is its importance. Adding Gumbel noise and
taking the k highest draws k documents without replacement in proportion to
their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tensorweave.llm.tables import keep
from tensorweave.session import read_table

HASH_BITS = 14
REPEATED = 0  # the n-gram of any word that follows itself
# Good documents on which the target model is fitted at most; the other one covers all documents.
TARGET_DOCS = 20_000
# A document with more n-grams than this has all of them counted, each by a share that adds up to it. Without
# that, a few very long texts shape the models of a small corpus, and good texts in rare languages are dropped.
DOC_WEIGHT = 1_000
# Occurrences added to both models, so that rare n-grams say little.
PRIOR_COUNT = 10
SEED = 11
SPLITS = 1_024
POWERS = np.cumprod(np.concatenate([[1], np.full(255, 0x100000001B3, np.uint64)]).astype(np.uint64))
# Bytes by kind: white space, letters and digits of any script, punctuation.
KIND = np.array([0 if b <= 32 else 1 if chr(b).isalnum() or b >= 128 else 2 for b in range(256)], np.uint8)


def ngram_codes(text: str | None) -> np.ndarray:
    """Hashed single words and word pairs of a text, runs of punctuation being words too."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    kind = KIND[raw]
    starts = np.flatnonzero((kind > 0) & (kind != np.concatenate([[0], kind[:-1]]))) if len(raw) else raw
    if not len(starts):
        return np.zeros(0, np.int64)
    ends = np.concatenate([starts[1:], [len(raw)]])
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, ends - starts)
    coded = (raw[starts[0] :].astype(np.uint64) + np.uint64(1)) * POWERS[place % len(POWERS)]
    coded[kind[starts[0] :] == 0] = 0
    words = np.add.reduceat(coded, starts - starts[0]) * np.uint64(0x9E3779B97F4A7C15)
    pairs = (words[:-1] ^ (words[1:] >> np.uint64(7))) * np.uint64(0xD6E8FEB86659FD93)
    shift = np.uint64(64 - HASH_BITS)
    pairs = np.where(words[:-1] == words[1:], REPEATED, pairs >> shift)
    return np.concatenate([words >> shift, pairs]).astype(np.int64)


def fit_importance(docs: DataFrame, good: DataFrame) -> np.ndarray | None:
    """Logarithm of target over overall probability of each n-gram code.

    ``good`` holds the ``doc_id`` of good documents, of which up to TARGET_DOCS
    are used. Returns None where none of them has text.
    """
    some = good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(TARGET_DOCS)
    marked = docs.select("doc_id", "text").join(F.broadcast(some.withColumn("good", F.lit(True))), "doc_id", "left")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, 1 << HASH_BITS))
        for batch in batches:
            for text, is_good in zip(batch["text"], batch["good"].eq(True), strict=True):
                codes = ngram_codes(text)
                found = np.bincount(codes, minlength=1 << HASH_BITS) * min(1.0, DOC_WEIGHT / max(1, len(codes)))
                totals[0] += found
                if is_good:
                    totals[1] += found
        code = np.flatnonzero(totals[0])
        yield pd.DataFrame({"code": code, "everywhere": totals[0, code], "target": totals[1, code]})

    counts = marked.select("text", "good").mapInPandas(count, "code int, everywhere double, target double")
    counts = counts.groupBy("code").agg(F.sum("everywhere").alias("everywhere"), F.sum("target").alias("target")).toPandas()
    if not counts["target"].sum():
        return None
    expected = counts["everywhere"] * (counts["target"].sum() / counts["everywhere"].sum())
    ratios = np.zeros(1 << HASH_BITS)
    ratios[counts["code"]] = np.log((counts["target"] + PRIOR_COUNT) / (expected + PRIOR_COUNT))
    return ratios


def importance(text: Column, ratios: np.ndarray, spark: SparkSession) -> Column:
    """Sum of the log ratios of a text's n-grams; 0 for a text without words."""
    shared = spark.sparkContext.broadcast(ratios)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value[ngram_codes(t)].sum() for t in texts], dtype=float)

    return of(text)


def gumbel(*keys: str) -> Column:
    """Gumbel noise that depends on a row's keys alone, so a repeated task draws it again."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*keys, F.lit(SEED)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, by counting rows in ever narrower ranges."""
    if k <= 0:
        return float("inf")
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low is not None and low < high:
        width = (high - low) / SPLITS
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(SPLITS - 1))
        found = rows.where(F.col(column).between(low, high)).groupBy(part.alias("part"))
        for row in sorted(found.agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect(), reverse=True):
            low, high = row["low"], row["high"]
            if k <= row["n"]:
                break
            k -= row["n"]
    return float("-inf") if low is None else low


def resample(docs: DataFrame, labels: DataFrame) -> tuple[Column, Column, float]:
    """Importance and draw of a document, and the least draw that is selected.

    As many documents are drawn as are more likely good than not, given their
    importance and the share of good ones among the labels. Documents of equal
    draws are selected together. Without good documents to compare with, every
    document is selected. Null and empty texts have importance 0; rows with
    equal or no ``doc_id`` are drawn each by its own text, with equal noise.
    """
    ratios = fit_importance(docs, labels.where("quality = 1"))
    if ratios is None:
        return F.lit(0.0), F.lit(0.0), 0.0
    weight = importance(F.col("text"), ratios, docs.sparkSession)
    draw = weight + gumbel("doc_id")
    scored = keep(docs.select(weight.alias("weight"), "doc_id").select("weight", (F.col("weight") + gumbel("doc_id")).alias("draw")), "importance")
    share = labels.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    likely = F.col("weight") >= float(np.log((1 - share) / share)) if share < 1 else F.lit(True)
    return weight, draw, kth_largest(scored, "draw", scored.where(likely).count())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document and whether it is drawn into the selection."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weight, _, least = resample(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", weight.alias("importance"))
    return scored.withColumn("draw", F.col("importance") + gumbel("doc_id")).withColumn("selected", F.col("draw") >= least)
