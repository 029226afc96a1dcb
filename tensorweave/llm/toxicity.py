"""Toxicity scores from bags of character n-grams.

Every word stands for the n-grams of its letters, so a misspelt or inflected
word shares most of them with the form seen in training. The vectors of a
passage's n-grams are averaged and fed to a linear softmax, and vectors and
softmax are trained together. A document is as toxic as its worst passage, so
a few words in a long text are not averaged away. Training labels name whole
documents: after a first pass over all passages, each round trains on the worst
passage of every document.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tensorweave.session import read_table

GRAMS = (4, 6)
HASH_BITS = 18
DIMENSIONS = 8
PASSAGE_WORDS = 16
# Labelled documents of each class, and characters of their texts, that training uses at most.
SAMPLE_DOCS = 3_000
SAMPLE_CHARS = 24_000_000
WARM_UP_STEPS = 60
ROUNDS = 12
STEPS_PER_ROUND = 10
PASSAGES_PER_STEP = 4_000
RATE = 0.5


def passage_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a text's words, and the passage that each lies in."""
    raw = b" " + " ".join((text or "").lower().split()).encode() + b" " * 8
    chars = np.frombuffer(raw, np.uint8)
    spaces = np.concatenate([[0], np.cumsum(chars == 32)])
    grams, passages = [], []
    for n in GRAMS:
        codes = np.ndarray(len(raw) - 8, "<u8", raw, strides=(1,)) & np.uint64((1 << 8 * n) - 1)
        at = np.arange(len(codes))
        at = at[(spaces[at + n - 1] == spaces[at + 1]) & (spaces[at + 1] < spaces[-1] - 7)]  # within one word and its borders
        grams.append((codes[at] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - HASH_BITS))
        passages.append((spaces[at + 1] - 1) // PASSAGE_WORDS)
    return np.concatenate(grams).astype(np.int64), np.concatenate(passages)


def _means(weights: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(groups, weights, n) / np.maximum(np.bincount(groups, minlength=n), 1)


class ToxicityModel:
    """N-gram vectors with a linear softmax over their mean."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.vectors = draw.normal(0, 0.1, (1 << HASH_BITS, DIMENSIONS)).astype(np.float32)
        self.softmax = draw.normal(0, 0.5, (DIMENSIONS, 2))
        self.bias = np.zeros(2)
        self.squares = np.full(1 << HASH_BITS, 1e-8)
        self.gram_scores = np.zeros(1 << HASH_BITS, np.float32)

    def _step(self, grams: np.ndarray, passage: np.ndarray, label: np.ndarray) -> None:
        """One weighted gradient step; both classes count equally."""
        n = len(label)
        size = np.maximum(np.bincount(passage, minlength=n), 1)
        picked = self.vectors[grams]
        mean = np.column_stack([np.bincount(passage, picked[:, d], n) for d in range(DIMENSIONS)]) / size[:, None]
        score = mean @ self.softmax + self.bias
        chance = np.exp(score - score.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        chance[np.arange(n), label] -= 1
        chance *= (0.5 / np.maximum(np.bincount(label, minlength=2), 1))[label][:, None]
        back = (chance @ self.softmax.T) / size[:, None]
        used, at = np.unique(grams, return_inverse=True)
        slope = np.column_stack([np.bincount(at, back[passage, d], len(used)) for d in range(DIMENSIONS)])
        self.squares[used] += (slope**2).mean(1)
        self.vectors[used] -= (RATE * slope / np.sqrt(self.squares[used])[:, None]).astype(np.float32)
        self.softmax -= RATE * mean.T @ chance
        self.bias -= RATE * chance.sum(0)

    def fit(self, texts: list[str], labels: np.ndarray, seed: int = 7) -> ToxicityModel:
        draw = np.random.default_rng(seed)
        grams, sizes, owners = [], [], []
        for i, text in enumerate(texts):
            found, passages = passage_grams(text)
            grams.append(found[np.argsort(passages, kind="stable")].astype(np.int32))
            sizes.append(np.bincount(passages, minlength=1))
            owners.append(np.full(len(sizes[-1]), i, np.int32))
        grams, sizes, owners = np.concatenate(grams), np.concatenate(sizes), np.concatenate(owners)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        filled, first = np.flatnonzero(sizes), len(sizes)

        def train(chosen: np.ndarray) -> None:
            n = ends[chosen + 1] - ends[chosen]
            at = np.repeat(ends[chosen] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            self._step(grams[at], np.repeat(np.arange(len(chosen)), n), labels[owners[chosen]])

        for _ in range(WARM_UP_STEPS):
            train(draw.integers(0, first, PASSAGES_PER_STEP))
        for _ in range(ROUNDS):
            score, gram_scores = np.zeros(first, np.float32), (self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])).astype(np.float32)
            score[filled] = np.add.reduceat(gram_scores[grams], ends[filled]) / sizes[filled]
            rank = np.lexsort((-score, owners))
            worst = rank[np.flatnonzero(np.diff(owners[rank], prepend=-1))]
            for _ in range(STEPS_PER_ROUND):
                train(draw.permutation(worst)[:PASSAGES_PER_STEP])
        self.gram_scores = (self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])).astype(np.float32)
        return self

    def score(self, text: str | None) -> float:
        """Probability that the text's worst passage is toxic."""
        grams, passages = passage_grams(text)
        worst = _means(self.gram_scores[grams], passages, int(passages.max()) + 1).max() if len(grams) else 0.0
        return float(1 / (1 + np.exp(-np.clip(worst + self.bias[1] - self.bias[0], -500, 500))))


def held_out(key: str = "doc_id") -> Column:
    """The fifth of the documents whose labels training never sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def training_documents(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> DataFrame:
    """(text, label) of the labelled documents that training uses, outside the held-out fifth.

    Of each class, documents are taken in the order of a hash of their ids. One
    whose text no longer fits is passed over for the next.
    """
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    mixed = F.xxhash64("doc_id")
    # some more than needed, as there may be labels without a text
    chosen = [known.where(F.col("label") == c).orderBy(mixed).limit(2 * sample_docs) for c in (0, 1)]
    chosen = chosen[0].union(chosen[1])
    texts = docs.select("doc_id", "text").where("text != ''").join(F.broadcast(chosen), "doc_id")
    sizes = texts.groupBy("doc_id", "label").agg(F.sum(F.length("text")).alias("chars")).orderBy(mixed, "doc_id").collect()
    taken, docs_left, chars_left = [], [sample_docs] * 2, [sample_chars] * 2
    for doc, label, chars in sizes:
        if docs_left[label] and chars <= chars_left[label]:
            taken.append((doc,))
            docs_left[label] -= 1
            chars_left[label] -= chars
    return texts.join(F.broadcast(docs.sparkSession.createDataFrame(taken, "doc_id long")), "doc_id").select("text", "label")


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> ToxicityModel | None:
    """Train on a bounded number of labelled documents (:func:`training_documents`).

    Returns None where either class has no document with text. Where the texts
    of a class are all longer than ``sample_chars``, it is an error.
    """
    rows = training_documents(docs, labels, sample_docs, sample_chars).orderBy(F.xxhash64("text")).toPandas()
    if rows["label"].nunique() == 2:
        return ToxicityModel().fit(rows["text"].tolist(), rows["label"].to_numpy())
    if training_documents(docs, labels, 1, sys.maxsize).select("label").distinct().count() == 2:
        raise ValueError(f"no text of one class has at most {sample_chars} characters")
    return None


def toxicity(text: Column, model: ToxicityModel | None, spark: SparkSession) -> Column:
    """Probability of toxicity of a text; 0 without a model."""
    if model is None:
        return F.lit(0.0)
    model.vectors = model.squares = None  # scoring needs the n-gram scores alone
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return of(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: score, decision at one half, and whether its label was held out.

    Null and empty texts are scored like a passage without known n-grams.
    Repeated rows and rows without an id are scored each; other columns play no part.
    """
    docs = read_table(spark, data_dir, "documents")
    score = toxicity(F.col("text"), fit_toxicity(docs, read_table(spark, data_dir, "labels")), spark)
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
