"""Filters of the corpus on odd rows, and their models against direct counts. All texts are made up for the test."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tensorweave.llm import mixing, quality, simhash, toxicity
from tensorweave.session import ship_package


def test_near_copies_without_or_with_equal_ids(spark):
    ship_package(spark)
    text = {i: " ".join(f"w{i}x{j}" for j in range(40)) for i in range(6)}
    rows = [(None, text[0]), (None, text[1]), (None, text[1]), (7, text[2]), (7, text[3]), (7, text[3]), (9, text[3]), (8, text[4]), (None, text[4]), (3, None), (4, "")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string").repartition(3)
    kept = sorted(((r.doc_id, r.text) for r in simhash.one_of_each_group(table).collect()), key=str)
    want = [(None, text[0]), (None, text[1]), (7, text[2]), (7, text[3]), (8, text[4]), (3, None)]
    assert kept == sorted(want, key=str)


def test_fingerprint_equals_a_plain_count():
    import xxhash

    text = "The cat saw THE dog, the cat saw É"
    words = "the cat saw the dog, the cat saw É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), seed=42) for i in range(len(words) - 2)]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_training_texts_pass_over_long_ones(spark):
    docs = spark.createDataFrame([(i, "x" * (5_000 if i % 7 == 0 else 10)) for i in range(100)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(500, 1)], "doc_id long, toxic int")
    rows = toxicity.training_documents(docs, labels, sample_docs=20, sample_chars=150).collect()
    assert Counter(r.label for r in rows) == {0: 15, 1: 15} and all(len(r.text) == 10 for r in rows)
    with pytest.raises(ValueError, match="characters"):
        toxicity.fit_toxicity(docs, labels, sample_chars=5)
    assert toxicity.fit_toxicity(docs, labels.where("toxic = 1")) is None


def test_importance_is_the_log_ratio_of_counts(spark):
    ship_package(spark)
    docs = [(i, "good words here " * (i % 3 + 1)) for i in range(30)] + [(100 + i, "bad stuff " * 50) for i in range(30)] + [(None, None), (900, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    ratios = quality.fit_importance(table, spark.range(30).withColumnRenamed("id", "doc_id"))
    every, good = Counter(), Counter()
    for key, text in docs:
        codes = quality.ngram_codes(text).tolist()
        every.update(codes)
        if key is not None and key < 30:
            good.update(codes)
    for code, n in every.items():
        expected = n * good.total() / every.total()
        assert ratios[code] == pytest.approx(np.log((good[code] + quality.PRIOR_COUNT) / (expected + quality.PRIOR_COUNT)))


def test_kth_largest_equals_a_sort(spark):
    draw = np.random.default_rng(1).normal(size=3_000).round(2).tolist()
    table = spark.createDataFrame([(x,) for x in draw], "x double")
    for k in (1, 17, 1_500, 3_000):
        assert quality.kth_largest(table, "x", k) == sorted(draw, reverse=True)[k - 1]
    noise = spark.range(20_000).select(quality.gumbel("id").alias("x")).agg(F.avg("x"), F.stddev("x")).first()
    assert noise[0] == pytest.approx(np.euler_gamma, abs=0.04) and noise[1] == pytest.approx(np.pi / 6**0.5, abs=0.04)


def test_mix_replaces_a_column_of_its_name(spark):
    table = spark.createDataFrame([(i, "w " * 10, "a", "old") for i in range(50)], "doc_id long, text string, source string, mix_block string")
    mixed = mixing.mix_documents(table)
    assert mixed.columns == ["doc_id", "text", "source", "mix_block"] and mixed.where("mix_block >= 0").count() == 50
