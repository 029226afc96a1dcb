"""Small hand-derived cases for operators, built from rows the tests make."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tensorweave.functions import kernels
from tensorweave.operators import categorical as cat
from tensorweave.operators import datasets as ds
from tensorweave.operators import losses as L
from tensorweave.operators.gradients import mse_batch_gradients
from tensorweave.operators.params import sgd_step
from tensorweave.operators.scoring import fm_score_dense, linear_score


def test_vocab_ties_descend_and_unknown_first(spark):
    rows = spark.createDataFrame([(1, ["a", "c", "d"]), (2, ["d", "z", "b"])], "sample_id long, tokens array<string>")
    vocab = cat.vocab_fit(rows).orderBy("token_id").collect()
    assert [r["token"] for r in vocab] == ["[UNK]", "d", "z", "c", "b", "a"]
    assert vocab[0]["freq"] is None and vocab[1]["freq"] == 2


def test_category_lookup_exact_and_unknown(spark):
    words = ["a", "b", "c", "d", "e", "f"]
    rows = spark.createDataFrame(
        [(i, c) for i, c in enumerate(["a", "b", "c", "d", "e", "f", "None", None, "A", "a "])], "sample_id long, category string"
    )
    ids = [r["category_id"] for r in cat.category_lookup(rows, words).orderBy("sample_id").collect()]
    assert ids == [1, 2, 3, 4, 5, 6, 0, 0, 0, 0]


def test_token_lookup_keeps_shape(spark):
    rows = spark.createDataFrame(
        [(1, ["a", "x", None, "a"]), (2, []), (3, None)], "sample_id long, tokens array<string>"
    )
    vocab = cat.vocab_from_list(spark, ["a", "b"])
    got = {r["sample_id"]: r["ids"] for r in cat.token_lookup(rows, vocab).collect()}
    assert got == {1: [1, 0, 0, 1], 2: [], 3: None}


def test_embedding_init_range_and_repeatable(spark):
    vocab = spark.range(5000).select(F.col("id").alias("token_id"))
    a = cat.embedding_init(vocab, 4, 7)
    b = cat.embedding_init(vocab.repartition(7), 4, 7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    vals = np.array([v for r in a.collect() for v in r["vector"]])
    assert vals.min() >= -0.05 and vals.max() <= 0.05
    assert abs(vals.mean()) < 0.002 and abs(vals.std() - 0.1 / math.sqrt(12)) < 0.002


def test_batches_keep_and_drop_the_short_last(spark):
    rows = spark.range(5).select(F.col("id").alias("idx"))
    sizes = [r[1] for r in ds.batch_assign(rows, 2).groupBy("batch_id").count().orderBy("batch_id").collect()]
    assert sizes == [2, 2, 1]
    sizes = [r[1] for r in ds.batch_drop_last(rows, 2).groupBy("batch_id").count().orderBy("batch_id").collect()]
    assert sizes == [2, 2]


def test_epoch_shuffle_is_a_permutation_independent_of_partitioning(spark):
    rows = spark.range(0, 3000, 3).select(F.col("id").alias("k"))
    a = {r["k"]: r["idx"] for r in ds.epoch_shuffle(rows, "k", 42, 1).collect()}
    b = {r["k"]: r["idx"] for r in ds.epoch_shuffle(rows.repartition(7), "k", 42, 1).collect()}
    c = {r["k"]: r["idx"] for r in ds.epoch_shuffle(rows, "k", 42, 2).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1000))
    assert a != c


def test_index_with_many_buckets_equals_row_number(spark):
    from tensorweave.operators.positions import attach_index, attach_index_distinct

    rows = spark.createDataFrame([(f"p{(i * 7919) % 1000:04d}é", i) for i in range(1000)], "path string, v long")
    got = {r["path"]: r["idx"] for r in attach_index(rows, ["path"], "idx", rows_per_bucket=37).collect()}
    want = {p: i for i, p in enumerate(sorted(got))}
    assert got == want
    dup = rows.unionByName(rows.limit(100))
    got2 = {r["path"]: r["idx"] for r in attach_index_distinct(dup, "v", ["path"], "idx", rows_per_bucket=37).collect()}
    assert got2 == want


def test_row_lookup_rejects_positions_past_the_end(spark):
    rows = spark.range(4).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    got = sorted((r["position_requested"], r["v"]) for r in ds.row_lookup(rows, "k", [3, 1, 1]).collect())
    assert got == [(1, 10), (3, 30)]
    with pytest.raises(IndexError):
        ds.row_lookup(rows, "k", [4])


def test_dataset_zip_missing_target_fails_unless_allowed(spark):
    feats = spark.createDataFrame([("s", 0), ("s", 1), ("s", 2)], "shard string, idx long")
    targets = spark.createDataFrame([("s", 0, 5), ("s", 2, 6), ("s", 3, 7)], "shard string, idx long, label int")
    with pytest.raises(ValueError):
        ds.dataset_zip(feats, targets, ["shard", "idx"])
    out, missing = ds.dataset_zip(feats, targets, ["shard", "idx"], allow_missing=True)
    assert missing == 1 and sorted(r["idx"] for r in out.collect()) == [0, 2]


def test_l1_and_mse_of_literal_pairs(spark):
    pairs = spark.createDataFrame([(1.0, 3.0), (2.0, 2.0), (3.0, 1.0), (None, 4.0)], "prediction double, target double")
    l1 = L.l1_loss(pairs).collect()[0]
    mse = L.mse_loss(pairs).collect()[0]
    assert l1["pairs"] == 3 and abs(l1["loss"] - 4 / 3) < 1e-12
    assert abs(mse["loss"] - 8 / 3) < 1e-12


def test_cross_entropy_cases(spark):
    rows = spark.createDataFrame(
        [(1, [1.0, 2.0, 3.0], 2), (2, [0.5] * 10, 4), (3, [1000.0, 0.0], 1)], "id long, logits array<double>, label int"
    )
    got = {r["id"]: r["l"] for r in rows.select("id", L.row_cross_entropy(F.col("logits"), F.col("label")).alias("l")).collect()}
    assert abs(got[1] - 0.407606) < 1e-6 and abs(got[2] - 2.302585) < 1e-6 and abs(got[3] - 1000.0) < 1e-9


def test_epoch_and_running_loss_of_short_last_batch(spark):
    rows = spark.createDataFrame(
        [("r", 1, "train", i // 2, i % 2, i, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 10.0])]
        + [("r", 1, "train", 0, 0, 0, 1.0), ("r", 1, "train", 5, 0, 9, float("nan"))],
        "run string, epoch int, split string, batch_id long, pos int, sample_id long, loss double",
    )
    e = L.epoch_loss(rows).collect()[0]
    assert e["batches"] == 3 and abs(e["reported_loss"] - 15) < 1e-12 and abs(e["mean_loss"] - 4) < 1e-12
    running = [r["running_loss"] for r in L.running_loss(rows).orderBy("batch_id").collect()]
    assert running == [1.5, 5.0, 15.0]


def test_pad_edge_repeats_border_on_both_sides():
    img = np.array([[[1], [2]]], dtype=np.uint8)
    padded = kernels.pad_edge(img, 1, 4)
    assert padded[0, :, 0].tolist() == [1, 1, 1, 2, 2, 2]


def test_resize_rows():
    row = np.array([[0, 100]], dtype=np.uint8).reshape(1, 2, 1)
    assert kernels.resize(row, 1, 4)[0, :, 0].tolist() == [0, 25, 75, 100]
    row = np.array([[0, 70, 140, 210]], dtype=np.uint8).reshape(1, 4, 1)
    assert kernels.resize(row, 1, 2)[0, :, 0].tolist() == [50, 160]


def test_conv_and_pool_examples():
    x = np.arange(1, 10, dtype=np.float64).reshape(1, 1, 3, 3)
    w = np.array([[1.0, 2.0], [3.0, 4.0]]).reshape(1, 1, 2, 2)
    assert kernels.conv2d(x, w, np.zeros(1), 0)[0, 0].tolist() == [[37.0, 47.0], [67.0, 77.0]]
    assert kernels.maxpool(x, 2)[0, 0].tolist() == [[5.0]]


def test_conv_matches_loops():
    rng = np.random.default_rng(1)
    x, w, b = rng.normal(size=(2, 3, 6, 5)), rng.normal(size=(4, 3, 5, 5)), rng.normal(size=4)
    got = kernels.conv2d(x, w, b, 2)
    xp = np.pad(x, ((0, 0), (0, 0), (2, 2), (2, 2)))
    want = np.zeros_like(got)
    for n in range(2):
        for o in range(4):
            for y in range(6):
                for z in range(5):
                    want[n, o, y, z] = b[o] + (xp[n, :, y : y + 5, z : z + 5] * w[o]).sum()
    assert np.allclose(got, want)


def test_fm_dense_literal(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0, 3.0])], "id long, x array<double>")
    v = np.array([[1.0, 0.0], [0.0, 1.0], [1.0, 1.0]])
    score = fm_score_dense(rows, "x", 0.5, np.array([0.1, 0.2, 0.3]), v).collect()[0]["score"]
    assert abs(score - 10.9) < 1e-12


def test_linear_score_rejects_malformed(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0]), (2, [1.0, None]), (3, None)], "id long, x array<double>")
    got = {r["id"]: r["prediction"] for r in linear_score(rows, "x", np.array([[2.0, -3.4]]), np.array([4.2])).collect()}
    assert abs(got[0] - (-0.6)) < 1e-12 and got[1] is None and got[2] is None and got[3] is None


def test_gradient_and_step_example(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], 6.2), (0, [0.0, 1.0], 0.8)], "batch_id long, features array<double>, target double")
    grads = mse_batch_gradients(rows, np.zeros(2), 0.0).select(F.lit("m").alias("model_id"), F.lit(0).alias("layer"), "name", "idx", "grad")
    params = spark.createDataFrame([("m", 0, "weight", 0, 0.0), ("m", 0, "weight", 1, 0.0), ("m", 0, "bias", 0, 0.0)], "model_id string, layer int, name string, idx long, value double")
    got = {(r["name"], r["idx"]): r["value"] for r in sgd_step(params, grads, 0.01).collect()}
    assert abs(got[("weight", 0)] - 0.062) < 1e-12 and abs(got[("weight", 1)] - 0.008) < 1e-12 and abs(got[("bias", 0)] - 0.07) < 1e-12
    loss = (6.2**2 + 0.8**2) / 2
    assert abs(loss - 19.54) < 1e-12
    orphan = spark.createDataFrame([("m", 0, "other", 0, 1.0)], "model_id string, layer int, name string, idx long, grad double")
    with pytest.raises(ValueError):
        sgd_step(params, orphan, 0.01)


def test_wide_rows_shuffle_over_many_small_buckets(spark, monkeypatch):
    import hashlib

    from tensorweave.operators import positions

    monkeypatch.setattr(positions, "WIDE_ROWS_PER_BUCKET", 7)
    rows = [(k * 7919 % 1000003, bytes([k % 256]) * 5) for k in range(150)]
    df = spark.createDataFrame(rows, "key long, payload binary").repartition(5)
    got = {r["key"]: r["idx"] for r in ds.epoch_shuffle(df, "key", 11, 2).collect()}
    order = sorted(
        (int(hashlib.md5(f"11:shuffle:2:{k}".encode()).hexdigest()[:8], 16), k) for k, _ in rows
    )
    assert got == {k: i for i, (_, k) in enumerate(order)}


def test_broadcasts_are_bounded_in_rows_and_bytes(spark):
    from tensorweave.operators.joins import fits_broadcast

    wide = spark.range(100).select("id", F.array_repeat(F.lit(1.0), 1000).alias("vector"), F.lit(None).cast("string").alias("odd.name"))
    assert fits_broadcast(wide) and fits_broadcast(wide.limit(0))
    assert not fits_broadcast(wide, row_limit=99)
    assert not fits_broadcast(wide, byte_limit=800_000) and fits_broadcast(wide, byte_limit=900_000)
    nested = spark.range(100).select(F.array(F.repeat(F.lit("x"), 10_000)).alias("texts"))
    assert not fits_broadcast(nested, byte_limit=1_000_000)


def test_outputs_can_be_written_again_after_a_stop(spark, tmp_path):
    from tensorweave.sinks.attempts import read_output, write_output

    folder = str(tmp_path / "table")
    spark.range(3).write.parquet(f"{folder}/attempt=stopped")  # a run that ended before its commit
    with pytest.raises(FileNotFoundError):
        read_output(spark, folder)
    for n in (5, 7):
        rows = spark.range(n).withColumn("part", F.col("id") % 2)
        assert write_output(rows, folder, ["part"]).count() == n
        assert sorted(r["id"] for r in read_output(spark, folder).collect()) == list(range(n))


def test_lookup_join_paths_agree_with_a_hot_key(spark):
    from tensorweave.operators.joins import lookup_join

    # a third of the large side carries one key
    big = spark.range(3000).select(
        F.col("id").alias("row"), F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50).alias("k")
    )
    small = spark.range(40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    want = sorted(tuple(r) for r in lookup_join(big, small, ["k"], "left").collect())
    plain = sorted(tuple(r) for r in lookup_join(big, small, ["k"], "left", row_limit=0).collect())
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        salted = sorted(tuple(r) for r in lookup_join(big, small, ["k"], "left", salt_by=["row"], row_limit=0).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    assert want == plain == salted
    assert sum(1 for r in want if r[0] == 7) >= 1000 and sum(1 for r in want if r[2] is None) > 0
