"""Stores that many writers use at once: nothing is lost, nothing counts twice. All rows are made up for the test."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tensorweave.operators.categorical import vocab_fit
from tensorweave.session import new_work_dir
from tensorweave.sinks import batches
from tensorweave.sinks.compact import compact_rows, compact_store, merge_into_compact
from tensorweave.sinks.logs import append_scalars, read_scalars
from tensorweave.sinks.vocab_store import merge_new_rows, vocab_store

POINTS = ["concat('r', id % 3) run", "'loss' tag", "id % 70 step", "double(id) value", "timestamp_seconds(id % 11) wall_time"]


@pytest.fixture(params=[2, 32])
def most_parts(request, monkeypatch):
    monkeypatch.setattr(batches, "MOST_PARTS", request.param)
    return request.param


def test_parallel_merges_keep_every_batch(spark, most_parts):
    points = spark.range(140).selectExpr("id", *POINTS)
    folder, work = new_work_dir(spark, "test-compact"), range(7)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: merge_into_compact(spark, folder, points.where(F.col("id") % 7 == i).drop("id")).count(), work))
    want = compact_rows(points.drop("id"))
    got = compact_store(spark, folder).read("points")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(got.columns).collect()))
    merged = [p for p in compact_store(spark, folder).parts() if len(p.batches) > 1]
    assert bool(merged) == (most_parts == 2)


def test_parallel_vocabulary_merges_keep_every_batch(spark, most_parts):
    rows = spark.range(90).selectExpr("id sample_id", "array(concat('t', id % 5), 'common', null) tokens")
    store = new_work_dir(spark, "test-vocab")
    with ThreadPoolExecutor(4) as pool:
        # every batch is merged twice
        list(pool.map(lambda i: merge_new_rows(spark, store, rows.where(F.col("sample_id") % 6 == i % 6)).count(), range(12)))
    last = merge_new_rows(spark, store, rows.where("sample_id % 6 = 0"))
    assert sorted(map(str, last.collect())) == sorted(map(str, vocab_fit(rows).collect()))
    ledger = vocab_store(spark, store).read("ledger").collect()
    assert len(ledger) == 6 and sum(r.rows for r in ledger) == 90 and sum(r.tokens for r in ledger) == 180


def test_merged_logs_keep_repeated_points_and_single_appends(spark, most_parts):
    log = new_work_dir(spark, "test-log")
    points = spark.range(8).selectExpr(*POINTS).withColumn("run", F.when(F.col("step") > 1, F.col("run")))
    for i in range(5):
        assert append_scalars(spark, log, points, append_id=f"job-{i}").count() == 8
    assert append_scalars(spark, log, points.limit(3), append_id="job-0").count() == 8
    assert read_scalars(spark, log).count() == 40 and read_scalars(spark, log).where("run is null").count() == 10
    assert read_scalars(spark, new_work_dir(spark, "test-log")).count() == 0
