"""Job-level checks where no SQL states the result: brute-force twins, bounds
of approximations, round trips and restart behaviour."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tensorweave.functions import kernels
from tensorweave.functions.keyed_random import keyed_permutation
from tensorweave.plans import categorical, images, logs, losses, models
from tensorweave.plans.logs import scalar_log_append_table
from tensorweave.session import new_work_dir, read_table
from tensorweave.sinks.compact import merge_into_compact
from tensorweave.sinks.logs import append_scalars, read_scalars


def _pq(d, name):
    return os.path.join(d, f"{name}.parquet")


def _tokens(d):
    rows = duckdb.sql(f"SELECT category, tokens FROM '{_pq(d, 'token_rows')}'").fetchall()
    return rows


def test_heavy_hitters_bounds(spark, sf001):
    rows = _tokens(sf001)
    counts = {}
    for _, toks in rows:
        for t in toks or []:
            if t is not None:
                counts[t] = counts.get(t, 0) + 1
    n = sum(counts.values())
    got = {r["token"]: r["est_freq"] for r in categorical.token_heavy_hitters_table(spark, sf001).collect()}
    for t, c in counts.items():
        if c > 0.01 * n:
            assert t in got
    for t, e in got.items():
        assert counts[t] >= 0.005 * n and abs(e - counts[t]) <= 0.005 * n


def test_distinct_tokens_within_bounds(spark, odd_dir):
    exact = {}
    rows_per = {}
    for cat_, toks in _tokens(odd_dir):
        exact.setdefault(cat_, set()).update(t for t in (toks or []) if t is not None)
        rows_per[cat_] = rows_per.get(cat_, 0) + 1
    for r in categorical.token_distinct_approx_table(spark, odd_dir).collect():
        true = len(exact[r["category"]])
        assert r["rows"] == rows_per[r["category"]]
        if true <= 100:
            assert r["distinct_tokens"] == true
        else:
            assert abs(r["distinct_tokens"] - true) <= 0.05 * true


def test_loss_quantiles_rank_bound(spark, sf001):
    pdf = duckdb.sql(
        f"SELECT DISTINCT * FROM '{_pq(sf001, 'train_losses')}' WHERE loss IS NOT NULL AND NOT isnan(loss)"
    ).df()
    for r in losses.loss_quantiles_table(spark, sf001).collect():
        g = np.sort(pdf[(pdf.run == r["run"]) & (pdf.epoch == r["epoch"]) & (pdf.split == r["split"])].loss.to_numpy())
        assert r["rows"] == len(g)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            lo, hi = np.searchsorted(g, r[col], "left"), np.searchsorted(g, r[col], "right")
            target = q * len(g)
            assert lo - 0.01 * len(g) - 1 <= target <= hi + 0.01 * len(g) + 1


def _usable_regression(d):
    rows = duckdb.sql(
        f"SELECT sample_id, features, target FROM '{_pq(d, 'regression_samples')}' WHERE features IS NOT NULL "
        "AND len(features) = 2 AND list_count(features) = 2 AND target IS NOT NULL ORDER BY sample_id"
    ).fetchall()
    return np.array([r[1] for r in rows]), np.array([r[2] for r in rows])


@pytest.mark.parametrize("n", [1, 2, 97, 1000])
def test_keyed_permutation(spark, n):
    places = spark.range(n).select("id", *[keyed_permutation(F.col("id"), n, 42, F.lit(e)).alias(f"e{e}") for e in (1, 2)]).toPandas()
    assert sorted(places.e1) == sorted(places.e2) == list(range(n))
    if n == 1000:
        assert (places.e1 == places.e2).sum() < 10 and abs(np.corrcoef(places.id, places.e1)[0, 1]) < 0.1


def test_cnn_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    ch = [3, 4, 4, 5]
    layers = {}
    for i in range(3):
        layers[(i, "weight")] = rng.normal(0, 0.2, (ch[i + 1], ch[i], 5, 5))
        layers[(i, "bias")] = rng.normal(0, 0.1, ch[i + 1])
    layers[(3, "weight")], layers[(3, "bias")] = rng.normal(0, 0.2, (6, 80)), rng.normal(0, 0.1, 6)
    layers[(4, "weight")], layers[(4, "bias")] = rng.normal(0, 0.2, (10, 6)), rng.normal(0, 0.1, 10)
    x, y = rng.random((3, 3, 32, 32)), np.array([1, 5, 9])
    _, grads = kernels.cnn_loss_and_grads(x, y, layers)
    for key, arr in layers.items():
        flat = arr.reshape(-1)
        for j in rng.choice(flat.size, 2, replace=False):
            old = flat[j]
            flat[j] = old + 1e-6
            up = kernels.softmax_xent(kernels.cnn_forward(x, layers), y)[0]
            flat[j] = old - 1e-6
            down = kernels.softmax_xent(kernels.cnn_forward(x, layers), y)[0]
            flat[j] = old
            assert abs((up - down) / 2e-6 - grads[key].reshape(-1)[j]) < 1e-6 + 1e-4 * abs(grads[key].reshape(-1)[j])


def _direct_conv(x, w, b, p):
    """Cross-correlation by explicit loops over output pixels."""
    n, c, h, wd = x.shape
    o, _, k, _ = w.shape
    xp = np.pad(x, ((0, 0), (0, 0), (p, p), (p, p)))
    ho, wo = h + 2 * p - k + 1, wd + 2 * p - k + 1
    out = np.zeros((n, o, ho, wo))
    for i in range(ho):
        for j in range(wo):
            out[:, :, i, j] = np.tensordot(xp[:, :, i : i + k, j : j + k], w, axes=([1, 2, 3], [1, 2, 3])) + b
    return out


@pytest.mark.parametrize("channels", [3, kernels.WIDE_CHANNELS])
@pytest.mark.parametrize("k,p", [(3, 0), (3, 1), (5, 2), (4, 3)])
def test_conv_and_its_gradients_match_loops(k, p, channels):
    rng = np.random.default_rng(k * 10 + p)
    x, w, b = rng.normal(size=(2, channels, 7, 6)), rng.normal(size=(4, channels, k, k)), rng.normal(size=4)
    out = kernels.conv2d(x, w, b, p)
    assert np.allclose(out, _direct_conv(x, w, b, p), atol=1e-12)
    dout = rng.normal(size=out.shape)
    dx, dw, db = kernels.conv2d_backward(x, w, dout, p)
    # the loss sum(out * dout) is linear in x and w, so its gradients are exact
    # sums of the loop convolution's responses to unit inputs
    for idx in [(0, 0, 0, 0), (1, 2, 6, 5), (0, 1, 3, 2)]:
        e = np.zeros_like(x)
        e[idx] = 1.0
        assert np.isclose(dx[idx], np.sum(_direct_conv(e, w, np.zeros(4), p) * dout), atol=1e-10)
    for idx in [(0, 0, 0, 0), (3, 2, k - 1, k - 1), (1, 1, k // 2, 0)]:
        e = np.zeros_like(w)
        e[idx] = 1.0
        assert np.isclose(dw[idx], np.sum(_direct_conv(x, e, np.zeros(4), p) * dout), atol=1e-10)
    assert np.allclose(db, dout.sum(axis=(0, 2, 3)))


def test_wide_inputs_are_copied_once_per_kernel_column():
    x, w = np.ones((2, 16, 16, 32)), np.ones((32, 32, 5, 5))
    out, windows = kernels.conv2d_nhwc(x, w, np.zeros(32), 2)
    assert out.shape == x.shape and windows.size == 5 * x.size


def test_single_precision_cnn_gradients_follow_double():
    rng = np.random.default_rng(3)
    ch = [3, 32, 32, 64]
    layers = {}
    for i in range(3):
        layers[(i, "weight")] = rng.normal(0, 0.05, (ch[i + 1], ch[i], 5, 5))
        layers[(i, "bias")] = rng.normal(0, 0.1, ch[i + 1])
    layers[(3, "weight")], layers[(3, "bias")] = rng.normal(0, 0.05, (64, 1024)), np.zeros(64)
    layers[(4, "weight")], layers[(4, "bias")] = rng.normal(0, 0.05, (10, 64)), np.zeros(10)
    x, y = rng.random((16, 3, 32, 32)), rng.integers(0, 10, 16)
    loss64, g64 = kernels.cnn_loss_and_grads(x, y, layers)
    loss32, g32 = kernels.cnn_loss_and_grads(x.astype(np.float32), y, layers)
    assert g32[(0, "weight")].dtype == np.float32
    assert loss32 == pytest.approx(loss64, rel=1e-5)
    for key in g64:
        assert np.max(np.abs(g32[key] - g64[key])) <= 1e-4 * np.max(np.abs(g64[key]))


def test_scalar_log_append_is_restart_safe(spark, sf001):
    path = new_work_dir(spark, "test-log")
    points = read_table(spark, sf001, "metric_points")
    first = append_scalars(spark, path, points, append_id="job-1")
    append_scalars(spark, path, points, append_id="job-1")
    append_scalars(spark, path, points.limit(5), append_id="job-2")
    assert first.count() == points.count()
    assert read_scalars(spark, path).count() == points.count() + 5


def test_transform_chain_crops_as_the_crop_job_does(spark, sf0001):
    stages = [("pad", 200, 200), ("crop", 200, 200), ("to_tensor",)]
    chained = images.transform_chain_table(spark, sf0001, stages).limit(3).collect()
    single = {r["sample_id"]: r["data"] for r in images.image_random_crop_table(spark, sf0001).collect()}
    for row in chained:
        pixels = np.round(np.array(row["values"]).reshape(3, 200, 200) * 255).astype(np.uint8)
        assert pixels.transpose(1, 2, 0).tobytes() == bytes(single[row["sample_id"]])
    with pytest.raises(ValueError, match="tensor"):
        images.transform_chain_table(spark, sf0001, [("resize", 20, 20)])


def test_changed_points_under_the_same_file_name_are_appended(spark):
    folder, log = new_work_dir(spark, "test-tables"), new_work_dir(spark, "test-log")
    made_up = ["concat('r', id % 3) run", "'loss' tag", "id step", "double(id) value", "timestamp_seconds(id) wall_time"]
    for rows in (20, 50):
        table = f"{folder}/metric_points.parquet"
        spark.range(rows).selectExpr(*made_up).write.mode("overwrite").parquet(table)
        assert scalar_log_append_table(spark, folder, log).count() == rows
    assert read_scalars(spark, log).count() == 70


def test_half_written_and_parallel_appends(spark):
    log = new_work_dir(spark, "test-log")
    points = spark.range(30).selectExpr("if(id < 10, '', 'a') run", "'loss' tag", "id step", "0D value", "timestamp_seconds(id) wall_time")
    # a write that stopped before its commit
    points.limit(5).withColumn("folder", F.lit("is-a")).write.partitionBy("folder").parquet(f"{log}/data/stopped/rows")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: append_scalars(spark, log, points, append_id=f"job-{i % 6}"), range(12)))
    stored = read_scalars(spark, log)
    assert stored.count() == 180 and stored.where("run = ''").count() == 60


def test_stores_go_on_after_a_stopped_merge(spark):
    store = new_work_dir(spark, "test-compact")
    points = spark.range(9).selectExpr("'a' run", "'loss' tag", "id step", "0D value", "timestamp_seconds(id) wall_time")
    points.write.parquet(f"{store}/data/stopped/points")
    assert merge_into_compact(spark, store, points).count() == 9


def test_compact_table_is_split_and_repeat_invariant(spark, sf001):
    points = read_table(spark, sf001, "metric_points")
    a = new_work_dir(spark, "test-compact")
    once = merge_into_compact(spark, a, points)
    b = new_work_dir(spark, "test-compact")
    half1 = points.filter(F.col("step") % 2 == 0)
    half2 = points.filter(F.col("step") % 2 == 1)
    merge_into_compact(spark, b, half2)
    merge_into_compact(spark, b, half1)
    twice = merge_into_compact(spark, b, points)
    norm = lambda df: sorted(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())
    assert norm(once) == norm(twice)


def test_folder_ingest_numbers_valid_files_by_path(spark, odd_dir):
    out = images.image_folder_ingest_job(spark, odd_dir).collect()
    files = duckdb.sql(
        f"SELECT DISTINCT file_id, path, image.height h, image.width w, image.channels c, octet_length(image.data) n "
        f"FROM '{_pq(odd_dir, 'image_files')}' WHERE image IS NOT NULL AND image.height > 0 AND image.width > 0 "
        "AND image.channels IN (1, 3, 4) AND octet_length(image.data) = image.height * image.width * image.channels"
    ).fetchall()
    assert len(out) == len(files)
    by_path = sorted(out, key=lambda r: r["path"].encode("utf-8"))
    assert [r["sample_id"] for r in by_path] == list(range(len(out)))
    for r in out:
        assert len(r["data"]) == r["height"] * r["width"] * 3
        assert r["path"].split("/")[-2] == r["label"]


def test_crop_offsets_in_range_and_repeatable(spark, sf001):
    a = {r["sample_id"]: (r["top"], r["left"], r["height"], r["width"]) for r in images.image_random_crop_table(spark, sf001).collect()}
    b = {r["sample_id"]: (r["top"], r["left"]) for r in images.image_random_crop_table(spark, sf001).collect()}
    pads = {r["sample_id"]: (r["height"], r["width"]) for r in images.image_pad_edge_table(spark, sf001).collect()}
    for k, (top, left, h, w) in a.items():
        assert (h, w) == (200, 200) and (top, left) == b[k]
        assert 0 <= top <= pads[k][0] - 200 and 0 <= left <= pads[k][1] - 200


def test_image_stages_take_one_pass_and_move_no_pixels(spark, sf0001, capsys):
    for job in (images.image_resize_table, images.transform_chain_table, images.folder_image_tensors):
        job(spark, sf0001).explain()
        plan = capsys.readouterr().out
        pixels = plan[: plan.index("BroadcastExchange")]  # the other side holds only the images' numbers
        assert "FileScan parquet" in pixels and "Exchange" not in pixels and "Sort" not in pixels
        assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_custom_function_score_equals_cnn_score(spark, sf001):
    a = {r["record_id"]: r["logits"] for r in models.cnn_score_table(spark, sf001).collect()}
    b = {r["record_id"]: r["logits"] for r in models.custom_model_score_table(spark, sf001).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert np.allclose(a[k], b[k])
        assert len(a[k]) == 10


def test_normal_quantile_matches_the_exact_inverse(spark):
    from statistics import NormalDist

    from tensorweave.functions.keyed_random import normal_quantile

    ps = [1e-9, 0.001, 0.02, 0.02425, 0.1, 0.3, 0.5, 0.77, 0.97575, 0.99, 0.999999]
    got = spark.createDataFrame([(p,) for p in ps], "p double").select(normal_quantile(F.col("p")).alias("z")).collect()
    for p, row in zip(ps, got):
        tol = 1e-8 if 0.02425 <= p <= 0.97575 else 1e-5
        assert row["z"] == pytest.approx(NormalDist().inv_cdf(p), rel=tol, abs=1e-12)


def test_glorot_draws_are_truncated_with_the_stated_variance(spark):
    from tensorweave.operators.params import param_init, reinit_like

    fan_out, fan_in = 40, 250
    df = param_init(spark, "m", [(0, "weight", (fan_out, fan_in))], "glorot_normal", 7).toPandas()
    var = 2.0 / (fan_in + fan_out)
    sd = np.sqrt(var) / 0.8796256610342398
    v = df["value"].to_numpy()
    assert v.size == fan_in * fan_out
    assert np.all(np.abs(v) < 2 * sd)
    assert v.var() == pytest.approx(var, rel=0.05)
    assert abs(v.mean()) < 4 * np.sqrt(var / v.size)
    # an FM factor matrix (features, factors) next to its linear term
    rows = [("fm", 0, "bias", 0, 0.0)] + [("fm", 0, "linear", i, 0.0) for i in range(500)]
    rows += [("fm", 0, "factor", i, 0.0) for i in range(500 * 8)] + [("fm", 0, "factor", 3, 0.0)]  # one repeated row
    params = spark.createDataFrame(rows, "model_id string, layer int, name string, idx long, value double")
    out = reinit_like(params, "glorot", 3).toPandas()
    assert len(out) == 1 + 500 + 4000
    fac = out[out["name"] == "factor"]["value"].to_numpy()
    assert np.all(np.abs(fac) < 2 * np.sqrt(2.0 / 508) / 0.8796256610342398)
    assert fac.var() == pytest.approx(2.0 / 508, rel=0.08)
    lin = out[out["name"] == "linear"]["value"].to_numpy()
    assert np.all(np.abs(lin) <= np.sqrt(6.0 / 501)) and (out[out["name"] == "bias"]["value"] == 0).all()


def test_range_cut_windows_equal_whole_epoch_windows(spark, sf001):
    from tensorweave.operators import losses as L

    rows = read_table(spark, sf001, "train_losses")
    whole = {(r["run"], r["epoch"], r["batch_id"]): r for r in L.global_steps(rows).collect()}
    cut = {(r["run"], r["epoch"], r["batch_id"]): r for r in L.global_steps(rows, range_size=3).collect()}
    assert whole.keys() == cut.keys()
    assert all(whole[k]["step"] == cut[k]["step"] and whole[k]["batch_size"] == cut[k]["batch_size"] for k in whole)
    whole = {(r["run"], r["epoch"], r["batch_id"]): r["running_loss"] for r in L.running_loss(rows).collect()}
    cut = {(r["run"], r["epoch"], r["batch_id"]): r["running_loss"] for r in L.running_loss(rows, range_size=2).collect()}
    assert whole.keys() == cut.keys()
    for k, v in whole.items():
        assert (v is None and cut[k] is None) or cut[k] == pytest.approx(v, rel=1e-12)


def test_vocab_merged_in_pieces_equals_one_fit(spark, odd_dir):
    from tensorweave.operators import categorical as cat
    from tensorweave.sinks.vocab_store import merge_new_rows, vocab_store

    rows = read_table(spark, odd_dir, "token_rows")
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    store = new_work_dir(spark, "test-vocab-store")
    merge_new_rows(spark, store, first)
    merge_new_rows(spark, store, second)
    got = merge_new_rows(spark, store, first)  # already merged: nothing changes
    want = cat.vocab_fit(rows)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    entries = vocab_store(spark, store).read("ledger").collect()
    assert len(entries) == 2
    assert sum(r["rows"] for r in entries) == rows.count()


def test_metric_stream_resumes_without_double_counting(spark, sf001):
    from tensorweave.streaming.metrics import latest_per_series, read_metric_stream, run_to_table

    points = read_table(spark, sf001, "metric_points")
    first, second = points.randomSplit([0.5, 0.5], seed=5)
    src, work = new_work_dir(spark, "test-stream-src"), new_work_dir(spark, "test-stream")
    first.write.mode("errorifexists").parquet(src)
    run_to_table(latest_per_series(read_metric_stream(spark, src)), f"{work}/result", f"{work}/checkpoint", ["run", "tag"])
    second.write.mode("append").parquet(src)
    result = run_to_table(latest_per_series(read_metric_stream(spark, src, 1)), f"{work}/result", f"{work}/checkpoint", ["run", "tag"])
    got = {(r["run"], r["tag"]): tuple(r)[2:] for r in result.collect()}
    want = {(r["run"], r["tag"]): tuple(r)[2:] for r in latest_per_series(points).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][:2] == v[:2] and got[k][3:] == v[3:]
        assert got[k][2] == v[2] or (got[k][2] != got[k][2] and v[2] != v[2])  # NaN last values


def _png(height: int, width: int, rgb: bytes) -> bytes:
    """A minimal 8-bit RGB PNG."""
    import struct
    import zlib

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    raw = b"".join(b"\x00" + rgb[r * width * 3 : (r + 1) * width * 3] for r in range(height))
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_folder_scan_decodes_once_and_reports_bad_files(spark):
    from tensorweave.sources.files import image_folder_scan

    root = new_work_dir(spark, "test-folder-scan")
    local = root[len("file:") :] if root.startswith("file:") else root
    os.makedirs(os.path.join(local, "cats"))
    pixels = bytes(range(2 * 3 * 3))
    with open(os.path.join(local, "cats", "good.png"), "wb") as fh:
        fh.write(_png(2, 3, pixels))
    with open(os.path.join(local, "cats", "broken.png"), "wb") as fh:
        fh.write(b"made up for this test: not an image")
    rows, _ = image_folder_scan(spark, local, ["cats"])
    with pytest.raises(Exception, match="could not decode .*broken.png"):
        rows.collect()
    rows, dropped = image_folder_scan(spark, local, ["cats"], drop_invalid=True)
    got = rows.collect()
    assert len(got) == 1 and got[0]["label"] == "cats" and (got[0]["height"], got[0]["width"]) == (2, 3)
    assert bytes(got[0]["data"]) == pixels
    assert [os.path.basename(r["path"]) for r in dropped.collect()] == ["broken.png"]


def test_attempt_folders_commit_only_finished_writes(spark):
    from tensorweave.sinks.attempts import committed_attempt, write_attempt

    folder = new_work_dir(spark, "test-attempts")
    rows = spark.range(5)

    def half_written(path):
        rows.write.parquet(path)
        raise RuntimeError("stand-in for a task lost before the commit")

    with pytest.raises(RuntimeError):
        write_attempt(spark, folder, half_written)
    assert committed_attempt(spark, folder) is None
    path = write_attempt(spark, folder, lambda p: rows.write.mode("errorifexists").parquet(p))
    assert committed_attempt(spark, folder) == path
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == list(range(5))
    local = folder[len("file:") :] if folder.startswith("file:") else folder
    assert len([n for n in os.listdir(local) if n.startswith("attempt=")]) == 2  # the failed attempt is left as it was


def test_pictures_are_logged_by_the_tasks_that_made_them(spark):
    from tensorweave.sinks.logs import append_once

    rows = spark.range(0, 40, 1, 4).selectExpr("'a' run", "id step", "cast(repeat('x', 1000) as binary) data")
    logged = append_once(spark, new_work_dir(spark, "test-pictures"), rows)
    assert logged.count() == 40 and logged.select(F.input_file_name()).distinct().count() == 4


def test_logged_pictures_lie_in_small_row_groups(spark):
    import pyarrow.parquet as pq

    from tensorweave.sinks.logs import append_once

    rows = spark.range(0, 1000, 1, 1).selectExpr("'a' run", "id step", "cast('x' as binary) data")
    (file,) = append_once(spark, new_work_dir(spark, "test-groups"), rows).inputFiles()
    stored = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert stored.num_rows == 1000 and max(stored.row_group(i).num_rows for i in range(stored.num_row_groups)) <= 256


def test_every_session_has_small_arrow_batches(spark):
    from tensorweave.session import ARROW_BATCH_CONF, ARROW_BATCH_ROWS, ship_package

    ship_package(spark)
    other = spark.newSession()
    ship_package(other)
    assert other.conf.get(ARROW_BATCH_CONF) == str(ARROW_BATCH_ROWS)


def test_many_small_files_are_read_by_few_tasks(spark):
    from tensorweave.sources.files import _fewer_tasks

    few = _fewer_tasks(spark.range(0, 4000, 1, 2000))
    assert few.rdd.getNumPartitions() == 2000 // 32 and few.count() == 4000
    assert _fewer_tasks(spark.range(0, 40, 1, 3)).rdd.getNumPartitions() == 3
