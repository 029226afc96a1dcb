"""Fitted models against the error they must reach, and model reports against plain NumPy."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tensorweave.functions import kernels
from tensorweave.operators.fm_fit import fm_fit, sparse_vectors
from tensorweave.plans import fitting, sheets
from tensorweave.session import new_work_dir
from tensorweave.sinks.logs import read_scalars


def _table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _tensors(rows: pd.DataFrame, *by: str) -> dict:
    return {key: g.sort_values("idx")["value"].to_numpy() for key, g in rows.groupby([*by, "name"])}


def _records(data_dir: str, name: str, split: str):
    t = _table(data_dir, name)
    t = t[t["label"].between(0, 9) & (t["pixels"].map(len) == 3072) & (t["split"] == split)].sort_values("record_id")
    return t, np.frombuffer(b"".join(t["pixels"]), dtype=np.uint8).reshape(-1, 3, 32, 32) / 255.0


def _cnn(data_dir: str) -> dict:
    params = _table(data_dir, "model_params")
    return kernels.cnn_layers(_tensors(params[params["model_id"] == "cnn-a"], "layer"))


def _losses(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(len(labels)), labels]


def test_new_head_learns_the_drawings(spark, sf001):
    work = new_work_dir(spark, "test-head")
    head = _tensors(fitting.head_training_job(spark, sf001, out_dir=work).toPandas())
    test, x = _records(sf001, "colour_drawings", "test")
    logits = kernels.cnn_features(x, _cnn(sf001)) @ head[("weight",)].reshape(10, 64).T + head[("bias",)]
    loss = _losses(logits, test["label"].to_numpy()).mean()
    assert loss <= 0.5
    assert [r["value"] for r in read_scalars(spark, f"{work}/scalars").collect()] == [pytest.approx(loss, rel=1e-6)]


def test_factorization_machine_explains_its_targets(spark):
    rng = np.random.default_rng(4)
    d, n = 12, 400
    w, v = rng.normal(size=d), rng.normal(0, 0.3, (d, 2))
    x = rng.random((n, d)) * (rng.random((n, d)) < 0.4)
    y = 1.0 + x @ w + 0.5 * ((x @ v) ** 2 - (x * x) @ (v * v)).sum(axis=1)
    entries = [(int(i), int(j), float(x[i, j])) for i, j in zip(*np.nonzero(x))]
    # odd rows: a value in two parts, a null, a feature without parameters, and a vector of such features alone
    i, j, value = entries[0]
    entries[0:1] = [(i, j, value / 2), (i, j, value / 2), (i, j, None), (i, d + 3, 5.0), (n, d + 4, 1.0)]
    vectors = sparse_vectors(spark.createDataFrame(entries, "row_id long, feature_idx long, x double"), d)
    targets = spark.createDataFrame([(k, float(t)) for k, t in enumerate([*y, 1.0])], "row_id long, target double")
    joined = vectors.join(targets, "row_id")
    assert joined.count() == len({row for row, *_ in entries})
    bias, linear, factors, losses = fm_fit(joined, d, 2, passes=20, rate=0.05)
    s = x @ factors
    got = bias + x @ linear + 0.5 * (s * s - (x * x) @ (factors * factors)).sum(axis=1)
    assert np.mean((got - y) ** 2) <= 0.1 * y.var()
    assert losses[-1] < losses[1] < losses[0]


def test_fitted_machine_on_the_sparse_table(spark, sf001):
    work = new_work_dir(spark, "test-fm")
    assert fitting.fm_training_job(spark, sf001, out_dir=work).count() == 5001
    losses = {r["step"]: r["value"] for r in read_scalars(spark, f"{work}/scalars").collect()}
    assert sorted(losses) == list(range(21)) and losses[20] < 0.1 * losses[0]


def test_holdout_curve_of_saved_checkpoints(spark, sf001):
    got = {(r["run"], r["epoch"]): r for r in fitting.holdout_curve_from_params(spark, sf001, batch_size=4).collect()}
    test, x = _records(sf001, "colour_records", "test")
    saved = _table(sf001, "checkpoints")
    complete = {key for key, g in saved.groupby(["run", "epoch"]) if len(g) == 145_578}
    assert set(got) == complete and len(complete) < saved["epoch"].nunique()
    for run, epoch in sorted(complete)[:3]:
        layers = kernels.cnn_layers(_tensors(saved[(saved["run"] == run) & (saved["epoch"] == epoch)], "layer"))
        losses = _losses(kernels.cnn_forward(x, layers), test["label"].to_numpy())
        assert got[(run, epoch)]["mean_loss"] == pytest.approx(losses.mean(), rel=1e-9)
        assert got[(run, epoch)]["reported_loss"] == pytest.approx(sum(losses[s : s + 4].mean() for s in range(0, len(losses), 4)), rel=1e-9)


def _tile(row, place: int, size: int) -> np.ndarray:
    sheet = np.frombuffer(row["data"], dtype=np.uint8).reshape(row["height"], row["width"], 3)
    top, left = place // 8 * size, place % 8 * size
    return sheet[top : top + size, left : left + size]


def test_worst_predictions_per_class(spark, sf001):
    images = _table(sf001, "grey_images").merge(_table(sf001, "grey_labels")[["shard", "idx", "label"]], on=["shard", "idx"])
    images = images[images["shard"].str.contains("t10k")]
    params = _table(sf001, "model_params")
    model = _tensors(params[params["model_id"] == "soft-a"])
    x = np.frombuffer(b"".join(images["pixels"]), dtype=np.uint8).reshape(-1, 784)
    z = x / 255.0 @ model[("weight",)].reshape(10, 784).T + model[("bias",)]
    images = images.assign(loss=_losses(z, images["label"].to_numpy()))[z.argmax(axis=1) != images["label"]]
    pixels = dict(zip(images["image_id"], images["pixels"]))
    got = {r["label"]: r for r in sheets.worst_predictions_sheet(spark, sf001, k=2).collect()}
    assert set(got) == set(images["label"])
    for label, g in images.groupby("label"):
        r = got[label]
        assert r["wrong"] == len(g) and (r["height"], r["width"]) == (28, 224)
        assert r["image_ids"] == g.sort_values(["loss", "image_id"], ascending=[False, True])["image_id"].tolist()[:2]
        for place, image in enumerate(r["image_ids"]):
            grey = np.frombuffer(pixels[image], dtype=np.uint8).reshape(28, 28, 1)
            assert np.array_equal(_tile(r, place, 28), grey.repeat(3, axis=2))
        assert not _tile(r, 7, 28).any()


def test_convolution_sheets_hold_every_training_image(spark, sf001):
    train, x = _records(sf001, "colour_records", "train")
    weight = np.array([((7 * i) % 11 - 5) / 27 for i in range(162)]).reshape(6, 3, 3, 3)
    where = {record: i for i, record in enumerate(train["record_id"])}
    rows = sheets.conv_grid_log(spark, sf001).collect()
    assert sorted(i for r in rows for i in r["sample_ids"]) == sorted(where)
    for r in rows:
        assert r["height"] == 30 * -(-len(r["sample_ids"]) // 4) and r["width"] == 240
        for p in (0, len(r["sample_ids"]) - 1):
            image = x[where[r["sample_ids"][p]]]
            windows = np.lib.stride_tricks.sliding_window_view(image, (3, 3), axis=(1, 2))
            out = np.einsum("cyxij,ocij->oyx", windows, weight) + 0.5
            want = 255 * np.clip(out, 0, 1)
            for q in (0, 1):
                tile = _tile(r, 2 * p + q, 30).transpose(2, 0, 1)
                # a value on a whole number may fall either way by rounding of the sum
                assert np.all((tile <= want[3 * q : 3 * q + 3] + 1e-6) & (tile > want[3 * q : 3 * q + 3] - 1 - 1e-6))
