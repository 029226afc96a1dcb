"""Gradients of supplied classifiers against plain NumPy loops over the same batches."""

from __future__ import annotations

import numpy as np
import pytest

from tensorweave.functions.kernels import cnn_layers, cnn_loss_and_grads
from tensorweave.operators.params import load_model
from tensorweave.plans.gradients import cnn_gradient_sum_table, softmax_batch_gradient_table
from tensorweave.session import read_table


def test_softmax_gradient_of_each_batch(spark, sf001):
    shown = {(r.shard, r.idx): r for r in read_table(spark, sf001, "grey_images").collect() if "t10k" not in r.shard}
    labels = {(r.shard, r.idx): r.label for r in read_table(spark, sf001, "grey_labels").collect()}
    rows = sorted((r.image_id, labels[k], bytes(r.pixels)) for k, r in shown.items() if k in labels and len(r.pixels) == 784)
    model = load_model(read_table(spark, sf001, "model_params"), "soft-a")
    weight, bias = model[(0, "weight")].reshape(10, 784), model[(0, "bias")]
    size = 32
    got = softmax_batch_gradient_table(spark, sf001, size).toPandas()
    assert len(got) == -(-len(rows) // size) * 7850
    for number, batch in got.groupby("batch_id"):
        part = rows[number * size : (number + 1) * size]
        grad_w, grad_b = np.zeros((10, 784)), np.zeros(10)
        for _, label, pixels in part:
            x = np.frombuffer(pixels, np.uint8) / 255.0
            z = weight @ x + bias
            p = np.exp(z - z.max()) / np.exp(z - z.max()).sum()
            p[label] -= 1
            grad_w += np.outer(p, x) / len(part)
            grad_b += p / len(part)
        batch = batch.sort_values("idx")
        assert np.allclose(batch[batch.name == "weight"].grad, grad_w.ravel(), atol=1e-12)
        assert np.allclose(batch[batch.name == "bias"].grad, grad_b, atol=1e-12)


@pytest.mark.parametrize("size", [32, 7])
def test_cnn_gradient_sum(spark, sf0001, size):
    rows = [r for r in read_table(spark, sf0001, "colour_records").collect() if r.split == "train" and 0 <= r.label <= 9 and len(r.pixels) == 3072]
    rows.sort(key=lambda r: r.record_id)
    layers = cnn_layers(load_model(read_table(spark, sf0001, "model_params"), "cnn-a"))
    want = {k: np.zeros(v.shape) for k, v in layers.items()}
    for i in range(0, len(rows), size):
        part = rows[i : i + size]
        x = np.stack([np.frombuffer(r.pixels, np.uint8).reshape(3, 32, 32) for r in part]) / 255.0
        for k, g in cnn_loss_and_grads(x, np.array([r.label for r in part]), layers)[1].items():
            want[k] += g
    got = cnn_gradient_sum_table(spark, sf0001, size).toPandas()
    assert len(got) == 145_578
    for (layer, name), grads in got.groupby(["layer", "name"]):
        assert np.allclose(grads.sort_values("idx").grad, want[layer, name].ravel(), atol=1e-9)
