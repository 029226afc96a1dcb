"""Gradients of mini-batch mean losses for linear and softmax models.

Linear regression on squared error aggregates in plain Spark expressions:
for each batch, 2 * mean((yhat - y) * x_i) and 2 * mean(yhat - y). Wider models
are differentiated in NumPy where their samples lie, and every task gives only
sums of gradients: one per batch that it holds rows of, or a single one where
the sum over all batches is wanted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensorweave.operators.local_sgd import flatten, layout_of, tree_average, unflatten

GRAD_SCHEMA = "batch_id long, name string, idx long, grad double"


def usable_regression_rows(df: DataFrame, features: str = "features", target: str = "target", d: int = 2) -> tuple[DataFrame, DataFrame]:
    """(usable rows, rows left out): exactly ``d`` non-null features and a target."""
    x = F.col(features)
    ok = x.isNotNull() & (F.size(x) == d) & F.forall(x, lambda e: e.isNotNull()) & F.col(target).isNotNull()
    reason = (
        F.when(x.isNull(), F.lit("null features"))
        .when(F.size(x) != d, F.lit("feature count"))
        .when(F.exists(x, lambda e: e.isNull()), F.lit("null feature"))
        .when(F.col(target).isNull(), F.lit("null target"))
    )
    return df.filter(ok), df.filter(~ok).withColumn("reason", reason)


def mse_batch_gradients(df: DataFrame, weight: np.ndarray, bias: float, features: str = "features", target: str = "target", batch: str = "batch_id") -> DataFrame:
    """Per batch: gradient of mean((x.w + b - y)^2) at fixed (w, b)."""
    weight = np.asarray(weight, dtype=np.float64).ravel()
    x = F.col(features)
    yhat = F.lit(float(bias))
    for i, w in enumerate(weight):
        yhat = yhat + x[i] * F.lit(float(w))
    r = F.lit(2.0) * (yhat - F.col(target))
    aggs = [F.avg(r * x[i]).alias(f"w{i}") for i in range(weight.size)] + [F.avg(r).alias("b0")]
    per_batch = df.groupBy(batch).agg(*aggs)
    items = [F.struct(F.lit("weight").alias("name"), F.lit(i).cast("long").alias("idx"), F.col(f"w{i}").alias("grad")) for i in range(weight.size)]
    items.append(F.struct(F.lit("bias").alias("name"), F.lit(0).cast("long").alias("idx"), F.col("b0").alias("grad")))
    return per_batch.select(F.col(batch).cast("long").alias("batch_id"), F.explode(F.array(*items)).alias("g")).select(
        "batch_id", "g.name", "g.idx", "g.grad"
    )


def softmax_grad_numpy(x: np.ndarray, labels: np.ndarray, weight: np.ndarray, bias: np.ndarray):
    """Mean cross-entropy, dW and db of logits = x W^T + b for one batch."""
    z = x @ weight.T + bias
    z = z - z.max(axis=1, keepdims=True)
    p = np.exp(z)
    p /= p.sum(axis=1, keepdims=True)
    n = x.shape[0]
    loss = float(-np.log(p[np.arange(n), labels]).mean())
    p[np.arange(n), labels] -= 1.0
    p /= n
    return loss, p.T @ x, p.sum(axis=0)


def softmax_batch_gradients(df: DataFrame, weight: np.ndarray, bias: np.ndarray, pixels: str = "pixels", label: str = "label", batch: str = "batch_id") -> DataFrame:
    """Per batch: gradient of mean cross-entropy of softmax(W x + b), x = pixels / 255.

    Each task sums the outer products of successive rows of a batch, so rows
    that are already in order of their batches give one sum per batch, and only
    these sums are shuffled.
    """
    bc = df.sparkSession.sparkContext.broadcast((np.asarray(weight, dtype=np.float64), np.asarray(bias, dtype=np.float64)))
    classes, d = np.asarray(weight).shape

    def sums(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for pdf in chunks:
            for number, part in pdf.groupby(batch, sort=False):
                x = np.frombuffer(b"".join(part[pixels].tolist()), dtype=np.uint8).reshape(len(part), d).astype(np.float64) / 255.0
                _, dw, db = softmax_grad_numpy(x, part[label].to_numpy(dtype=np.int64), *bc.value)
                total = np.append(dw.ravel(), db) * len(part)
                if held is not None and held[0] == number:
                    held = number, held[1] + len(part), held[2] + total
                else:
                    if held is not None:
                        yield pd.DataFrame({"batch_id": [held[0]], "n": [held[1]], "total": [held[2].tobytes()]})
                    held = number, len(part), total
        if held is not None:
            yield pd.DataFrame({"batch_id": [held[0]], "n": [held[1]], "total": [held[2].tobytes()]})

    def mean(parts: pd.DataFrame) -> pd.DataFrame:
        grad = sum(np.frombuffer(t, dtype=np.float64) for t in parts["total"]) / parts["n"].sum()
        idx = np.append(np.arange(classes * d), np.arange(classes))
        name = np.repeat(["weight", "bias"], [classes * d, classes])
        return pd.DataFrame({"batch_id": parts["batch_id"].iloc[0], "name": name, "idx": idx, "grad": grad})

    # a batch has at most as many sums as rows
    parts = df.select(batch, pixels, label).mapInPandas(sums, "batch_id long, n long, total binary")
    return parts.groupBy("batch_id").applyInPandas(mean, GRAD_SCHEMA)


def gradient_sum(df: DataFrame, key: str, batch_size: int, decode: Callable, loss_and_grads: Callable, layers: dict) -> dict:
    """Sum of the mean-loss gradients of all batches of ``df`` at fixed parameters.

    Batches are cut in ascending ``key``, which is unique. A row weighs one over
    its batch's size, and only the last batch can be short, so apart from the
    few keys of that one no order is needed: every task sums its own rows, and
    the sums are added up in a tree.
    """
    layout = layout_of(layers)
    n = df.select(key).count()
    if n == 0:
        return {k: np.zeros(shape) for k, shape in layout}
    short = n % batch_size
    last = [r[0] for r in df.select(key).orderBy(F.desc(key)).limit(short).collect()] if short else []
    weight = F.when(F.col(key).isin(last), F.lit(1.0 / max(short, 1))).otherwise(F.lit(1.0 / batch_size))
    bc = df.sparkSession.sparkContext.broadcast(flatten(layers, layout))

    def sums(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(len(bc.value)), 0
        for pdf in chunks:
            for share, alike in pdf.groupby("__weight"):
                for start in range(0, len(alike), batch_size):
                    part = alike.iloc[start : start + batch_size]
                    _, grads = loss_and_grads(*decode(part), unflatten(bc.value, layout))
                    total += flatten(grads, layout) * (len(part) * share)
                    rows += len(part)
        if rows:
            yield pd.DataFrame({"rows": [rows], "vec": [(total / rows).tobytes()], "loss_sum": [0.0], "loss_n": [0]})

    parts = df.withColumn("__weight", weight).mapInPandas(sums, "rows long, vec binary, loss_sum double, loss_n long")
    mean, rows, _, _ = tree_average(parts)
    return unflatten(mean * rows, layout)


def accumulate(batch_grads: DataFrame) -> DataFrame:
    """Sum of every batch's gradient at fixed weights (no update in between)."""
    return batch_grads.groupBy("name", "idx").agg(F.sum("grad").alias("grad"))
