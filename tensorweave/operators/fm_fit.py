"""Fitting a factorization machine to sparse vectors.

The score is linear in the bias and the linear weights, so those are solved
exactly by least squares; the factors follow the gradient, each scaled by its
own recent size (Adam, Kingma and Ba 2015). Every pass over the
vectors is one Spark job that returns sums whose size depends on the number of
features, not of rows: (features + 1)^2 values once, then a few per feature.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensorweave.operators.local_sgd import tree_average
from tensorweave.session import materialize

SUMS = "rows long, vec binary, loss_sum double, loss_n long"
RIDGE = 1e-6


def sparse_vectors(entries: DataFrame, features: int, key: str = "row_id") -> DataFrame:
    """One row per key with its feature indexes and values.

    Entries of one feature are added up; a null value adds nothing, and
    features outside 0..features-1 are left out. Each list has at most
    ``features`` elements.
    """
    summed = entries.groupBy(key, "feature_idx").agg(F.coalesce(F.sum("x"), F.lit(0.0)).alias("x"))
    known = F.when(F.col("feature_idx").between(0, features - 1), F.struct("feature_idx", "x"))
    pairs = summed.groupBy(key).agg(F.sort_array(F.collect_list(known)).alias("pairs"))
    return pairs.select(key, F.col("pairs.feature_idx").alias("features"), F.col("pairs.x").alias("x"))


def _dense(pdf: pd.DataFrame, features: int) -> np.ndarray:
    """The vectors as a matrix whose first column is 1."""
    out = np.zeros((len(pdf), features + 1))
    out[:, 0] = 1.0
    rows = np.repeat(np.arange(len(pdf)), pdf["x"].map(len).to_numpy())
    if len(rows):
        out[rows, np.concatenate(pdf["features"].to_numpy()).astype(np.int64) + 1] = np.concatenate(pdf["x"].to_numpy())
    return out


def _means(vectors: DataFrame, features: int, sums) -> tuple[np.ndarray, float]:
    """Mean over all rows of what ``sums(matrix, targets)`` adds up per batch: (vector, loss)."""

    def run(chunks):
        acc, rows, loss = 0.0, 0, 0.0
        for pdf in chunks:
            for start in range(0, len(pdf), 1024):
                part = pdf.iloc[start : start + 1024]
                vec, part_loss = sums(_dense(part, features), part["target"].to_numpy())
                acc, rows, loss = acc + vec, rows + len(part), loss + part_loss
        if rows:
            yield pd.DataFrame({"rows": [rows], "vec": [(acc / rows).tobytes()], "loss_sum": [loss], "loss_n": [rows]})

    mean, _, loss, n = tree_average(vectors.mapInPandas(run, SUMS))
    return mean, loss / n


def fm_fit(vectors: DataFrame, features: int, factors: int, passes: int = 20, rate: float = 0.01, seed: int = 42):
    """(bias, linear, factors, loss of each pass) minimizing the mean squared error.

    ``vectors`` has the columns of :func:`sparse_vectors` and a ``target``. A
    pass's loss is that of the parameters it starts from; the last entry is the
    loss of the returned ones.
    """
    vectors = materialize(vectors.select("features", "x", "target"))  # read once per pass
    gram = _means(vectors, features, lambda z, y: ((z.T @ z).ravel(), 0.0))[0].reshape(features + 1, features + 1)
    gram = gram + RIDGE * np.eye(features + 1)
    linear = np.zeros(features + 1)
    v = np.random.default_rng(seed).normal(0.0, 0.02, (features, factors))
    slope, square = np.zeros_like(v), np.zeros_like(v)
    losses = []

    for step in range(passes + 1):

        def sums(z, y, linear=linear, v=v):
            x = z[:, 1:]
            s = x @ v
            pair = 0.5 * (s * s - (x * x) @ (v * v)).sum(axis=1)
            left = y - pair
            error = z @ linear - left
            by_factor = x.T @ (error[:, None] * s) - (error @ (x * x))[:, None] * v
            return np.concatenate([z.T @ left, by_factor.ravel()]), float(error @ error)

        mean, loss = _means(vectors, features, sums)
        losses.append(loss)
        if step == passes:
            break
        linear = np.linalg.solve(gram, mean[: features + 1])
        # the first pass only solves the linear part: before it, the slope would follow the missing weights
        if step:
            new = mean[features + 1 :].reshape(features, factors)
            slope, square = 0.9 * slope + 0.1 * new, 0.99 * square + 0.01 * new * new
            v = v - rate * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return float(linear[0]), linear[1:], v, losses
