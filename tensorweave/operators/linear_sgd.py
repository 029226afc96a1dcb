"""Exact mini-batch SGD for linear regression as a parallel prefix.

For squared error, one step on batch b is affine in the parameters
theta = (w, b):  theta' = (I - 2 lr / m_b * G_b) theta + 2 lr / m_b * h_b,
with G_b = sum x~ x~^T and h_b = sum x~ y over the batch (x~ = [x, 1]).
Affine maps compose associatively, so the strictly sequential loop becomes:

1. one aggregate of per-batch sums (G_b, h_b, m_b, sum y^2);
2. going up, ``CHUNK`` consecutive maps at a time are composed into one, until
   a single map per epoch is left;
3. those give the parameters after every epoch, and going down again, the
   parameters at the start of every chunk;
4. each chunk of batches is replayed from its start to get every batch's loss
   before its step, for the per-epoch training loss.

A chunk has the same size however many rows there are; more rows mean more
levels. The result equals the sequential loop up to floating-point
reassociation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensorweave.session import materialize

# Consecutive batches, or maps of one level, that one task composes.
CHUNK = 2048
MAPS = "epoch int, part long, map binary"
STARTS = "epoch int, part long, run int, theta binary"


def batch_sums(rows: DataFrame, d: int, features: str = "features", target: str = "target") -> DataFrame:
    """Per (epoch, batch_id): m, G (upper triangle incl. bias), h and sum y^2."""
    x = F.col(features)
    xt = [x[i].cast("double") for i in range(d)] + [F.lit(1.0)]
    y = F.col(target).cast("double")
    aggs = [F.count(F.lit(1)).alias("m"), F.sum(y * y).alias("s")]
    for i in range(d + 1):
        for j in range(i, d + 1):
            aggs.append(F.sum(xt[i] * xt[j]).alias(f"g{i}_{j}"))
        aggs.append(F.sum(xt[i] * y).alias(f"h{i}"))
    return rows.groupBy("epoch", "batch_id").agg(*aggs)


def _unpack(row, d: int):
    k = d + 1
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            g[i, j] = g[j, i] = row[f"g{i}_{j}"]
    h = np.array([row[f"h{i}"] for i in range(k)])
    return float(row["m"]), g, h, float(row["s"])


def _apply(one: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """A map is the matrix [A | c]; this is A theta + c."""
    return one[:, :-1] @ theta + one[:, -1]


def _compose(maps: Sequence[np.ndarray]) -> np.ndarray:
    """One map that does what all ``maps`` do in turn."""
    whole = np.eye(*maps[0].shape)
    for one in maps:
        whole = one[:, :-1] @ whole
        whole[:, -1] += one[:, -1]
    return whole


def _read(data: bytes, k: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.float64).reshape(k, k + 1)


def _batch_maps(sums: DataFrame, d: int, lr: float) -> DataFrame:
    """The composed map of every chunk of batches."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        maps = []
        for row in rows.sort_values("batch_id").to_dict("records"):
            m, g, h, _ = _unpack(row, d)
            maps.append(np.column_stack([np.eye(d + 1) - (2.0 * lr / m) * g, (2.0 * lr / m) * h]))
        return pd.DataFrame({"epoch": rows["epoch"].iloc[:1], "part": rows["part"].iloc[:1], "map": [_compose(maps).tobytes()]})

    return sums.groupBy("epoch", "part").applyInPandas(run, MAPS)


def _next_level(maps: DataFrame, k: int) -> DataFrame:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        whole = _compose([_read(m, k) for m in rows.sort_values("part")["map"]])
        return pd.DataFrame({"epoch": rows["epoch"].iloc[:1], "part": rows["part"].iloc[:1] // CHUNK, "map": [whole.tobytes()]})

    return maps.groupBy("epoch", F.floor(F.col("part") / CHUNK)).applyInPandas(run, MAPS)


def _starts_below(starts: DataFrame, maps: DataFrame, k: int) -> DataFrame:
    """Parameters at the start of every map, from those at the start of every group of maps."""

    def run(above: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows, out = rows.sort_values("part"), []
        for number, data in zip(above["run"], above["theta"], strict=True):
            theta = np.frombuffer(data, dtype=np.float64)
            for part, one in zip(rows["part"], rows["map"], strict=True):
                out.append((rows["epoch"].iloc[0], part, number, theta.tobytes()))
                theta = _apply(_read(one, k), theta)
        return pd.DataFrame(out, columns=["epoch", "part", "run", "theta"])

    groups = maps.groupBy("epoch", F.floor(F.col("part") / CHUNK))
    return starts.groupBy("epoch", "part").cogroup(groups).applyInPandas(run, STARTS)


def _losses(starts: DataFrame, sums: DataFrame, d: int, lr: float) -> DataFrame:
    """Sum and number of the batch losses of each chunk and run."""

    def run(above: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        batches, out = [_unpack(r, d) for r in rows.sort_values("batch_id").to_dict("records")], []
        for number, data in zip(above["run"], above["theta"], strict=True):
            theta, total = np.frombuffer(data, dtype=np.float64), 0.0
            for m, g, h, s in batches:
                total += (theta @ g @ theta - 2.0 * h @ theta + s) / m
                theta = theta - (2.0 * lr / m) * (g @ theta - h)
            out.append((number, total, len(batches)))
        return pd.DataFrame(out, columns=["run", "loss", "batches"])

    return starts.groupBy("epoch", "part").cogroup(sums.groupBy("epoch", "part")).applyInPandas(run, "run int, loss double, batches long")


def sgd_fit(sums: DataFrame, d: int, lr: float, order: Sequence[int], theta: np.ndarray | None = None) -> tuple[list[np.ndarray], list[float | None]]:
    """Run the SGD over per-batch sums of :func:`batch_sums`.

    ``order`` names the epochs whose batches are visited in turn; an epoch that
    it names again is run again in the same order. Starts from ``theta``, by
    default zero. Returns the parameters after each run and its mean batch loss.
    """
    k = d + 1
    sums = materialize(sums.withColumn("part", F.floor(F.col("batch_id") / CHUNK)))
    levels = [materialize(_batch_maps(sums, d, lr))]
    while levels[-1].where("part > 0").limit(1).count():
        levels.append(materialize(_next_level(levels[-1], k)))
    whole = {r["epoch"]: _read(r["map"], k) for r in levels[-1].collect()}
    theta = np.zeros(k) if theta is None else np.asarray(theta, dtype=np.float64)
    starts, thetas = [], []
    for number, epoch in enumerate(order):
        if epoch in whole:
            starts.append((epoch, 0, number, theta.tobytes()))
            theta = _apply(whole[epoch], theta)
        thetas.append(theta)
    below = sums.sparkSession.createDataFrame(starts, STARTS)
    for maps in reversed(levels[:-1]):
        below = _starts_below(below, maps, k)
    losses = _losses(below, sums, d, lr).groupBy("run").agg(F.sum("loss") / F.sum("batches")).collect()
    by_run = dict(map(tuple, losses))
    return thetas, [by_run.get(number) for number in range(len(order))]
