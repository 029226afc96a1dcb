"""Parameter tables: (model_id, layer, name, idx, value), flat and row-major.

A model's parameters are bounded by the model, not by the data, so loading
one model into the driver (to broadcast it) is safe; the sample tables never
make that trip.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensorweave.functions.keyed_random import keyed_normal, keyed_truncated_normal, keyed_uniform, truncated_normal_std
from tensorweave.operators.joins import lookup_join

PARAM_SCHEMA = "model_id string, layer int, name string, idx long, value double"


def load_model(params: DataFrame, model_id: str) -> dict[tuple[int, str], np.ndarray]:
    """All tensors of one model as flat float64 arrays keyed by (layer, name)."""
    pdf = (
        params.filter(F.col("model_id") == model_id)
        .select("layer", "name", "idx", "value")
        .dropDuplicates(["layer", "name", "idx"])
        .toPandas()
    )
    if pdf.empty:
        raise KeyError(f"model {model_id!r} has no parameters")
    out = {}
    for (layer, name), g in pdf.groupby(["layer", "name"]):
        g = g.sort_values("idx")
        arr = np.zeros(int(g["idx"].max()) + 1, dtype=np.float64)
        arr[g["idx"].to_numpy()] = g["value"].to_numpy(dtype=np.float64)
        out[(int(layer), str(name))] = arr
    return out


def params_frame(spark: SparkSession, model_id: str, tensors: dict[tuple[int, str], np.ndarray]) -> DataFrame:
    """A parameter table from flat arrays keyed by (layer, name)."""
    import pandas as pd

    parts = []
    for (layer, name), arr in sorted(tensors.items()):
        flat = np.asarray(arr, dtype=np.float64).ravel()
        parts.append(
            pd.DataFrame({"model_id": model_id, "layer": np.int32(layer), "name": name, "idx": np.arange(flat.size, dtype=np.int64), "value": flat})
        )
    pdf = pd.concat(parts, ignore_index=True)
    return spark.createDataFrame(pdf, PARAM_SCHEMA)


def sgd_step(params: DataFrame, grads: DataFrame, lr: float, check: bool = True) -> DataFrame:
    """value - lr * grad on equal (model_id, layer, name, idx).

    A parameter without a gradient keeps its value; a gradient without a
    parameter is an error.
    """
    key = ["model_id", "layer", "name", "idx"]
    g = grads.select(*key, F.col("grad").cast("double"))
    if check:
        orphans = g.join(params.select(*key), key, "left_anti").limit(1).collect()
        if orphans:
            raise ValueError(f"gradient without a parameter: {tuple(orphans[0])}")
    joined = params.join(g, key, "left")
    return joined.select(
        "model_id", "layer", "name", "idx", (F.col("value") - F.lit(lr) * F.coalesce("grad", F.lit(0.0))).alias("value")
    )


def param_init(
    spark: SparkSession, model_id: str, spec: Sequence[tuple[int, str, Sequence[int]]], scheme: str, seed: int, **kw
) -> DataFrame:
    """A parameter table filled by ``scheme`` from keyed randoms.

    ``spec`` lists (layer, name, shape). Schemes: ``zeros``, ``normal``
    (``std``), ``uniform`` (``bound``), ``torch_default`` (U(+-1/sqrt(fan_in)),
    fan_in from the weight's trailing dims) and ``glorot_normal`` (a normal
    truncated at two deviations and rescaled so that its variance is
    2 / (fan_in + fan_out)).
    """
    frames = []
    for layer, name, shape in spec:
        size = int(np.prod(shape))
        ids = spark.range(size).select(F.col("id").alias("idx"))
        key = (F.lit(layer), F.lit(name), F.col("idx"))
        if scheme == "zeros":
            val = F.lit(0.0)
        elif scheme == "normal":
            val = F.lit(float(kw.get("std", 0.01))) * keyed_normal(seed, f"init:{model_id}", *key)
        elif scheme == "uniform":
            b = float(kw["bound"])
            val = (keyed_uniform(seed, f"init:{model_id}", *key) * 2.0 - 1.0) * F.lit(b)
        elif scheme == "torch_default":
            fan_in = int(kw.get("fan_in") or (np.prod(shape[1:]) if len(shape) > 1 else shape[0]))
            b = 1.0 / math.sqrt(fan_in)
            val = (keyed_uniform(seed, f"init:{model_id}", *key) * 2.0 - 1.0) * F.lit(b)
        elif scheme == "glorot_normal":
            fan_out, fan_in = shape[0], int(np.prod(shape[1:])) if len(shape) > 1 else shape[0]
            std = math.sqrt(2.0 / (fan_in + fan_out)) / truncated_normal_std(2.0)
            val = F.lit(std) * keyed_truncated_normal(seed, f"init:{model_id}", 2.0, *key)
        else:
            raise ValueError(f"unknown scheme {scheme!r}")
        frames.append(
            ids.select(F.lit(model_id).alias("model_id"), F.lit(layer).cast("int").alias("layer"), F.lit(name).alias("name"), "idx", val.cast("double").alias("value"))
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Tensor roles in a parameter table: the weight-like tensor of a layer
# (``weight``, or ``linear`` for an FM's linear term), its ``bias``, and an
# FM's ``factor`` matrix, shaped (features, factors).
WEIGHT_NAMES = ("weight", "linear")
REINIT_SCHEMES = ("zeros", "normal", "uniform", "torch_default", "glorot")


def tensor_fans(params: DataFrame) -> DataFrame:
    """One row per tensor: (model_id, layer, name, size, fan_in, fan_out).

    A layer's weight-like tensor of size S next to a bias of size O is read as
    an (O, S / O) matrix: fan_in = S / O (input features, or in-channels times
    kernel area), fan_out = O; the bias shares them. An FM factor matrix of
    size S next to a linear term of size D is (D, S / D): fan_in = D,
    fan_out = S / D. The result has one row per tensor, bounded by the model
    architecture, not by any data.
    """
    sizes = params.groupBy("model_id", "layer", "name").agg((F.max("idx") + 1).alias("size"))
    layer = sizes.groupBy("model_id", "layer").agg(
        F.max(F.when(F.col("name") == "bias", F.col("size"))).alias("out"),
        F.max(F.when(F.col("name").isin(*WEIGHT_NAMES), F.col("size"))).alias("w_size"),
    )
    j = sizes.join(layer, ["model_id", "layer"])
    out = F.coalesce(F.col("out"), F.lit(1)).cast("double")
    w_in = F.coalesce(F.col("w_size").cast("double") / out, F.col("size").cast("double"))
    fan_in = F.when(F.col("name") == "factor", F.coalesce(F.col("w_size").cast("double"), F.col("size").cast("double"))).otherwise(w_in)
    fan_out = F.when(F.col("name") == "factor", F.col("size") / fan_in).otherwise(out)
    return j.select("model_id", "layer", "name", "size", fan_in.alias("fan_in"), fan_out.alias("fan_out"))


def reinit_like(params: DataFrame, scheme: str, seed: int, std: float = 0.01, bound: float = 0.05) -> DataFrame:
    """Fresh values for every (model_id, layer, name, idx) of ``params``.

    Rows equal in the key are copies and give one row. Schemes, per tensor:

    - ``zeros``: 0.
    - ``normal``: N(0, std^2) for weight-like and factor tensors, bias 0.
    - ``uniform``: U(+-bound) everywhere.
    - ``torch_default``: what a freshly built layer of the original framework
      holds: weight-like tensors and biases U(+-1/sqrt(fan_in)), FM factors
      N(0, 1).
    - ``glorot``: what the other framework's dense layer and FM hold: weights
      U(+-sqrt(6 / (fan_in + fan_out))), biases 0, FM factors a normal
      truncated at two deviations with variance 2 / (fan_in + fan_out).

    Every draw is keyed by (seed, model_id, layer, name, idx), so the table is
    the same on any partitioning. The per-tensor fan table joined in has one
    row per tensor, and is broadcast after that is checked.
    """
    if scheme not in REINIT_SCHEMES:
        raise ValueError(f"unknown scheme {scheme!r}; expected one of {REINIT_SCHEMES}")
    keys = ["model_id", "layer", "name", "idx"]
    rows = params.select(*keys).dropDuplicates(keys)
    fans = tensor_fans(rows)
    j = lookup_join(rows, fans, ["model_id", "layer", "name"], how="inner", salt_by=["idx"])
    key = (F.col("model_id"), F.col("layer"), F.col("name"), F.col("idx"))
    uni = keyed_uniform(seed, "reinit", *key) * 2.0 - 1.0
    name = F.col("name")
    is_weight = name.isin(*WEIGHT_NAMES)
    is_factor = name == "factor"
    if scheme == "zeros":
        val = F.lit(0.0)
    elif scheme == "normal":
        val = F.when(is_weight | is_factor, F.lit(std) * keyed_normal(seed, "reinit", *key)).otherwise(F.lit(0.0))
    elif scheme == "uniform":
        val = uni * F.lit(bound)
    elif scheme == "torch_default":
        val = F.when(is_factor, keyed_normal(seed, "reinit", *key)).otherwise(uni / F.sqrt(F.col("fan_in")))
    else:
        glorot_sd = F.sqrt(F.lit(2.0) / (F.col("fan_in") + F.col("fan_out"))) / F.lit(truncated_normal_std(2.0))
        val = (
            F.when(is_factor, glorot_sd * keyed_truncated_normal(seed, "reinit", 2.0, *key))
            .when(is_weight, uni * F.sqrt(F.lit(6.0) / (F.col("fan_in") + F.col("fan_out"))))
            .otherwise(F.lit(0.0))
        )
    return j.select("model_id", F.col("layer").cast("int"), "name", F.col("idx").cast("long"), val.cast("double").alias("value"))
