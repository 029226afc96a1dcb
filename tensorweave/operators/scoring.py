"""Batch scoring with small models as Spark expressions.

Linear and factorization-machine models are evaluated as column
expressions: short vectors are unrolled into plain arithmetic that stays
inside whole-stage code generation; wide ones use ``aggregate``/``zip_with``
over literal weight arrays. Sparse inputs (one row per non-zero entry) meet
the parameters through a size-checked broadcast join and one aggregate.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensorweave.functions.expressions import affine_sql, element_sql
from tensorweave.operators.joins import lookup_join

UNROLL_LIMIT = 64


def _dot(x: Column, w: np.ndarray) -> Column:
    """x . w for an array column x and a constant vector w."""
    w = np.asarray(w, dtype=np.float64)
    if w.size <= UNROLL_LIMIT:
        expr = F.lit(0.0)
        for i, wi in enumerate(w):
            expr = expr + x[i].cast("double") * F.lit(float(wi))
        return expr
    lits = F.array(*[F.lit(float(v)) for v in w])
    return F.aggregate(F.zip_with(x, lits, lambda a, b: a.cast("double") * b), F.lit(0.0), lambda acc, v: acc + v)


def well_formed(x: Column, length: int) -> Column:
    """Non-null list of exactly ``length`` non-null elements."""
    return x.isNotNull() & (F.size(x) == length) & F.forall(x, lambda e: e.isNotNull())


def linear_score(df: DataFrame, col: str, weight: np.ndarray, bias: np.ndarray, out: str = "prediction") -> DataFrame:
    """x W^T + b with W shaped (out, in); one output gives a double, more give a list.

    Rows whose features are null, hold a null or have another length get null.
    """
    weight = np.atleast_2d(np.asarray(weight, dtype=np.float64))
    bias = np.asarray(bias, dtype=np.float64).ravel()
    n_out, n_in = weight.shape
    x = F.col(col)
    ok = well_formed(x, n_in)
    outs = [_dot(x, weight[o]) + F.lit(float(bias[o])) for o in range(n_out)]
    value = outs[0] if n_out == 1 else F.array(*outs)
    return df.withColumn(out, F.when(ok, value))


def fm_score_dense(df: DataFrame, col: str, bias: float, w: np.ndarray, v: np.ndarray, out: str = "score") -> DataFrame:
    """b + w.x + 1/2 sum_f [(sum_i V_if x_i)^2 - sum_i V_if^2 x_i^2] on a dense vector.

    Floats are widened to double before any arithmetic. The pair sum is the
    O(k d) form of sum_{i<j} <V_i, V_j> x_i x_j. A null vector, a null element
    or another length gives a null score.
    """
    w = np.asarray(w, dtype=np.float64)
    v = np.asarray(v, dtype=np.float64)
    ok = well_formed(F.col(col), w.size)
    xs = [element_sql(col, i) for i in range(w.size)]
    lin = affine_sql(xs, w, bias)
    pair = ["0.0D"]
    for f in range(v.shape[1]):
        s = affine_sql(xs, v[:, f], 0.0)
        q = affine_sql([f"{x} * {x}" for x in xs], v[:, f] * v[:, f], 0.0)
        pair.append(f"{s} * {s} - {q}")
    score = F.expr(f"{lin} + 0.5D * ({' + '.join(pair)})")
    return df.withColumn(out, F.when(ok, score))


def fm_model_table(spark, w: np.ndarray, v: np.ndarray) -> DataFrame:
    """Per-feature parameters (feature_idx, w, v array) for sparse scoring."""
    import pandas as pd

    pdf = pd.DataFrame({"feature_idx": np.arange(len(w), dtype=np.int64), "w": np.asarray(w, dtype=np.float64)})
    pdf["v"] = [list(map(float, row)) for row in np.asarray(v, dtype=np.float64)]
    return spark.createDataFrame(pdf, "feature_idx long, w double, v array<double>")


def fm_score_sparse(entries: DataFrame, model: DataFrame, bias: float, k: int, key: str = "row_id") -> DataFrame:
    """FM score of sparse vectors given as (key, feature_idx, x) entries.

    x_i sums the entries of feature i (null x adds nothing; repeated rows
    count each time). Entries whose feature has no parameters add nothing and
    are counted in ``unknown_entries``. Both sums are aggregates with a
    map-side step: each task first collapses its entries per (vector,
    feature), so even a vector holding a third of all entries reaches the
    shuffle as at most one row per feature and task. The parameter join is a
    checked broadcast.
    """
    per_feature = entries.groupBy(key, "feature_idx").agg(
        F.coalesce(F.sum("x"), F.lit(0.0)).alias("x"), F.count(F.lit(1)).alias("entries")
    )
    joined = lookup_join(per_feature, model, ["feature_idx"], "left", salt_by=[key, "feature_idx"])
    known = F.col("w").isNotNull()
    aggs = [
        F.sum(F.when(known, F.col("w") * F.col("x")).otherwise(F.lit(0.0))).alias("lin"),
        F.sum(F.when(~known, F.col("entries")).otherwise(F.lit(0))).alias("unknown_entries"),
    ]
    for f in range(k):
        vx = F.when(known, F.col("v")[f] * F.col("x")).otherwise(F.lit(0.0))
        aggs += [F.sum(vx).alias(f"s{f}"), F.sum(vx * vx).alias(f"q{f}")]
    summed = joined.groupBy(key).agg(*aggs)
    pair = F.lit(0.0)
    for f in range(k):
        pair = pair + F.col(f"s{f}") * F.col(f"s{f}") - F.col(f"q{f}")
    return summed.select(
        key, (F.lit(float(bias)) + F.col("lin") + F.lit(0.5) * pair).alias("score"), F.col("unknown_entries").cast("long")
    )


def argmax_first(values: Column) -> Column:
    """Index of the greatest element; ties go to the lowest index."""
    m = F.array_max(values)
    return (F.array_position(values, m) - 1).cast("int")
