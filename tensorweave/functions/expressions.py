"""Arithmetic over constant weights as single Spark SQL expressions.

A model with hundreds of constant weights unrolled term by term through the
Column API costs one JVM round trip per term when the plan is built (seconds
for a 64 x 10 layer). Written as one SQL expression string, the same sum is
parsed in one call, and it compiles into the same whole-stage generated code.
Terms are added left to right, as the unrolled Column form would.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def double_sql(v: float) -> str:
    """A double literal in Spark SQL that reads back as exactly ``v``."""
    v = float(v)
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    text = repr(v).upper() + "D"
    return f"({text})" if v < 0 else text


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def element_sql(col: str, i: int) -> str:
    """Element ``i`` (0-based) of an array column, widened to double."""
    return f"CAST({quoted(col)}[{i}] AS DOUBLE)"


def affine_sql(terms: Sequence[str], weights: np.ndarray, bias: float) -> str:
    """bias + sum_i weights[i] * terms[i], added left to right."""
    parts = [double_sql(bias)]
    parts += [f"{t} * {double_sql(w)}" for t, w in zip(terms, np.asarray(weights, dtype=np.float64).ravel())]
    return "(" + " + ".join(parts) + ")"


def dense_layer_expr(col: str, weight: np.ndarray, bias: np.ndarray) -> Column:
    """W x + b for an array column as an array column of outputs; W is (out, in)."""
    weight = np.atleast_2d(np.asarray(weight, dtype=np.float64))
    bias = np.asarray(bias, dtype=np.float64).ravel()
    xs = [element_sql(col, i) for i in range(weight.shape[1])]
    outs = [affine_sql(xs, weight[o], bias[o]) for o in range(weight.shape[0])]
    return F.expr("array(" + ", ".join(outs) + ")")
