"""Helpers shared by the searches over embedding vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds neither nulls nor non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of doubles of equal width; components that shorter vectors lack are 0."""
    rows = vectors.tolist()
    if all(len(r) == width for r in rows):
        return np.array(rows, np.float64).reshape(len(rows), width)
    out = np.zeros((len(rows), width))
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out


def blocks(rows: DataFrame, key: str, salt: Column, size: int, name: str) -> DataFrame:
    """Number the rows of each ``key`` into blocks of about ``size`` rows in column ``name``.

    Adds ``name`` (from 0) and ``name + "s"``, how many blocks the key has.
    """
    counts = rows.groupBy(key).agg(F.ceil(F.count("*") / size).cast("int").alias(f"{name}s"))
    return rows.join(counts, key).withColumn(name, F.pmod(salt, F.col(f"{name}s")).cast("int"))


def every(count: str | Column) -> Column:
    """One row for each number below ``count``."""
    count = F.col(count) if isinstance(count, str) else count
    return F.explode(F.sequence(F.lit(0), count - 1))
