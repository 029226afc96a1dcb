"""Lookup joins that stay safe when one key is hot.

A lookup table (vocabulary, embeddings, model parameters) is broadcast only
after its number of rows and their size are checked against bounds. Beyond the bound the join is a
shuffle join. When the session runs adaptive execution with skew-join
splitting, a plain shuffle join is used: at run time Spark splits any
partition of the large side that a hot key has swollen into many tasks, each
joined with the matching lookup partition, and no lookup row is copied ahead
of need. Otherwise every key is spread over ``salt_buckets`` reducers: the
large side takes a salt from a hash of its own row identity and the lookup
side is repeated once per salt, so a key holding a third of all rows lands on
``salt_buckets`` tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 << 20
SALT_BUCKETS = 32
# Join types whose left (large) side adaptive execution can split.
SKEW_SPLIT_JOINS = ("inner", "left", "left_outer", "left_semi", "left_anti", "semi", "anti")


def skew_join_splitting(spark) -> bool:
    """Whether the session's adaptive execution splits skewed join partitions."""
    conf = spark.conf
    return conf.get("spark.sql.adaptive.enabled", "true").lower() == "true" and conf.get(
        "spark.sql.adaptive.skewJoin.enabled", "true"
    ).lower() == "true"


def _value_bytes(field: T.StructField) -> Column:
    """About the bytes that a column's value takes in memory."""
    value, kind = F.col(f"`{field.name}`"), field.dataType
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(value)
    elif isinstance(kind, T.ArrayType) and isinstance(kind.elementType, (T.NumericType, T.BooleanType, T.DateType, T.TimestampType)):
        size = F.size(value) * 8
    elif isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
        size = F.octet_length(value.cast("string")) * 2
    else:
        return F.lit(8)
    return F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)) + 16


def fits_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether a table is small enough, in rows and in bytes, to be sent whole to every executor."""
    width = reduce(Column.__add__, map(_value_bytes, df.schema.fields), F.lit(0)).cast("long")
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return rows <= row_limit and size <= byte_limit


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "left",
    salt_by: Sequence[str] | None = None,
    row_limit: int = BROADCAST_ROW_LIMIT,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``big`` to a lookup table ``small`` on equal ``on`` columns.

    ``salt_by`` names columns of ``big`` that identify a row (used only when
    the lookup side is too large to broadcast).
    """
    on = list(on)
    if fits_broadcast(small, row_limit):
        return big.join(F.broadcast(small), on, how)
    if how in SKEW_SPLIT_JOINS and skew_join_splitting(big.sparkSession):
        return big.join(small, on, how)
    salt_cols = list(salt_by) if salt_by else [c for c in big.columns if c not in on][:4] or on
    salted_big = big.withColumn("__salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)).cast("int"))
    salts = F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    salted_small = small.select("*", salts.alias("__salt"))
    return salted_big.join(salted_small, on + ["__salt"], how).drop("__salt")
