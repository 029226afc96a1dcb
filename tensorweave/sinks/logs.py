"""Append-only log tables (scalar points, images) that survive restarts.

Every append is a batch of its own (:mod:`tensorweave.sinks.batches`), named by
an ``append_id``: one that the caller gives, or a fingerprint of the rows'
content. A write that stopped half way is therefore never read, a repeated
append writes nothing, and appends that run at the same time do not touch each
other's files. Two appends of equal rows that both should count need ids of
their own.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tensorweave.sinks.batches import BatchStore, Table

SCALAR_LOG_SCHEMA = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("step", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("wall_time", T.TimestampType()),
        T.StructField("run", T.StringType()),
    ]
)
SCALAR_COLUMNS = ["run", "tag", "step", "value", "wall_time"]


def content_fingerprint(df: DataFrame) -> str:
    """Order-free identity of a DataFrame's rows: count and a sum of row hashes."""
    row = df.select(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")).alias("h")
    ).collect()[0]
    return hashlib.sha1(f"{row['n']}:{row['h']}:{','.join(df.columns)}".encode()).hexdigest()[:20]


def source_fingerprint(source: DataFrame, *params) -> str:
    """Identity of a deterministic job's output, known before computing it.

    Made of the content of the job's input and its parameters, so a restart
    finds a committed append without computing its rows again, while changed
    input under the same file names is a new append.
    """
    parts = [content_fingerprint(source), *map(repr, params)]
    return hashlib.sha1("\0".join(parts).encode()).hexdigest()[:20]


def _log(spark: SparkSession, log_path: str, schema: T.StructType) -> BatchStore:
    # the task that made a picture also writes it: a folder for each run would mean to shuffle and sort all pictures by it
    pictures = any(isinstance(field.dataType, T.BinaryType) for field in schema)
    rows = Table(schema, folder="pictures") if pictures else Table(schema, folders="run")
    return BatchStore(spark, log_path, {"rows": rows})


def append_once(spark: SparkSession, log_path: str, rows: DataFrame, append_id: str | None = None) -> DataFrame:
    """Append ``rows`` to the log at ``log_path`` unless this append is committed.

    Returns the rows of this append as stored in the log.
    """
    append_id = append_id or content_fingerprint(rows)
    log = _log(spark, log_path, rows.schema)
    log.add(append_id, {"rows": rows})
    return log.read_batch("rows", append_id)


def read_log(spark: SparkSession, log_path: str, schema: T.StructType) -> DataFrame:
    """All committed rows of a log."""
    return _log(spark, log_path, schema).read("rows")


def append_scalars(spark: SparkSession, log_path: str, points: DataFrame, append_id: str | None = None) -> DataFrame:
    """Append (run, tag, step, value, wall_time) points; repeats, NaN and late times are kept."""
    rows = points.select(
        F.col("run").cast("string"), F.col("tag").cast("string"), F.col("step").cast("long"),
        F.col("value").cast("double"), F.col("wall_time").cast("timestamp"),
    )
    return append_once(spark, log_path, rows, append_id).select(*SCALAR_COLUMNS)


def read_scalars(spark: SparkSession, log_path: str) -> DataFrame:
    return read_log(spark, log_path, SCALAR_LOG_SCHEMA).select(*SCALAR_COLUMNS)


def scalar_points(run: str, tag: str, step_col: str, value_col: str, df: DataFrame, run_col: str | None = None) -> DataFrame:
    """Shape a DataFrame of (step, value) into scalar log points stamped now."""
    return df.select(
        (F.col(run_col) if run_col else F.lit(run)).alias("run"),
        F.lit(tag).alias("tag"),
        F.col(step_col).cast("long").alias("step"),
        F.col(value_col).cast("double").alias("value"),
        F.current_timestamp().alias("wall_time"),
    )
