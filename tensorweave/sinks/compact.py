"""A compact metric table: one value per (run, tag, step), the latest written.

The row kept per key is the greatest (wall_time, value) with NaN above every
number. That rule gives the same table in whatever order and split points are
merged, so merges may run at the same time, and merging the same points again
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensorweave.sinks.batches import BatchStore, Table
from tensorweave.sinks.logs import content_fingerprint

COLUMNS = ["run", "tag", "step", "value", "wall_time"]
SCHEMA = "run string, tag string, step long, value double, wall_time timestamp"


def compact_rows(points: DataFrame) -> DataFrame:
    best = F.max(F.struct("wall_time", "value"))
    return points.groupBy("run", "tag", "step").agg(best.alias("b")).select(
        "run", "tag", "step", F.col("b.value").alias("value"), F.col("b.wall_time").alias("wall_time")
    )


def compact_store(spark: SparkSession, folder: str) -> BatchStore:
    return BatchStore(spark, folder, {"points": Table(SCHEMA, compact_rows, folders="run")})


def merge_into_compact(spark: SparkSession, folder: str, points: DataFrame) -> DataFrame:
    """Upsert ``points`` and return the table after the merge."""
    incoming = points.select(
        F.col("run").cast("string"), F.col("tag").cast("string"), F.col("step").cast("long"),
        F.col("value").cast("double"), F.col("wall_time").cast("timestamp"),
    )
    store = compact_store(spark, folder)
    store.add(content_fingerprint(incoming), {"points": compact_rows(incoming)})
    return store.read("points")
