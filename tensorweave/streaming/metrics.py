"""Structured Streaming over the metric log.

Metric points arrive as Parquet files. Two streaming aggregates are kept:
per (run, tag) the point count, last step and its value and the time span;
and hourly windows of the mean finite value. Late points must still count,
so no watermark drops them. State lies in the checkpoint folder
(``checkpointLocation``). Each micro-batch adds only the rows that it changed
to a stored table (:mod:`tensorweave.sinks.batches`), under its own number, so
a batch replayed after a restart adds nothing. Use the RocksDB state store for
large key spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tensorweave.sinks.batches import BatchStore, Table

METRIC_SCHEMA = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("step", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("wall_time", T.TimestampType()),
    ]
)


def read_metric_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of metric points from Parquet files under ``path`` (a folder or a file pattern)."""
    reader = spark.readStream.schema(METRIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def latest_per_series(points: DataFrame) -> DataFrame:
    """Per (run, tag): points, last step, its value (latest wall_time, then greatest value, NaN
    highest), and first and last wall_time. Struct ordering compares fields left to right and
    Spark orders NaN above every number."""
    last = F.max(F.struct("step", "wall_time", "value"))
    return points.groupBy("run", "tag").agg(
        F.count(F.lit(1)).alias("points"),
        F.max("step").alias("last_step"),
        last["value"].alias("last_value"),
        F.min("wall_time").alias("first_time"),
        F.max("wall_time").alias("last_time"),
    )


def hourly_windows(points: DataFrame) -> DataFrame:
    """Per (run, tag, hour of wall_time): points, finite points and the mean finite value."""
    v = F.col("value")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return points.groupBy("run", "tag", F.window("wall_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(finite, F.lit(1))).alias("finite"),
        F.avg(F.when(finite, v)).alias("mean_value"),
    ).select("run", "tag", F.col("w.start").alias("window_start"), "points", "finite", "mean_value")


def _results(agg: DataFrame, out_path: str, keys: list[str]) -> BatchStore:
    """Stored rows of an aggregate, of which the newest for each key counts."""
    values = [c for c in agg.columns if c not in keys]

    def newest(rows: DataFrame) -> DataFrame:
        last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("last"), F.max("batch").alias("batch"))
        return last.select(*keys, *[F.col(f"last.{c}").alias(c) for c in values], "batch")

    return BatchStore(agg.sparkSession, out_path, {"rows": Table(T.StructType([*agg.schema, T.StructField("batch", T.LongType())]), newest)})


def run_to_table(agg: DataFrame, out_path: str, checkpoint: str, keys: list[str]) -> DataFrame:
    """Bring a streaming aggregate up to date and return its table, one row per ``keys``.

    Everything available is processed. Each micro-batch stores the rows that it changed.
    """
    store = _results(agg, out_path, keys)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.add(str(batch_id), {"rows": batch.withColumn("batch", F.lit(batch_id).cast("long"))})

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store.read("rows").drop("batch")
