"""Scalar metric-log jobs: restart-safe append, compaction and streaming summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensorweave.session import new_work_dir, read_table
from tensorweave.sinks.compact import merge_into_compact
from tensorweave.sinks.logs import append_scalars, source_fingerprint
from tensorweave.streaming.metrics import hourly_windows, latest_per_series, read_metric_stream, run_to_table


def scalar_log_append_table(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Append every metric point to a run-partitioned scalar log, then repeat the append as a
    restart would; the log holds each point once and the appended rows are returned."""
    points = read_table(spark, data_dir, "metric_points")
    log_path = log_path or new_work_dir(spark, "scalar-log")
    append_id = source_fingerprint(points, "scalar_log_append")
    append_scalars(spark, log_path, points, append_id=append_id)
    return append_scalars(spark, log_path, points, append_id=append_id)


def metric_log_compact_table(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the metric points into a compact (run, tag, step) table; merging them again is a no-op."""
    points = read_table(spark, data_dir, "metric_points")
    store = store or new_work_dir(spark, "metric-compact")
    merge_into_compact(spark, store, points)
    return merge_into_compact(spark, store, points)


def _metric_files(data_dir: str) -> str:
    # a file pattern (not a bare file path) lets the file stream source list the table's files
    return f"{data_dir.rstrip('/')}/metric_points.parque[t]"


def metric_stream_latest_table(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream the metric points into per-series counts, last step and value."""
    work = work or new_work_dir(spark, "metric-stream-latest")
    stream = read_metric_stream(spark, _metric_files(data_dir))
    result = run_to_table(latest_per_series(stream), f"{work}/result", f"{work}/checkpoint", ["run", "tag"])
    return result.select(
        "run", "tag", F.col("points").cast("long"), "last_step", "last_value", "first_time", "last_time"
    )


def metric_stream_windows_table(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream the metric points into hourly windows of the mean finite value."""
    work = work or new_work_dir(spark, "metric-stream-windows")
    stream = read_metric_stream(spark, _metric_files(data_dir))
    result = run_to_table(hourly_windows(stream), f"{work}/result", f"{work}/checkpoint", ["run", "tag", "window_start"])
    return result.select(
        "run", "tag", "window_start", F.col("points").cast("long"), F.col("finite").cast("long"), "mean_value"
    )


SCALAR_LOG_APPEND_SQL = "SELECT run, tag, step, value, wall_time FROM metric_points"

METRIC_LOG_COMPACT_SQL = """
SELECT run, tag, step, value, wall_time FROM (
  SELECT *, row_number() OVER (PARTITION BY run, tag, step
                               ORDER BY wall_time DESC, isnan(value) DESC, value DESC) AS rn
  FROM metric_points)
WHERE rn = 1
"""

METRIC_STREAM_LATEST_SQL = """
SELECT run, tag, count(*)::BIGINT AS points, max(step) AS last_step,
       arg_max(value, (step, wall_time, isnan(value), value)) AS last_value,
       min(wall_time) AS first_time, max(wall_time) AS last_time
FROM metric_points GROUP BY run, tag
"""

METRIC_STREAM_WINDOWS_SQL = """
SELECT run, tag, date_trunc('hour', wall_time) AS window_start, count(*)::BIGINT AS points,
       count(*) FILTER (WHERE isfinite(value))::BIGINT AS finite,
       avg(value) FILTER (WHERE isfinite(value)) AS mean_value
FROM metric_points GROUP BY ALL
"""
