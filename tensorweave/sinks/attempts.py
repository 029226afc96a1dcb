"""Write-once folders for results that a restart may produce again.

Each attempt writes into a fresh folder ``<folder>/attempt=<token>`` and, once
the write has succeeded, commits it by creating the empty marker
``<folder>/_COMMITTED-<token>``. Nothing is ever overwritten or deleted: a
crashed attempt leaves an uncommitted folder that readers ignore, and a
repeated attempt of a deterministic step commits an equal copy. Readers take
the committed attempt whose token sorts first.

The tables that a job leaves for others (:func:`write_output`) are kept the same
way, but there a repeated run may hold new rows, so :func:`read_output` takes the
attempt committed last.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

COMMIT_PREFIX = "_COMMITTED-"


def _hadoop_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def subfolders(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of the entries of ``folder`` that start with ``prefix``, sorted."""
    fs, p = _hadoop_path(spark, folder)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(n for n in names if n.startswith(prefix))


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """Path of the committed attempt under ``folder``, or None."""
    tokens = [n[len(COMMIT_PREFIX) :] for n in subfolders(spark, folder, COMMIT_PREFIX)]
    return f"{folder}/attempt={tokens[0]}" if tokens else None


def write_attempt(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Run ``write(path)`` into a fresh attempt folder, commit it, return its path."""
    token = uuid.uuid4().hex
    path = f"{folder}/attempt={token}"
    write(path)
    fs, marker = _hadoop_path(spark, f"{folder}/{COMMIT_PREFIX}{token}")
    fs.create(marker, True).close()
    return path


def write_output(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the table under ``folder`` and return the rows written.

    A job that stopped at any point can run again with the same folder.
    """
    path = write_attempt(df.sparkSession, folder, lambda p: df.write.parquet(p, partitionBy=list(partition_by) or None))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_output(spark: SparkSession, folder: str) -> DataFrame:
    """The table that :func:`write_output` last completed under ``folder``."""
    fs, p = _hadoop_path(spark, folder)
    markers = [st for st in (fs.listStatus(p) if fs.exists(p) else []) if st.getPath().getName().startswith(COMMIT_PREFIX)]
    if not markers:
        raise FileNotFoundError(f"no complete table under {folder}")
    token = max((st.getModificationTime(), st.getPath().getName()[len(COMMIT_PREFIX) :]) for st in markers)[1]
    return spark.read.parquet(f"{folder}/attempt={token}")
