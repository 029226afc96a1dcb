"""Session helpers: reading the input tables and finding shared working folders.

Every job reads its inputs from a folder of Parquet tables given as an argument
and writes intermediate or output tables under the session's reliable
checkpoint folder (``spark.checkpoint.dir``), which on a cluster is a shared
file system visible to every executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings a session for these jobs should carry. AQE re-plans joins and
# coalesces small shuffle partitions at run time; skew-join splitting guards
# joins against hot keys; UTC keeps timestamps comparable across machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


_SHIPPED: set[str] = set()
ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
ARROW_BATCH_ROWS = 256


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Executors unpickle pandas UDFs by module reference, so the package is
    zipped once per Spark application and added with ``addPyFile``, which
    distributes it to every executor.
    """
    # image rows can grow a thousandfold inside a UDF (a small image resized to
    # 400x300 doubles is 2.9 MB); keep Arrow batches small unless the user chose.
    # Each session of an application has settings of its own
    if spark.conf.get(ARROW_BATCH_CONF, "10000") == "10000":
        spark.conf.set(ARROW_BATCH_CONF, str(ARROW_BATCH_ROWS))
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_dir = tempfile.mkdtemp(prefix="tensorweave-pkg-")
    zip_path = os.path.join(zip_dir, "tensorweave.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("tensorweave", os.path.relpath(full, pkg_dir)))
    spark.sparkContext.addPyFile(zip_path)
    _SHIPPED.add(app)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    On a cluster it must be set (a shared file system); a local session with
    none gets a fresh temporary folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (a folder on a shared file system) "
                "before running jobs that write intermediate tables"
            )
        # a single-machine session has no shared file system to ask for
        root = tempfile.mkdtemp(prefix="tensorweave-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tensorweave/{purpose}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for derived tables that several later steps read (a vocabulary, its
    token counts): without it each action, size check and join would rerun
    the full-table aggregate behind them. The checkpoint lands in the
    session's checkpoint folder, shared by every executor on a cluster, so
    it survives the loss of any executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
