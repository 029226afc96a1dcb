"""A stored vocabulary that grows by merging counts of newly arrived rows.

The store keeps token counts and a ledger of every input batch. A batch that the
ledger holds is refused, so repeating a merge changes nothing, and merges may run
at the same time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensorweave.operators.categorical import token_counts, vocab_from_counts
from tensorweave.sinks.batches import BatchStore, Table


def _add_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("token").agg(F.sum("freq").cast("long").alias("freq"))


TABLES = {"counts": Table("token string, freq long", _add_counts), "ledger": Table("batch_id string, rows long, tokens long")}


def vocab_store(spark: SparkSession, folder: str) -> BatchStore:
    return BatchStore(spark, folder, TABLES)


def _batch_stats(rows: DataFrame, key: str, col: str) -> tuple[str, int, int]:
    """(content id, rows, non-null tokens) of an input batch in one aggregate.

    The id is a hash of the row count and an order-free sum of row hashes.
    """
    stats = rows.select(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(F.col(key), F.col(col)).cast("decimal(38,0)")).alias("h"),
        F.sum(F.coalesce(F.size(F.filter(F.col(col), lambda t: t.isNotNull())), F.lit(0))).cast("long").alias("tokens"),
    ).collect()[0]
    return hashlib.sha1(f"{stats['n']}:{stats['h']}".encode()).hexdigest(), int(stats["n"]), int(stats["tokens"] or 0)


def merge_new_rows(
    spark: SparkSession, folder: str, rows: DataFrame, batch_id: str | None = None, col: str = "tokens", key: str = "sample_id"
) -> DataFrame:
    """Merge the token counts of ``rows`` into the store and return the vocabulary.

    The returned table equals a vocabulary fitted on every merged row. A batch
    whose id is already in the ledger changes nothing; without a ``batch_id``
    its content is its id. The input is read twice per merge: once for its id
    and ledger totals, once for its token counts.
    """
    content_id, n_rows, n_tokens = _batch_stats(rows, key, col)
    batch_id = batch_id or content_id
    entry = spark.createDataFrame([(batch_id, n_rows, n_tokens)], TABLES["ledger"].schema).coalesce(1)
    store = vocab_store(spark, folder)
    store.add(batch_id, {"counts": token_counts(rows, col), "ledger": entry})
    return vocab_from_counts(store.read("counts"))
