"""Dataset-level operators: splits, positions, shuffles, batches, concatenation.

A dataset is a DataFrame with a unique key. Order is data: every
order-dependent operator takes its order from columns (a key, or the ``idx``
made by :func:`epoch_shuffle` / :func:`index_by`), never from partition order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensorweave.functions.keyed_random import keyed_hash32
from tensorweave.operators.joins import lookup_join
from tensorweave.operators.positions import _bucket_count, attach_index, hash_prefix_bucket, rows_per_bucket_for


def split_select(df: DataFrame, split: str, split_col: str = "split") -> DataFrame:
    """Rows of one predefined split; the filter reaches the Parquet scan."""
    if split not in ("train", "test"):
        raise ValueError(f"split must be 'train' or 'test', got {split!r}")
    return df.filter(F.col(split_col) == F.lit(split))


def index_by(df: DataFrame, order: Sequence, index_col: str = "idx") -> DataFrame:
    """0-based position of every row in the order of ``order`` (unique key)."""
    return attach_index(df, order, index_col)


def epoch_shuffle(df: DataFrame, key: str, seed: int, epoch: int, index_col: str = "idx", n: int | None = None) -> DataFrame:
    """A permutation ``idx`` of 0..n-1 that depends only on (seed, epoch, key).

    Rows are ordered by a keyed md5 hash (ties broken by the key); the hash's
    top bits are the buckets, so no sampling pass is needed. ``n``, the row
    count, may be passed when known (a fixed table shuffled every epoch); when
    all rows fit one bucket no counting pass runs at all.
    """
    h = keyed_hash32(seed, "shuffle", epoch, F.col(key))
    keyed = df.withColumn("__h", h)
    n = df.select(key).count() if n is None else n
    per_bucket = rows_per_bucket_for(df)
    single = _bucket_count(n, per_bucket) == 1
    out = attach_index(
        keyed, ["__h", key], index_col, bucket=hash_prefix_bucket(F.col("__h"), n, per_bucket), bucket_counts=[(0, n)] if single else None
    )
    return out.drop("__h").withColumn("epoch", F.lit(epoch).cast("int"))


def epoch_batches(tagged: DataFrame, key: str, n: int, batch_size: int, seed: int, epoch_col: str = "epoch") -> DataFrame:
    """Batches of every epoch at once, each epoch in its own keyed random order.

    ``tagged`` holds each of ``n`` samples once per epoch, with the epoch
    (a positive integer) in ``epoch_col``. Within an epoch the order is that
    of :func:`epoch_shuffle`; the buckets are the epoch's slot followed by the
    hash prefix, so all epochs are numbered in one pass. Adds ``idx`` (the
    position within the epoch), ``batch_id`` and ``pos``.
    """
    per_epoch = _bucket_count(n, rows_per_bucket_for(tagged))
    h = keyed_hash32(seed, "shuffle", F.col(epoch_col), F.col(key))
    keyed = tagged.withColumn("__h", h)
    slot = (F.col(epoch_col) - 1).cast("long") * F.lit(per_epoch)
    bucket = slot + F.floor(F.col("__h").cast("double") * F.lit(per_epoch / 4294967296.0)).cast("long")
    indexed = attach_index(keyed, [epoch_col, "__h", key], "__g", bucket=bucket)
    within = indexed.withColumn("idx", F.col("__g") - (F.col(epoch_col) - 1).cast("long") * F.lit(n)).drop("__g", "__h")
    return batch_assign(within, batch_size)


def batch_assign(df: DataFrame, batch_size: int = 64, index_col: str = "idx") -> DataFrame:
    """Consecutive mini-batches of ``batch_size`` by position; the short last batch stays."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    return df.withColumn("batch_id", F.floor(F.col(index_col) / F.lit(batch_size)).cast("long")).withColumn(
        "pos", F.pmod(F.col(index_col), F.lit(batch_size)).cast("int")
    )


def batch_drop_last(df: DataFrame, batch_size: int = 64, index_col: str = "idx") -> DataFrame:
    """As :func:`batch_assign`, without the incomplete last batch."""
    n = df.select(index_col).count()
    keep = n - n % batch_size
    return batch_assign(df.filter(F.col(index_col) < F.lit(keep)), batch_size, index_col)


def batch_collate(df: DataFrame, columns: dict[str, str], batch_col: str = "batch_id", pos_col: str = "pos") -> DataFrame:
    """One record per batch: each ``columns`` item becomes a list in ascending ``pos``.

    ``columns`` maps an output list name to the input column it stacks. A batch
    is at most ``batch_size`` rows, so each group is bounded.
    """
    items = F.sort_array(F.collect_list(F.struct(F.col(pos_col).alias("p"), *[F.col(c).alias(o) for o, c in columns.items()])))
    agg = df.groupBy(batch_col).agg(items.alias("__items"))
    return agg.select(
        batch_col,
        F.size("__items").cast("int").alias("size"),
        *[F.transform("__items", _field_getter(o)).alias(o) for o in columns],
    )


def _field_getter(name: str):
    return lambda x: x[name]


def row_lookup(df: DataFrame, order_col: str, positions, key: str | None = None) -> DataFrame:
    """Rows at 0-based positions of ``df`` in ascending ``order_col``.

    ``positions`` is a list of ints or a one-column DataFrame of positions.
    Positions are computed on the key column alone; only the requested keys are
    joined back to the full rows. A position past the end raises an error.
    """
    key = key or order_col
    keys = index_by(df.select(*dict.fromkeys([order_col, key])), [order_col], "__pos")
    n = keys.count()
    if isinstance(positions, DataFrame):
        wanted = positions.select(F.col(positions.columns[0]).cast("long").alias("position_requested")).distinct()
        too_far = wanted.filter((F.col("position_requested") >= n) | (F.col("position_requested") < 0)).limit(1).collect()
        if too_far:
            raise IndexError(f"position {too_far[0][0]} is outside 0..{n - 1}")
        hits = keys.join(wanted, keys["__pos"] == wanted["position_requested"], "inner")
    else:
        wanted_list = sorted(set(int(p) for p in positions))
        bad = [p for p in wanted_list if p < 0 or p >= n]
        if bad:
            raise IndexError(f"positions {bad} are outside 0..{n - 1}")
        hits = keys.filter(F.col("__pos").isin(wanted_list)).withColumnRenamed("__pos", "position_requested")
    hits = hits.select("position_requested", key)
    # the requested keys are broadcast after their count is checked; the full
    # rows are read once
    return lookup_join(df, hits, [key], how="inner")


def dataset_concat(a: DataFrame, b: DataFrame, key_a: str, key_b: str, id_col: str = "sample_id") -> DataFrame:
    """Ordered union keeping duplicates: rows of ``b`` follow all rows of ``a``.

    Both sides are tagged and indexed together by (source, key), so one
    distributed index serves both and ``b``'s positions start at ``len(a)``.
    """
    tagged = a.select(F.lit("a").alias("source"), F.col(key_a).cast("long").alias(id_col)).unionByName(
        b.select(F.lit("b").alias("source"), F.col(key_b).cast("long").alias(id_col))
    )
    # duplicates are kept: a row number within (source, key) makes the order total
    return index_by(tagged, ["source", id_col], "position").select("position", "source", id_col)


def dataset_zip(features: DataFrame, targets: DataFrame, on: Sequence[str], allow_missing: bool = False):
    """Pair features with targets at the same position (``on`` columns).

    Surplus targets are ignored. A feature row without a target fails the job,
    unless ``allow_missing``; then the others are returned with the count of
    missing ones, as ``(DataFrame, missing)``.
    """
    on = list(on)
    missing = features.select(*on).join(targets.select(*on), on, "left_anti").count()
    if missing and not allow_missing:
        raise ValueError(f"{missing} feature rows have no target at their position")
    return features.join(targets, on, "inner"), missing


def split_from_path(path: Column) -> Column:
    """The split folder of ``root/<split>/<label>/<name>``: the third segment from the end."""
    parts = F.split(path, "/")
    return F.element_at(parts, -3)


def label_from_path(path: Column) -> Column:
    """The label folder of ``root/<split>/<label>/<name>``: the second segment from the end."""
    return F.element_at(F.split(path, "/"), -2)


def grey_split(shard: Column) -> Column:
    """Grey shards whose name holds 't10k' are the test split."""
    return F.when(shard.contains("t10k"), F.lit("test")).otherwise(F.lit("train"))
