"""Global positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead rows are assigned to order-preserving buckets (split points sampled
from the sort keys, or a hash prefix when the order is a hash), each bucket is
counted, the running offsets are looked up from a small literal array, and
``row_number()`` runs within each bucket. The only wide shuffle moves the rows
once, hashed by bucket; each bucket holds about ``rows_per_bucket`` rows. The
narrow key columns are stored once (a checkpoint) for the counting passes, so
the wide input is read twice in all: once for the keys, once for the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tensorweave.session import materialize

# Rows sorted together in one task: narrow rows (keys, numbers, short
# strings), and rows that carry a binary, array, map or struct payload
# (pixels, tensors), which may be thousands of bytes each.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
WIDE_ROWS_PER_BUCKET = 100_000
MAX_BUCKETS = 4096
SAMPLES_PER_BUCKET = 64
_BUCKET = "__bucket"


def rows_per_bucket_for(df: DataFrame) -> int:
    """Bucket size for sorting ``df``'s rows inside one task, by their width."""
    payload = (T.BinaryType, T.ArrayType, T.MapType, T.StructType)
    wide = any(isinstance(f.dataType, payload) for f in df.schema.fields)
    return WIDE_ROWS_PER_BUCKET if wide else DEFAULT_ROWS_PER_BUCKET


def _normalize_order(order: Sequence) -> list[tuple[str, bool]]:
    out = []
    for o in order:
        if isinstance(o, tuple):
            out.append((o[0], bool(o[1])))
        else:
            out.append((o, True))
    return out


def _sorts_before(order: list[tuple[str, bool]], split: Sequence) -> Column:
    """True when a row's key sorts strictly before the split point."""
    expr = None
    for (name, asc), value in reversed(list(zip(order, split))):
        c = F.col(name)
        lit = F.lit(value)
        lt = (c < lit) if asc else (c > lit)
        expr = lt if expr is None else (lt | ((c == lit) & expr))
    return expr


def _bucket_tree(order, splits: list, lo: int, hi: int) -> Column:
    """Binary search over ``splits[lo:hi]`` as nested CASE expressions."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(_sorts_before(order, splits[mid]), _bucket_tree(order, splits, lo, mid)).otherwise(
        _bucket_tree(order, splits, mid + 1, hi)
    )


def _order_columns(order: list[tuple[str, bool]]) -> list[Column]:
    return [F.col(n).asc() if a else F.col(n).desc() for n, a in order]


def _bucket_count(n: int, rows_per_bucket: int, min_buckets: int = 1) -> int:
    wanted = max(math.ceil(n / max(1, rows_per_bucket)), min(min_buckets, max(1, n)))
    return max(1, min(MAX_BUCKETS, wanted))


def sampled_bucket(df: DataFrame, order: Sequence, n: int, rows_per_bucket: int, seed: int = 17, min_buckets: int = 1) -> Column:
    """Order-preserving bucket expression from split points sampled from the keys."""
    norder = _normalize_order(order)
    buckets = _bucket_count(n, rows_per_bucket, min_buckets)
    if buckets == 1:
        return F.lit(0)
    fraction = min(1.0, buckets * SAMPLES_PER_BUCKET / max(1, n))
    names = [c for c, _ in norder]
    # bounded: about SAMPLES_PER_BUCKET * buckets keys, at most ~260k
    sample = df.select(*names).sample(False, fraction, seed).orderBy(*_order_columns(norder)).collect()
    if not sample:
        return F.lit(0)
    step = len(sample) / buckets
    splits = []
    for b in range(1, buckets):
        row = sample[min(len(sample) - 1, int(b * step))]
        split = tuple(row[c] for c in names)
        if not splits or split != splits[-1]:
            splits.append(split)
    return _bucket_tree(norder, splits, 0, len(splits))


def attach_index(
    df: DataFrame,
    order: Sequence,
    index_col: str = "idx",
    bucket: Column | None = None,
    rows_per_bucket: int | None = None,
    bucket_counts: list[tuple[int, int]] | None = None,
) -> DataFrame:
    """Add ``index_col``: the 0-based position of each row in the given order.

    ``order`` lists column names, or ``(name, ascending)`` pairs; the key must
    be unique and non-null for the positions to be well defined. ``bucket`` may
    supply a precomputed order-preserving bucket column (for instance a hash
    prefix); otherwise split points are sampled from the keys. A caller that
    already knows the rows per bucket passes them as ``bucket_counts``
    (``(bucket, rows)`` pairs) and saves the counting pass. Buckets hold
    about ``rows_per_bucket`` rows, by default chosen from the row width.
    """
    norder = _normalize_order(order)
    rows_per_bucket = rows_per_bucket or rows_per_bucket_for(df)
    counts_from = df
    if bucket_counts is not None:
        if bucket is None:
            raise ValueError("bucket_counts needs the bucket column it counts")
    elif bucket is None:
        # the key columns are read three times (count, split points, bucket
        # sizes); store them once so a filtered or derived input is not
        # recomputed from its wide source for each
        keys = materialize(df.select(*[n for n, _ in norder]))
        n = keys.count()
        bucket = sampled_bucket(keys, norder, n, rows_per_bucket)
        counts_from = keys
    if bucket_counts is not None:
        counts = sorted((int(b), int(c)) for b, c in bucket_counts if c)
    else:
        counts = sorted((r[0], r[1]) for r in counts_from.groupBy(bucket.cast("int").alias(_BUCKET)).count().collect())
    with_b = df.withColumn(_BUCKET, bucket.cast("int"))
    if not counts:
        return with_b.withColumn(index_col, F.lit(None).cast("long")).drop(_BUCKET)
    offsets = {}
    running = 0
    for b, c in counts:
        offsets[b] = running
        running += c
    size = max(offsets) + 1
    offset_array = F.array(*[F.lit(offsets.get(i, 0)).cast("long") for i in range(size)])
    w = Window.partitionBy(_BUCKET).orderBy(*_order_columns(norder))
    return with_b.withColumn(
        index_col,
        F.element_at(offset_array, F.col(_BUCKET) + 1) + F.row_number().over(w).cast("long") - 1,
    ).drop(_BUCKET)


def hash_prefix_bucket(hash32: Column, n: int, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Column:
    """Bucket for an order led by an unsigned 32-bit hash: its top bits."""
    buckets = _bucket_count(n, rows_per_bucket)
    if buckets == 1:
        return F.lit(0)
    return F.floor(hash32.cast("double") * F.lit(buckets / 4294967296.0)).cast("int")


def row_place(df: DataFrame) -> Column | None:
    """A number for each row of a table read from Parquet files, by file and place there; None for other tables."""
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return None
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def attach_index_distinct(
    df: DataFrame,
    key: str,
    order: Sequence,
    index_col: str = "idx",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    place: str | None = None,
) -> DataFrame:
    """Drop repeated rows (rows equal in ``key`` are copies) and number the rest.

    Positions are computed on the narrow (key, order) columns alone, bucketed
    as in :func:`attach_index` with ``key`` breaking ties, and joined back on
    the key: broadcast when the key count is within the broadcast bound,
    otherwise by a shuffle join. ``place`` names a column that tells copies
    apart (:func:`row_place`); one copy is then chosen among the narrow rows,
    and with a broadcast the full rows are never shuffled. Without it copies
    are dropped by an aggregate on ``key`` with a map-side step, which shuffles
    the full rows once.
    """
    from tensorweave.operators.joins import BROADCAST_ROW_LIMIT

    norder = _normalize_order(order)
    names = list(dict.fromkeys([key] + [n for n, _ in norder]))
    if place:
        others = [F.first(n).alias(n) for n in names if n != key]
        narrow = df.select(*names, place).groupBy(key).agg(*others, F.min(place).alias(place))
    else:
        narrow = df.select(*names).dropDuplicates([key])
    narrow = materialize(narrow)
    n = narrow.count()
    full_order = norder + ([(key, True)] if key not in [c for c, _ in norder] else [])
    bucket = sampled_bucket(narrow, full_order, n, rows_per_bucket)
    on = [key, place] if place else [key]
    positions = attach_index(narrow, full_order, index_col, bucket=bucket).select(*on, index_col)
    if n <= BROADCAST_ROW_LIMIT:
        positions = F.broadcast(positions)
    return (df if place else df.dropDuplicates([key])).join(positions, on, "inner")
