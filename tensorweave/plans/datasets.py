"""Dataset jobs: splits, positions, shuffles, batching, concatenation and counts.

The colour-image records are the default dataset, keyed by ``record_id``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensorweave.operators import datasets as ds
from tensorweave.operators.joins import lookup_join
from tensorweave.session import read_table

log = logging.getLogger(__name__)

SHUFFLE_SEED = 42
DEFAULT_BATCH = 64
# positions fetched by row_lookup: a repeat, the first row and a few more
LOOKUP_POSITIONS = [0, 3, 5, 3, 7]


def split_select_table(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """The train split of the colour records, columns unchanged."""
    return ds.split_select(read_table(spark, data_dir, "colour_records"), split)


def row_lookup_table(spark: SparkSession, data_dir: str, positions=None) -> DataFrame:
    """Colour records at given positions in ``record_id`` order."""
    records = read_table(spark, data_dir, "colour_records")
    hits = ds.row_lookup(records, "record_id", positions if positions is not None else LOOKUP_POSITIONS)
    return hits.select(F.col("position_requested").cast("long"), "record_id", "label", "pixels")


def dataset_concat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour train records followed by colour test records, each by ``record_id``."""
    records = read_table(spark, data_dir, "colour_records")
    return ds.dataset_concat(ds.split_select(records, "train"), ds.split_select(records, "test"), "record_id", "record_id")


def epoch_shuffle_table(spark: SparkSession, data_dir: str, seed: int = SHUFFLE_SEED, epoch: int = 1) -> DataFrame:
    """A seeded permutation of the colour records for one epoch."""
    records = read_table(spark, data_dir, "colour_records").select("record_id")
    return ds.epoch_shuffle(records, "record_id", seed, epoch).select("record_id", "epoch", F.col("idx").cast("long"))


def _ordered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "colour_records").select("record_id")
    return ds.index_by(records, ["record_id"], "idx")


def batch_assign_table(spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Colour records in ``record_id`` order cut into batches of 64, short last batch kept."""
    return ds.batch_assign(_ordered_records(spark, data_dir), batch_size).select("record_id", "idx", "batch_id", "pos")


def batch_drop_last_table(spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """As batch_assign, without the incomplete last batch."""
    return ds.batch_drop_last(_ordered_records(spark, data_dir), batch_size).select("record_id", "idx", "batch_id", "pos")


def batch_collate_table(spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """One record per batch of 64 colour records: ids, labels and pixels in batch order.

    Only the ids are sorted; the pixels move once, to their batch.
    """
    records = read_table(spark, data_dir, "colour_records").select("record_id", "label", "pixels")
    batched = lookup_join(records, ds.batch_assign(_ordered_records(spark, data_dir), batch_size), ["record_id"], "inner")
    return ds.batch_collate(batched, {"ids": "record_id", "labels": "label", "pixels": "pixels"})


def dataset_zip_table(spark: SparkSession, data_dir: str, allow_missing: bool = True) -> DataFrame:
    """Grey images paired with their labels by (shard, idx); unlabelled images are counted and left out."""
    images = read_table(spark, data_dir, "grey_images").select("image_id", "shard", "idx")
    labels = read_table(spark, data_dir, "grey_labels").select("shard", "idx", "label")
    paired, missing = ds.dataset_zip(images, labels, ["shard", "idx"], allow_missing=allow_missing)
    if missing:
        log.warning("dataset_zip: %d images have no label at their position", missing)
    return paired.select("image_id", "shard", "idx", "label")


def dataset_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per dataset, split and label for the colour, grey and folder datasets."""
    colour = read_table(spark, data_dir, "colour_records").groupBy("split", "label").agg(F.count(F.lit(1)).alias("samples"))
    colour = colour.select(F.lit("colour").alias("dataset"), "split", F.col("label").cast("string"), "samples")
    images = read_table(spark, data_dir, "grey_images").select("shard", "idx")
    labels = read_table(spark, data_dir, "grey_labels").select("shard", "idx", "label")
    grey = (
        images.join(labels, ["shard", "idx"], "left")
        .groupBy(ds.grey_split(F.col("shard")).alias("split"), F.col("label").cast("string").alias("label"))
        .agg(F.count(F.lit(1)).alias("samples"))
        .select(F.lit("grey").alias("dataset"), "split", "label", "samples")
    )
    files = read_table(spark, data_dir, "image_files")
    folder = (
        files.groupBy(ds.split_from_path(F.col("path")).alias("split"), F.col("label"))
        .agg(F.count_distinct("file_id").alias("samples"))
        .select(F.lit("folder").alias("dataset"), "split", "label", "samples")
    )
    return colour.unionByName(grey).unionByName(folder).select(
        "dataset", "split", "label", F.col("samples").cast("long")
    )


SPLIT_SELECT_SQL = "SELECT * FROM colour_records WHERE split = 'train'"

ROW_LOOKUP_SQL = """
WITH o AS (SELECT record_id, label, pixels, row_number() OVER (ORDER BY record_id) - 1 AS p FROM colour_records)
SELECT p::BIGINT AS position_requested, record_id, label, pixels FROM o WHERE p IN (0, 3, 5, 7)
"""

DATASET_CONCAT_SQL = """
WITH a AS (SELECT record_id FROM colour_records WHERE split = 'train'),
     b AS (SELECT record_id FROM colour_records WHERE split = 'test')
SELECT (row_number() OVER (ORDER BY record_id) - 1)::BIGINT AS position, 'a' AS source, record_id AS sample_id FROM a
UNION ALL
SELECT ((SELECT count(*) FROM a) + row_number() OVER (ORDER BY record_id) - 1)::BIGINT, 'b', record_id FROM b
"""

BATCH_ASSIGN_SQL = """
WITH o AS (SELECT record_id, row_number() OVER (ORDER BY record_id) - 1 AS idx FROM colour_records)
SELECT record_id, idx::BIGINT AS idx, (idx // 64)::BIGINT AS batch_id, (idx % 64)::INTEGER AS pos FROM o
"""

BATCH_DROP_LAST_SQL = f"""
SELECT * FROM ({BATCH_ASSIGN_SQL})
WHERE idx < (SELECT count(*) - count(*) % 64 FROM colour_records)
"""

BATCH_COLLATE_SQL = f"""
WITH b AS ({BATCH_ASSIGN_SQL}), r AS (SELECT b.*, c.label, c.pixels FROM b JOIN colour_records c USING (record_id))
SELECT batch_id, count(*)::INTEGER AS size, list(record_id ORDER BY pos) AS ids,
       list(label ORDER BY pos) AS labels, list(pixels ORDER BY pos) AS pixels
FROM r GROUP BY batch_id
"""

DATASET_ZIP_SQL = """
SELECT i.image_id, i.shard, i.idx, l.label
FROM grey_images i JOIN grey_labels l ON i.shard = l.shard AND i.idx = l.idx
"""

DATASET_COUNT_SQL = """
SELECT 'colour' AS dataset, split, label::VARCHAR AS label, count(*)::BIGINT AS samples
FROM colour_records GROUP BY ALL
UNION ALL
SELECT 'grey', CASE WHEN i.shard LIKE '%t10k%' THEN 'test' ELSE 'train' END, l.label::VARCHAR, count(*)
FROM grey_images i LEFT JOIN grey_labels l ON i.shard = l.shard AND i.idx = l.idx GROUP BY ALL
UNION ALL
SELECT 'folder', string_split(path, '/')[-3], label, count(DISTINCT file_id)
FROM image_files GROUP BY ALL
"""

# Epoch 1 of the seed-42 shuffle: records ordered by the first eight hex digits
# of md5('42:shuffle:1:<record_id>'), ties by record_id.
EPOCH_SHUFFLE_SQL = """
SELECT record_id, 1 AS epoch,
       (row_number() OVER (ORDER BY ('0x' || substr(md5('42:shuffle:1:' || record_id), 1, 8))::BIGINT, record_id) - 1)::BIGINT AS idx
FROM colour_records
"""
