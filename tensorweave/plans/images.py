"""Image and tensor jobs: ingest, validation, preprocessing, tensors and image logs.

Three image sources feed these jobs: the image-folder listing
(``image_files``), binary colour records (``colour_records``, 3x32x32 planes)
and grey images with labels in a separate table (``grey_images``,
``grey_labels``). Ingest jobs write clean sample tables partitioned by split
and a quarantine of rejected rows with the reason.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tensorweave.functions import kernels
from tensorweave.operators import datasets as ds
from tensorweave.operators import images as im
from tensorweave.operators import tensors as tn
from tensorweave.operators.joins import lookup_join
from tensorweave.operators.params import load_model
from tensorweave.operators.positions import attach_index_distinct, row_place
from tensorweave.session import new_work_dir, read_table
from tensorweave.sinks.attempts import write_output
from tensorweave.sinks.logs import append_once, source_fingerprint

SAMPLE_COLUMNS = ["sample_id", "file_id", "path", "split", "label", "height", "width", "data"]
COLOUR_COLUMNS = ["record_id", "shard", "position", "split", "label", "pixels"]
GREY_COLUMNS = ["image_id", "shard", "idx", "split", "label", "pixels"]
COLOUR_SHAPE = (3, 32, 32)
CROP_SEED = 42
CROP_SIZE = 200


# ---------------------------------------------------------------- ingest


def folder_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid images as they are, quarantine) from an image-folder listing.

    Repeated listing rows are copies and count once. Valid images are numbered
    0..n-1 in ascending path order (code points) by the distributed index.
    """
    img, place = F.col("image"), row_place(files)
    flat = files.select(
        "file_id", "path",
        img["height"].alias("height"), img["width"].alias("width"), img["channels"].alias("channels"),
        img["data"].alias("data"), im.invalid_reason(img).alias("reason"),
        *([] if place is None else [place.alias("__place")]),
    )
    valid = flat.filter(F.col("reason").isNull()).drop("reason")
    numbered = attach_index_distinct(valid, "file_id", ["path"], "sample_id", place=None if place is None else "__place")
    samples = numbered.select(
        "sample_id", "file_id", "path",
        ds.split_from_path(F.col("path")).alias("split"),
        ds.label_from_path(F.col("path")).alias("label"),
        "height", "width", "channels", "data",
    )
    quarantine = flat.filter(F.col("reason").isNotNull()).select("file_id", "path", "reason").dropDuplicates(["file_id"])
    return samples, quarantine


def folder_samples(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As :func:`folder_files`, with the images turned into RGB."""
    samples, quarantine = folder_files(files)
    rgb = im.to_rgb(F.col("height"), F.col("width"), F.col("channels"), F.col("data"))
    return samples.withColumn("data", rgb).drop("channels"), quarantine


def _write_split_table(samples: DataFrame, quarantine: DataFrame, out_dir: str, columns: list[str]) -> DataFrame:
    write_output(quarantine, f"{out_dir}/quarantine")
    return write_output(samples, f"{out_dir}/samples", ["split"]).select(*columns)


def image_folder_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean labelled RGB sample table from the image-folder listing, written by split."""
    samples, quarantine = folder_samples(read_table(spark, data_dir, "image_files"))
    out_dir = out_dir or new_work_dir(spark, "folder-ingest")
    out = _write_split_table(samples, quarantine, out_dir, SAMPLE_COLUMNS)
    return out.select(
        F.col("sample_id").cast("long"), F.col("file_id").cast("long"), "path", "split", "label",
        F.col("height").cast("int"), F.col("width").cast("int"), "data",
    )


def colour_samples(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid colour records, quarantine): label in 0..9 and exactly 3,072 pixel bytes."""
    reason = (
        F.when(F.col("label").isNull() | (F.col("label") < 0) | (F.col("label") > 9), F.lit("label out of range"))
        .when(F.octet_length("pixels") != 3072, F.lit("pixels not 3072 bytes"))
    )
    tagged = records.withColumn("reason", reason)
    valid = tagged.filter(F.col("reason").isNull()).select(*COLOUR_COLUMNS)
    quarantine = tagged.filter(F.col("reason").isNotNull()).select("record_id", "shard", "position", "reason")
    return valid, quarantine


def colour_records_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated colour records written as a sample table partitioned by split."""
    valid, quarantine = colour_samples(read_table(spark, data_dir, "colour_records"))
    out_dir = out_dir or new_work_dir(spark, "colour-ingest")
    out = _write_split_table(valid, quarantine, out_dir, COLOUR_COLUMNS)
    return out.select(
        F.col("record_id").cast("long"), "shard", F.col("position").cast("long"), "split", F.col("label").cast("int"), "pixels"
    )


def grey_samples(images: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labelled grey images, images without a label) matched on (shard, idx)."""
    lab = labels.select("shard", "idx", F.col("label").cast("int").alias("label"), F.lit(True).alias("__hit"))
    joined = lookup_join(images, lab, ["shard", "idx"], "left", salt_by=["image_id"])
    matched = joined.filter(F.col("__hit").isNotNull()).select(
        "image_id", "shard", "idx", ds.grey_split(F.col("shard")).alias("split"), "label", "pixels"
    )
    missing = joined.filter(F.col("__hit").isNull()).select("image_id", "shard", "idx", F.lit("no label").alias("reason"))
    return matched, missing


def grey_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Grey images paired with their labels, written by split; unlabelled images quarantined."""
    matched, missing = grey_samples(read_table(spark, data_dir, "grey_images"), read_table(spark, data_dir, "grey_labels"))
    out_dir = out_dir or new_work_dir(spark, "grey-ingest")
    out = _write_split_table(matched, missing, out_dir, GREY_COLUMNS)
    return out.select(F.col("image_id").cast("long"), "shard", F.col("idx").cast("long"), "split", F.col("label").cast("int"), "pixels")


# ---------------------------------------------------------------- profiles and tensors


def shape_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files per (status, height, width, channels) over distinct file ids."""
    img = F.col("image")
    status = im.image_status(img)
    narrow = read_table(spark, data_dir, "image_files").select(
        "file_id", status.alias("status"),
        img["height"].alias("height"), img["width"].alias("width"), img["channels"].alias("channels"),
        F.coalesce(F.octet_length(img["data"]), F.lit(0)).cast("long").alias("nbytes"),
    ).dropDuplicates(["file_id"])
    return narrow.groupBy("status", "height", "width", "channels").agg(
        F.count(F.lit(1)).cast("long").alias("files"), F.sum("nbytes").cast("long").alias("bytes")
    )


def colour_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid colour records as 3x32x32 tensors in [0, 1], keyed by record_id."""
    valid, _ = colour_samples(read_table(spark, data_dir, "colour_records"))
    return tn.planar_to_tensor(valid, "record_id", "pixels", COLOUR_SHAPE)


def colour_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`colour_tensors`, with the values still as bytes."""
    valid, _ = colour_samples(read_table(spark, data_dir, "colour_records"))
    return tn.planar_pixels(valid, "record_id", "pixels", COLOUR_SHAPE)


def image_to_tensor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour records as float CHW tensors scaled to [0, 1]."""
    return colour_tensors(spark, data_dir)


def folder_image_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid folder images (RGB HWC) as float CHW tensors."""
    return im.apply_stages(stored_folder_images(spark, data_dir), [("to_tensor",)])


def grey_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grey images as one-channel tensors in [0, 1], keyed by image_id."""
    images = read_table(spark, data_dir, "grey_images").withColumn("channels", F.lit(1))
    return tn.image_to_tensor(images, "image_id", "rows", "cols", data="pixels")


def channel_normalize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour tensors normalized with mean 0.5 and std 0.5 per channel."""
    return tn.channel_normalize(colour_pixels(spark, data_dir), [0.5] * 3, [0.5] * 3)


def tensor_flatten_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour tensors as 3,072-value feature vectors."""
    return tn.tensor_flatten(colour_tensors(spark, data_dir))


def tensor_flatten_grey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grey images as feature vectors of one value per pixel."""
    return tn.tensor_flatten(grey_tensors(spark, data_dir))


def tensor_regroup_table(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Colour tensors regrouped into k-channel parts."""
    return tn.tensor_regroup(colour_tensors(spark, data_dir), k)


def maxpool_features_table(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """2x2 max-pooled colour tensors."""
    return tn.maxpool_features(colour_pixels(spark, data_dir), k)


def conv_features_table(spark: SparkSession, data_dir: str, layer: int = 0, padding: int = 2) -> DataFrame:
    """The first convolution layer of the supplied CNN over colour tensors."""
    flat = load_model(read_table(spark, data_dir, "model_params"), "cnn-a")
    bias = flat[(layer, "bias")]
    in_ch = 3 if layer == 0 else flat[(layer - 1, "bias")].size
    weight = flat[(layer, "weight")].reshape(bias.size, in_ch, 5, 5)
    return tn.conv_features(colour_pixels(spark, data_dir), weight, bias, padding)


def tensor_from_arrays_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression feature lists as typed tensors; ragged rows reported by reason."""
    good, rejected = tn.tensor_from_arrays(read_table(spark, data_dir, "regression_samples"), "features")
    report = {r["reason"]: r["count"] for r in rejected.collect()}
    import logging

    logging.getLogger(__name__).info("tensor_from_arrays rejected rows: %s", report)
    return good


# ---------------------------------------------------------------- pixel pipelines


def stored_folder_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid folder images with their own number of channels, for stages that turn them into RGB themselves."""
    samples, _ = folder_files(read_table(spark, data_dir, "image_files"))
    return samples


def valid_folder_images(spark: SparkSession, data_dir: str) -> DataFrame:
    samples, _ = folder_samples(read_table(spark, data_dir, "image_files"))
    return samples


def image_resize_table(spark: SparkSession, data_dir: str, height: int = 400, width: int = 300) -> DataFrame:
    """Folder images resized to 400x300 (height x width), antialiased bilinear."""
    out = im.apply_stages(stored_folder_images(spark, data_dir), [("resize", height, width)])
    return out.select("sample_id", "height", "width", "data")


def image_pad_edge_table(spark: SparkSession, data_dir: str, height: int = CROP_SIZE, width: int = CROP_SIZE) -> DataFrame:
    """Folder images edge-padded to at least 200x200."""
    out = im.apply_stages(stored_folder_images(spark, data_dir), [("pad", height, width)])
    return out.select("sample_id", "height", "width", "data")


def image_random_crop_table(spark: SparkSession, data_dir: str, seed: int = CROP_SEED, epoch: int = 1) -> DataFrame:
    """Random 200x200 windows of the edge-padded folder images for one epoch."""
    stages = [("pad", CROP_SIZE, CROP_SIZE), ("crop", CROP_SIZE, CROP_SIZE)]
    out = im.apply_stages(stored_folder_images(spark, data_dir), stages, seed=seed, epoch=epoch)
    return out.select("sample_id", "top", "left", "height", "width", "data")


DEFAULT_CHAIN = [("resize", 400, 300), [("to_tensor",), ("normalize", [0.5] * 3, [0.5] * 3)]]


def transform_chain_table(spark: SparkSession, data_dir: str, stages=None, seed: int = CROP_SEED, epoch: int = 1) -> DataFrame:
    """A list of image stages in one pass; by default resize 400x300, to-tensor and normalize 0.5/0.5.

    The result equals running the single jobs one after another with the same
    seed and epoch. The list must hold a to-tensor stage.
    """
    out = im.apply_stages(stored_folder_images(spark, data_dir), stages or DEFAULT_CHAIN, seed=seed, epoch=epoch)
    if "values" not in out.columns:
        raise ValueError("the list of stages needs to_tensor, because the result is a table of tensors")
    return out.select("sample_id", "shape", "values")


# ---------------------------------------------------------------- image logs

IMAGE_LOG_RUN = "images"


@F.pandas_udf(T.BinaryType())
def _tensor_log_bytes(shape: pd.Series, values: pd.Series) -> pd.Series:
    return pd.Series([kernels.chw_to_log_bytes(np.asarray(v, dtype=np.float64), *[int(x) for x in s]) for s, v in zip(shape, values)])


def tensors_to_log_rows(tensors: DataFrame, run: str, tag: str, step: int | None = None) -> DataFrame:
    """Float CHW tensors as loggable RGB pictures (floor(255 * clip(v, 0, 1)))."""
    nulls = F.exists("values", lambda v: v.isNull())
    checked = F.when(nulls, F.raise_error(F.lit("image tensor holds a null value"))).otherwise(F.col("values"))
    return tensors.select(
        F.lit(run).alias("run"), F.lit(tag).alias("tag"), F.lit(step if step is not None else 0).cast("long").alias("step"),
        "sample_id", F.col("shape")[1].cast("int").alias("height"), F.col("shape")[2].cast("int").alias("width"),
        _tensor_log_bytes(F.col("shape"), checked).alias("data"),
    )


def image_log_table(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Colour tensors appended to an image log as clipped RGB pictures."""
    rows = tensors_to_log_rows(colour_tensors(spark, data_dir), IMAGE_LOG_RUN, "colour")
    append_id = source_fingerprint(read_table(spark, data_dir, "colour_records"), "image_log", IMAGE_LOG_RUN, "colour")
    return append_once(spark, log_path or new_work_dir(spark, "image-log"), rows, append_id)


def image_log_grey_table(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Grey images appended to an image log as RGB pictures of three equal channels."""
    rows = tensors_to_log_rows(grey_tensors(spark, data_dir), IMAGE_LOG_RUN, "grey")
    append_id = source_fingerprint(read_table(spark, data_dir, "grey_images"), "image_log", IMAGE_LOG_RUN, "grey")
    return append_once(spark, log_path or new_work_dir(spark, "image-log"), rows, append_id)


def image_grid_log_table(spark: SparkSession, data_dir: str, batch_size: int = 64, log_path: str | None = None) -> DataFrame:
    """Each batch of 64 valid colour records as one contact sheet, eight tiles wide."""
    records = read_table(spark, data_dir, "colour_records")
    valid, _ = colour_samples(records)
    # number the narrow keys, then bring the numbers to the pixels (a checked
    # broadcast), so the pixels are shuffled only to gather each batch
    positions = ds.index_by(valid.select("record_id"), ["record_id"])
    batched = ds.batch_assign(lookup_join(valid.select("record_id", "pixels"), positions, ["record_id"], "inner"), batch_size)
    run, tag = IMAGE_LOG_RUN, "batch"
    append_id = source_fingerprint(records, "image_grid_log", run, tag, batch_size)

    def sheet(pdf: pd.DataFrame) -> pd.DataFrame:
        h, w, data = im.contact_sheet(pdf["pos"].to_numpy(), list(pdf["pixels"]))
        return pd.DataFrame({"run": [run], "tag": [tag], "step": [int(pdf["batch_id"].iloc[0])], "height": [h], "width": [w], "data": [data]})

    # one group per batch: bounded by the batch size
    sheets = batched.groupBy("batch_id").applyInPandas(
        sheet, "run string, tag string, step long, height int, width int, data binary"
    )
    return append_once(spark, log_path or new_work_dir(spark, "image-log"), sheets, append_id)


def image_augment_log_table(spark: SparkSession, data_dir: str, seed: int = CROP_SEED, log_path: str | None = None) -> DataFrame:
    """Pad, crop 200x200, normalize and log every valid folder image."""
    aug = im.augment_for_log(stored_folder_images(spark, data_dir), CROP_SIZE, seed, "file_id")
    append_id = source_fingerprint(read_table(spark, data_dir, "image_files"), "image_augment_log", IMAGE_LOG_RUN, "crop", seed, CROP_SIZE)
    rows = aug.select(
        F.lit(IMAGE_LOG_RUN).alias("run"), F.lit("crop").alias("tag"), F.col("sample_id").cast("long").alias("step"),
        F.col("file_id").cast("long"), F.col("__aug.top").alias("top"), F.col("__aug.left").alias("left"), F.col("__aug.data").alias("data"),
    )
    return append_once(spark, log_path or new_work_dir(spark, "image-log"), rows, append_id)


SHAPE_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT ON (file_id) file_id, image FROM image_files),
s AS (SELECT CASE WHEN image IS NULL THEN 'null'
                  WHEN image.height <= 0 OR image.width <= 0 THEN 'corrupt'
                  WHEN coalesce(octet_length(image.data), 0) <> image.height::BIGINT * image.width * image.channels THEN 'truncated'
                  ELSE 'ok' END AS status,
             image.height AS height, image.width AS width, image.channels AS channels,
             coalesce(octet_length(image.data), 0) AS nbytes
      FROM d)
SELECT status, height, width, channels, count(*)::BIGINT AS files, sum(nbytes)::BIGINT AS bytes FROM s GROUP BY ALL
"""

COLOUR_RECORDS_INGEST_SQL = """
SELECT record_id, shard, position, split, label, pixels FROM colour_records
WHERE label BETWEEN 0 AND 9 AND octet_length(pixels) = 3072
"""

# Lists with no null element whose length is the most frequent such length
# (ties: the shorter), as double tensors of shape [length].
TENSOR_FROM_ARRAYS_SQL = """
WITH ok AS (SELECT sample_id, features FROM regression_samples
            WHERE features IS NOT NULL AND list_count(features) = len(features)),
m AS (SELECT len(features) AS n, count(*) AS c FROM ok GROUP BY 1 ORDER BY c DESC, n LIMIT 1)
SELECT sample_id, [n::INTEGER] AS shape, list_transform(features, lambda x: x::DOUBLE) AS "values"
FROM ok, m WHERE len(features) = n
"""

GREY_INGEST_SQL = """
SELECT i.image_id, i.shard, i.idx, CASE WHEN i.shard LIKE '%t10k%' THEN 'test' ELSE 'train' END AS split, l.label, i.pixels
FROM grey_images i JOIN grey_labels l ON i.shard = l.shard AND i.idx = l.idx
"""

_VALID_COLOUR_SQL = "SELECT * FROM colour_records WHERE label BETWEEN 0 AND 9 AND octet_length(pixels) = 3072"

TENSOR_FLATTEN_SQL = f"""
SELECT record_id AS sample_id,
       list_transform(range(1, 3073), lambda i: (('0x' || substr(hex(pixels), 2 * i - 1, 2))::INTEGER) / 255.0) AS features
FROM ({_VALID_COLOUR_SQL})
"""

# Colour records as 3x32x32 tensors in [0, 1] (already in planes: only scaled).
IMAGE_TO_TENSOR_SQL = f"""
SELECT sample_id, [3, 32, 32]::INTEGER[] AS shape, features AS "values" FROM ({TENSOR_FLATTEN_SQL})
"""

# The same tensors with (v - 0.5) / 0.5 in every channel.
CHANNEL_NORMALIZE_SQL = f"""
SELECT sample_id, [3, 32, 32]::INTEGER[] AS shape, list_transform(features, lambda v: (v - 0.5) / 0.5) AS "values"
FROM ({TENSOR_FLATTEN_SQL})
"""


def _pixel_sql(index_sql: str) -> str:
    """The byte at 0-based ``index_sql`` of the pixels blob, as an integer."""
    return f"(('0x' || substr(hex(pixels), 2 * ({index_sql}) + 1, 2))::INTEGER)"


_POOL_CORNER = "(j // 256) * 1024 + 2 * ((j % 256) // 16) * 32 + 2 * (j % 16)"

# 2x2 max-pooled colour tensors: output (c, y, x) at j = c*256 + y*16 + x is the
# largest byte of the input block at rows 2y..2y+1, columns 2x..2x+1, over 255.
MAXPOOL_FEATURES_SQL = f"""
SELECT record_id AS sample_id, [3, 16, 16]::INTEGER[] AS shape,
       list_transform(range(0, 768), lambda j: greatest(
           {_pixel_sql(_POOL_CORNER)}, {_pixel_sql(_POOL_CORNER + " + 1")},
           {_pixel_sql(_POOL_CORNER + " + 32")}, {_pixel_sql(_POOL_CORNER + " + 33")}) / 255.0) AS "values"
FROM ({_VALID_COLOUR_SQL})
"""

# Colour tensors regrouped by three channels: one part per record, numbered
# by the record's rank.
TENSOR_REGROUP_SQL = f"""
WITH t AS ({TENSOR_FLATTEN_SQL})
SELECT (row_number() OVER (ORDER BY sample_id) - 1)::BIGINT AS new_id, sample_id, 0::INTEGER AS part,
       [3, 32, 32]::INTEGER[] AS shape, features AS "values"
FROM t
"""

