"""Contact sheets of what a model does: its worst predictions, and the outputs
of a convolution layer. Each sheet is appended to an image log."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tensorweave.functions import kernels
from tensorweave.operators import datasets as ds
from tensorweave.operators import models as mdl
from tensorweave.operators.images import rgb_sheet
from tensorweave.operators.joins import lookup_join
from tensorweave.operators.params import load_model
from tensorweave.plans.images import CROP_SEED, IMAGE_LOG_RUN, colour_samples, grey_samples
from tensorweave.session import materialize, new_work_dir, read_table
from tensorweave.sinks.logs import append_once, source_fingerprint


def worst_predictions_sheet(spark: SparkSession, data_dir: str, k: int = 64, log_path: str | None = None) -> DataFrame:
    """For each class, its ``k`` test images with the greatest loss among those predicted wrongly.

    Images are ranked on narrow columns, and Spark keeps only the first ``k``
    of a class in each task before it shuffles them; pixels are fetched for
    the listed images alone.
    """
    labelled, _ = grey_samples(read_table(spark, data_dir, "grey_images"), read_table(spark, data_dir, "grey_labels"))
    test = labelled.where("split = 'test'").select("image_id", "label", "pixels")
    model = load_model(read_table(spark, data_dir, "model_params"), "soft-a")
    bias = model[(0, "bias")]
    scored = mdl.softmax_scores(test, "pixels", "label", model[(0, "weight")].reshape(bias.size, -1), bias)
    wrong = materialize(scored.where("predicted <> label").select("image_id", "label", "loss"))
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("loss"), "image_id"))
    listed = wrong.withColumn("place", place).where(F.col("place") <= k)
    counts = wrong.groupBy("label").agg(F.count("*").alias("wrong"))
    pictures = lookup_join(test.select("image_id", "pixels"), listed.join(F.broadcast(counts), "label"), ["image_id"], "inner")

    def sheet(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("place")
        tiles = np.frombuffer(b"".join(pdf["pixels"]), dtype=np.uint8).reshape(-1, 28, 28, 1).repeat(3, axis=3)
        height, width, data = rgb_sheet(tiles)
        first = pdf.iloc[0]
        return pd.DataFrame(
            {"label": [first["label"]], "wrong": [first["wrong"]], "image_ids": [pdf["image_id"].tolist()], "height": [height], "width": [width], "data": [data]}
        )

    # one group per class, of at most k images
    sheets = pictures.groupBy("label").applyInPandas(sheet, "label int, wrong long, image_ids array<long>, height int, width int, data binary")
    rows = sheets.select(F.lit(IMAGE_LOG_RUN).alias("run"), F.lit("worst").alias("tag"), "*")
    append_id = source_fingerprint(wrong, "worst_predictions_sheet", k)
    return append_once(spark, log_path or new_work_dir(spark, "image-log"), rows, append_id).drop("run", "tag")


def default_kernel() -> tuple[np.ndarray, np.ndarray]:
    """A fixed 3-to-6 channel convolution of width 3: weight i is ((7i mod 11) - 5) / 27, every bias 0.5."""
    return (((7 * np.arange(6 * 3 * 9)) % 11 - 5) / 27.0).reshape(6, 3, 3, 3), np.full(6, 0.5)


def conv_grid_log(
    spark: SparkSession, data_dir: str, run: str = IMAGE_LOG_RUN, tag: str = "conv", seed: int = CROP_SEED, batch_size: int = 32,
    log_path: str | None = None,
) -> DataFrame:
    """What a convolution makes of each batch of shuffled training images, as one sheet.

    The six output channels of an image become two RGB tiles side by side.
    """
    records = read_table(spark, data_dir, "colour_records")
    train = colour_samples(records)[0].where("split = 'train'").select("record_id", "pixels")
    batches = ds.batch_assign(ds.epoch_shuffle(train.select("record_id"), "record_id", seed, 1), batch_size)
    batched = lookup_join(train, batches.select("record_id", "batch_id", "pos"), ["record_id"], "inner")
    weight, bias = default_kernel()

    def sheet(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        x = np.frombuffer(b"".join(pdf["pixels"]), dtype=np.uint8).reshape(-1, 3, 32, 32) / 255.0
        out = np.floor(255.0 * np.clip(kernels.conv2d(x, weight, bias, 0), 0.0, 1.0)).astype(np.uint8)
        height, width, data = rgb_sheet(out.reshape(-1, 3, *out.shape[2:]).transpose(0, 2, 3, 1))
        return pd.DataFrame({"step": [pdf["batch_id"].iloc[0]], "sample_ids": [pdf["record_id"].tolist()], "height": [height], "width": [width], "data": [data]})

    sheets = batched.groupBy("batch_id").applyInPandas(sheet, "step long, sample_ids array<long>, height int, width int, data binary")
    rows = sheets.select(F.lit(run).alias("run"), F.lit(tag).alias("tag"), "*")
    append_id = source_fingerprint(records, "conv_grid_log", run, tag, seed, batch_size)
    return append_once(spark, log_path or new_work_dir(spark, "image-log"), rows, append_id)
