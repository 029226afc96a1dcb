"""Statistics of the training images, as constants for normalization."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tensorweave.operators.datasets import grey_split
from tensorweave.plans.images import colour_samples, stored_folder_images
from tensorweave.session import read_table


@F.pandas_udf(ArrayType(LongType()))
def _planar_sums(channels: pd.Series, data: pd.Series) -> pd.Series:
    """For each channel of an image in planes, the sum of its bytes and that of their squares."""
    return pd.Series([_sums(np.frombuffer(d, np.uint8).reshape(c, -1)) for c, d in zip(channels, data, strict=True)])


@F.pandas_udf(ArrayType(LongType()))
def _rgb_sums(channels: pd.Series, data: pd.Series) -> pd.Series:
    """The same for red, green and blue of an image stored pixel by pixel; grey counts as all three."""
    images = (np.frombuffer(d, np.uint8).reshape(-1, c) for c, d in zip(channels, data, strict=True))
    return pd.Series([_sums(np.repeat(i, 3, axis=1).T if i.shape[1] == 1 else i[:, :3].T) for i in images])


def _sums(planes: np.ndarray) -> np.ndarray:
    wide = planes.astype(np.int64)
    return np.column_stack([wide.sum(1), (wide**2).sum(1)]).ravel()


def _channel_totals(images: DataFrame, dataset: str, sums: Column, pixels: Column) -> DataFrame:
    """Mean and deviation per channel from whole-number sums, which do not depend on the order of images."""
    each = images.select(pixels.cast("long").alias("pixels"), sums.alias("sums"))
    each = each.select("pixels", "sums", F.expr("explode(sequence(0, int(size(sums) div 2) - 1))").alias("channel"))
    first, second = (F.element_at("sums", (F.col("channel") * 2 + i).cast("int")) for i in (1, 2))
    total = each.groupBy("channel").agg(F.count("*").alias("images"), F.sum("pixels").alias("pixels"), F.sum(first).alias("s"), F.sum(second).alias("q"))
    mean = F.col("s") / F.col("pixels")
    deviation = F.sqrt(F.greatest(F.col("q") / F.col("pixels") - mean * mean, F.lit(0.0)))
    return total.select(F.lit(dataset).alias("dataset"), "channel", "images", "pixels", (mean / 255).alias("mean"), (deviation / 255).alias("std"))


def channel_statistics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and standard deviation of each colour channel over the training images of every source."""
    train = F.col("split") == "train"
    folder = stored_folder_images(spark, data_dir).where(train)
    colour = colour_samples(read_table(spark, data_dir, "colour_records"))[0].where(train)
    grey = read_table(spark, data_dir, "grey_images").where((grey_split(F.col("shard")) == "train") & (F.octet_length("pixels") == F.col("rows") * F.col("cols")))
    parts = [
        _channel_totals(folder, "folder", _rgb_sums("channels", "data"), F.col("height") * F.col("width")),
        _channel_totals(colour, "colour", _planar_sums(F.lit(3), F.col("pixels")), F.lit(1024)),
        _channel_totals(grey.where("rows * cols > 0"), "grey", _planar_sums(F.lit(1), F.col("pixels")), F.col("rows") * F.col("cols")),
    ]
    return reduce(DataFrame.unionByName, parts)
