"""Scans of image files and binary image records.

- :func:`image_folder_scan` reads ``root/<label>/<file>`` trees with Spark's
  image source (decoding happens on executors), converts its BGR(A) or grey
  pixels to RGB and takes the label from the folder name.
- :func:`cifar_scan` reads files of fixed-size records (one label byte, then
  3x32x32 planar pixels). Hadoop's input format cuts large files into ranges
  of whole records, so several tasks read one file.
- :func:`idx_scan` reads paired IDX image and label files (optionally
  gzipped) and matches them by position. These files are read whole, one file
  per row.
"""

from __future__ import annotations

import gzip
import os
import struct
from collections.abc import Sequence
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tensorweave.session import ship_package

COLOUR_RECORD_BYTES = 3073
IDX_IMAGE_MAGIC = 2051
IDX_LABEL_MAGIC = 2049


def _file_name(uri: str) -> str:
    return os.path.basename(unquote(urlparse(uri).path))


def _decoded_path(uri: str) -> str:
    return unquote(urlparse(uri).path)


# Planned partitions that one task reads. Spark counts each file as 4 MB at least, and so plans a task for every 32 small images.
PARTITIONS_PER_TASK = 32


def _fewer_tasks(files: DataFrame) -> DataFrame:
    """The rows of many small files in fewer tasks, but enough of them to keep all cores busy."""
    planned, cores = files.rdd.getNumPartitions(), files.sparkSession.sparkContext.defaultParallelism
    return files.coalesce(max(1, planned // PARTITIONS_PER_TASK, min(planned, 4 * cores)))


def image_folder_scan(spark: SparkSession, root: str, labels: Sequence[str], drop_invalid: bool = False):
    """One row per file directly inside ``root/<label>`` for each label.

    Returns ``(rows, dropped)``: rows of (path, label, height, width, data
    RGB HWC), and a DataFrame of the paths of undecodable files left out.
    Images are decoded once, in the scan that produces the rows. An
    undecodable file fails that scan, naming the file, unless
    ``drop_invalid``; then it is left out and listed in ``dropped``.
    """
    ship_package(spark)
    folders = [f"{root.rstrip('/')}/{label}" for label in labels]
    raw = _fewer_tasks(spark.read.format("image").option("dropInvalid", False).load(folders))
    img = F.col("image")

    @F.pandas_udf(T.StructType([T.StructField("path", T.StringType()), T.StructField("label", T.StringType())]))
    def decode_origin(origin: pd.Series) -> pd.DataFrame:
        paths = [_decoded_path(o) for o in origin]
        return pd.DataFrame({"path": paths, "label": [os.path.basename(os.path.dirname(p)) for p in paths]})

    @F.pandas_udf(T.BinaryType())
    def to_rgb(h: pd.Series, w: pd.Series, c: pd.Series, data: pd.Series, path: pd.Series) -> pd.Series:
        out = []
        for hh, ww, cc, d, p in zip(h, w, c, data, path):
            if hh <= 0:
                raise ValueError(f"could not decode {p}")
            px = np.frombuffer(d, dtype=np.uint8).reshape(int(hh), int(ww), int(cc))
            if cc == 1:
                rgb = np.repeat(px, 3, axis=2)
            else:
                rgb = px[:, :, 2::-1]
            out.append(np.ascontiguousarray(rgb).tobytes())
        return pd.Series(out)

    ok = img["height"] > 0
    tagged = raw.select(decode_origin(img["origin"]).alias("o"), img, ok.alias("ok"))
    dropped = tagged.filter(~F.col("ok")).select(F.col("o.path").alias("path"))
    good = tagged.filter(F.col("ok")) if drop_invalid else tagged
    rows = good.select(
        F.col("o.path").alias("path"), F.col("o.label").alias("label"),
        F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        to_rgb(
            F.col("image.height"), F.col("image.width"), F.col("image.nChannels"), F.col("image.data"), F.col("o.path")
        ).alias("data"),
    )
    return rows, dropped


FIXED_LENGTH = "org.apache.spark.input.FixedLengthBinaryInputFormat"


def read_records(spark: SparkSession, pattern: str, record_bytes: int, split_bytes: int | None = None) -> DataFrame:
    """Records of fixed size in all files that match ``pattern``: file, position and record bytes.

    ``position`` counts the records of a file from 0. One task reads at most
    ``split_bytes`` of a file, by default a block of its file system. A file
    that does not hold whole records is an error.
    """
    folder, names = pattern.rsplit("/", 1)
    sizes = spark.read.format("binaryFile").option("pathGlobFilter", names).load(folder).select("path", "length")
    uneven = sizes.where(F.col("length") % record_bytes != 0).first()
    if uneven:
        raise ValueError(f"{uneven['path']}: length {uneven['length']} is not a multiple of {record_bytes}")
    if sizes.where("length > 0").isEmpty():
        return spark.createDataFrame([], "file string, position long, record binary")
    conf = {f"{FIXED_LENGTH}.recordLength": str(record_bytes)}
    if split_bytes:
        conf["mapreduce.input.fileinputformat.split.maxsize"] = str(max(split_bytes, record_bytes))
    records = spark.sparkContext.newAPIHadoopFile(pattern, FIXED_LENGTH, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.BytesWritable", conf=conf)
    # a partition is one range of one file, so the file's name holds for all its rows
    return spark.createDataFrame(records, "position long, record binary").select(F.input_file_name().alias("file"), "position", "record")


def cifar_scan(
    spark: SparkSession, folder: str, split: str, record_bytes: int = COLOUR_RECORD_BYTES, prefix: str = "colour", split_bytes: int | None = None
) -> DataFrame:
    """Records of ``<prefix>_<split>_*`` files: shard, position, label byte and pixel bytes."""
    records = read_records(spark, f"{folder.rstrip('/')}/{prefix}_{split}_*", record_bytes, split_bytes)
    return records.select(
        F.element_at(F.split("file", "/"), -1).alias("shard"),
        "position",
        F.conv(F.hex(F.substring("record", 1, 1)), 16, 10).cast("int").alias("label"),
        F.substring("record", 2, record_bytes - 1).alias("pixels"),
    )


def _open_idx(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _parse_idx(missing_label):
    def run(batches):
        for pdf in batches:
            out = {"shard": [], "kind": [], "idx": [], "label": [], "pixels": []}
            for path, content in zip(pdf["path"], pdf["content"]):
                name = _file_name(path)
                data = _open_idx(bytes(content))
                magic, n = struct.unpack(">ii", data[:8])
                if magic == IDX_IMAGE_MAGIC:
                    rows, cols = struct.unpack(">ii", data[8:16])
                    size = rows * cols
                    if len(data) != 16 + n * size:
                        raise ValueError(f"{name}: header says {n} images of {rows}x{cols}, file holds {len(data) - 16} bytes")
                    shard = name.split("-images")[0]
                    for i in range(n):
                        out["shard"].append(shard)
                        out["kind"].append("image")
                        out["idx"].append(i)
                        out["label"].append(None)
                        out["pixels"].append(data[16 + i * size : 16 + (i + 1) * size])
                elif magic == IDX_LABEL_MAGIC:
                    if len(data) != 8 + n:
                        raise ValueError(f"{name}: header says {n} labels, file holds {len(data) - 8} bytes")
                    shard = name.split("-labels")[0]
                    for i in range(n):
                        lab = data[8 + i]
                        if missing_label is not None and lab == missing_label:
                            continue
                        out["shard"].append(shard)
                        out["kind"].append("label")
                        out["idx"].append(i)
                        out["label"].append(lab)
                        out["pixels"].append(None)
                else:
                    raise ValueError(f"{name}: bad magic number {magic}")
            yield pd.DataFrame(out)

    return run


def idx_scan(spark: SparkSession, folder: str, missing_label: int | None = None) -> DataFrame:
    """Grey images and labels of paired IDX files ``<shard>-images...`` / ``<shard>-labels...``.

    One row per image with a label at the same index: shard, idx, label,
    pixels. A bad magic number or a header count that disagrees with the
    file's length raises. ``missing_label`` marks label bytes that stand for
    no label.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    parsed = files.mapInPandas(
        _parse_idx(missing_label), "shard string, kind string, idx long, label int, pixels binary"
    )
    images = parsed.filter(F.col("kind") == "image").select("shard", "idx", "pixels")
    labels = parsed.filter(F.col("kind") == "label").select("shard", "idx", "label")
    return images.join(labels, ["shard", "idx"], "inner").select("shard", "idx", "label", "pixels")
