"""Gradients of supplied classifiers over labelled images, at fixed parameters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensorweave.functions.kernels import cnn_layers, cnn_loss_and_grads
from tensorweave.operators import datasets as ds
from tensorweave.operators.gradients import gradient_sum, softmax_batch_gradients
from tensorweave.operators.params import load_model, params_frame
from tensorweave.plans.images import colour_samples, grey_samples
from tensorweave.session import read_table


def _colour_pixels(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    x = np.frombuffer(b"".join(pdf["pixels"].tolist()), dtype=np.uint8).reshape(len(pdf), 3, 32, 32)
    return x.astype(np.float64) / 255.0, pdf["label"].to_numpy(dtype=np.int64)


def softmax_batch_gradient_table(spark: SparkSession, data_dir: str, batch_size: int = 256) -> DataFrame:
    """Cross-entropy gradient of the supplied softmax model for each batch of labelled training images."""
    samples, _ = grey_samples(read_table(spark, data_dir, "grey_images"), read_table(spark, data_dir, "grey_labels"))
    usable = samples.where("split = 'train' and octet_length(pixels) = 784 and label between 0 and 9")
    batches = ds.batch_assign(ds.index_by(usable.select("image_id", "label", "pixels"), ["image_id"]), batch_size)
    model = load_model(read_table(spark, data_dir, "model_params"), "soft-a")
    return softmax_batch_gradients(batches, model[(0, "weight")].reshape(10, 784), model[(0, "bias")])


def cnn_gradient_sum_table(spark: SparkSession, data_dir: str, batch_size: int = 32) -> DataFrame:
    """Cross-entropy gradients of the supplied convolutional model, summed over all training batches."""
    valid, _ = colour_samples(read_table(spark, data_dir, "colour_records"))
    layers = cnn_layers(load_model(read_table(spark, data_dir, "model_params"), "cnn-a"))
    train = valid.where(F.col("split") == "train").select("record_id", "label", "pixels")
    total = gradient_sum(train, "record_id", batch_size, _colour_pixels, cnn_loss_and_grads, layers)
    return params_frame(spark, "cnn-a", total).select("layer", "name", "idx", F.col("value").alias("grad"))
