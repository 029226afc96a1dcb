"""Scoring with NumPy models on executors: CNN, softmax regression, user functions.

Parameters are broadcast once per model version; samples are scored in Arrow
batches, cut into chunks of ``CHUNK`` rows so a convolution's intermediate
activations stay small whatever the Arrow batch size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tensorweave.functions import kernels
from tensorweave.functions.expressions import dense_layer_expr

CHUNK = 256
LOGITS = T.ArrayType(T.DoubleType())


def _planar_batch(pixels: pd.Series, shape=(3, 32, 32)) -> np.ndarray:
    buf = b"".join(pixels.tolist())
    return np.frombuffer(buf, dtype=np.uint8).reshape((len(pixels),) + tuple(shape)).astype(np.float64) / 255.0


def cnn_logits(df: DataFrame, pixels: str, layers: dict, spark=None) -> Column:
    """Column of logits of the three-conv, two-linear model over 3x32x32 planar pixels."""
    spark = spark or df.sparkSession
    bc = spark.sparkContext.broadcast(layers)

    @F.pandas_udf(LOGITS)
    def score(px: pd.Series) -> pd.Series:
        model = bc.value
        out = []
        for start in range(0, len(px), CHUNK):
            x = _planar_batch(px.iloc[start : start + CHUNK])
            out.extend(list(kernels.cnn_forward(x, model)))
        return pd.Series(out)

    return score(F.col(pixels))


def cnn_feature_column(df: DataFrame, pixels: str, layers: dict) -> Column:
    """The 64 features feeding the model's last linear layer."""
    bc = df.sparkSession.sparkContext.broadcast(layers)

    @F.pandas_udf(LOGITS)
    def feats(px: pd.Series) -> pd.Series:
        model = bc.value
        out = []
        for start in range(0, len(px), CHUNK):
            out.extend(list(kernels.cnn_features(_planar_batch(px.iloc[start : start + CHUNK]), model)))
        return pd.Series(out)

    return feats(F.col(pixels))


def dense_layer(col: str, weight: np.ndarray, bias: np.ndarray) -> Column:
    """W x + b for an array column ``col``, as an array of outputs (one SQL expression)."""
    return dense_layer_expr(col, weight, bias)


def softmax_scores(df: DataFrame, pixels: str, label: str, weight: np.ndarray, bias: np.ndarray) -> DataFrame:
    """logits = W x + b over pixels / 255 (row-major), arg-max class and cross-entropy."""
    bc = df.sparkSession.sparkContext.broadcast((np.asarray(weight, dtype=np.float64), np.asarray(bias, dtype=np.float64)))
    d = int(np.asarray(weight).shape[1])

    @F.pandas_udf(LOGITS)
    def logits(px: pd.Series) -> pd.Series:
        w, b = bc.value
        x = np.frombuffer(b"".join(px.tolist()), dtype=np.uint8).reshape(len(px), d).astype(np.float64) / 255.0
        return pd.Series(list(x @ w.T + b))

    from tensorweave.operators.losses import row_cross_entropy
    from tensorweave.operators.scoring import argmax_first

    scored = df.withColumn("logits", logits(F.col(pixels)))
    return scored.withColumn("predicted", argmax_first(F.col("logits"))).withColumn(
        "loss", row_cross_entropy(F.col("logits"), F.col(label))
    )


def map_samples(df: DataFrame, col: str, fn: Callable, return_type, out: str | None = None) -> DataFrame:
    """Apply a per-sample user function to one column; every other column passes through.

    The function gets a struct as a named tuple of its fields.
    """

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        if isinstance(values, pd.DataFrame):
            return pd.Series([fn(row) for row in values.itertuples(index=False)], dtype=object)
        return values.map(fn)

    return df.withColumn(out or col, apply(F.col(col)))


def custom_model_score(df: DataFrame, cols: list[str], make_predict_fn: Callable, return_type, batch_size: int = 256, input_tensor_shapes=None) -> DataFrame:
    """Score a table with a user's batch function through ``predict_batch_udf``.

    ``make_predict_fn`` runs once per Python worker and returns a function of
    NumPy batches; Spark feeds it fixed-size batches.
    """
    from pyspark.ml.functions import predict_batch_udf

    udf = predict_batch_udf(make_predict_fn, return_type=return_type, batch_size=batch_size, input_tensor_shapes=input_tensor_shapes)
    return df.withColumn("prediction", udf(*[F.col(c) for c in cols]))
