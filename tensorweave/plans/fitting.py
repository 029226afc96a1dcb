"""Jobs that adapt or examine supplied models: a new last layer for the
convolutional classifier, a factorization machine fitted to sparse vectors, and
the holdout curve of saved checkpoints."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensorweave.functions import kernels
from tensorweave.operators import datasets as ds
from tensorweave.operators import models as mdl
from tensorweave.operators.fm_fit import fm_fit, sparse_vectors
from tensorweave.operators.joins import lookup_join
from tensorweave.operators.local_sgd import CHECKPOINT_BROADCAST_BYTES
from tensorweave.operators.losses import row_cross_entropy
from tensorweave.operators.params import load_model
from tensorweave.operators.scoring import fm_model_table, fm_score_sparse
from tensorweave.plans.images import colour_samples
from tensorweave.session import materialize, new_work_dir, read_table
from tensorweave.sinks.attempts import write_output
from tensorweave.sinks.logs import append_scalars, content_fingerprint

CLASSES = 10
FM_FEATURES, FM_FACTORS = 1000, 4

# Tensors of the three-conv, two-linear classifier, in the order of their flat vector.
CNN_SHAPES = {
    (0, "bias"): (32,), (0, "weight"): (32, 3, 5, 5), (1, "bias"): (32,), (1, "weight"): (32, 32, 5, 5),
    (2, "bias"): (64,), (2, "weight"): (64, 32, 5, 5), (3, "bias"): (64,), (3, "weight"): (64, 1024),
    (4, "bias"): (10,), (4, "weight"): (10, 64),
}


def _log(spark: SparkSession, folder: str, points: DataFrame) -> None:
    append_scalars(spark, folder, points.withColumn("wall_time", F.current_timestamp()), append_id=content_fingerprint(points))


def head_training_job(spark: SparkSession, data_dir: str, passes: int = 100, ridge: float = 1e-4, out_dir: str | None = None) -> DataFrame:
    """Train a new last layer of the supplied classifier on the colour drawings.

    The layers before it stay as they are, so each drawing passes them once;
    on their 64 outputs the new layer is a multinomial logistic regression.
    Writes its parameters and logs the holdout loss.
    """
    valid, _ = colour_samples(read_table(spark, data_dir, "colour_drawings"))
    layers = kernels.cnn_layers(load_model(read_table(spark, data_dir, "model_params"), "cnn-a"))
    inputs = materialize(valid.select("split", "label", mdl.cnn_feature_column(valid, "pixels", layers).alias("inputs")))
    rows = inputs.select("split", F.col("label").cast("double").alias("label"), array_to_vector("inputs").alias("features"))
    fit = LogisticRegression(family="multinomial", maxIter=passes, regParam=ridge).fit(rows.where("split = 'train'"))
    weight, bias = np.zeros((CLASSES, 64)), np.full(CLASSES, fit.interceptVector.toArray().min() - 10.0)
    weight[: fit.numClasses], bias[: fit.numClasses] = fit.coefficientMatrix.toArray(), fit.interceptVector.toArray()

    scored = inputs.where("split = 'test'").select("label", mdl.dense_layer("inputs", weight, bias).alias("logits"))
    loss = scored.select(F.avg(row_cross_entropy(F.col("logits"), F.col("label"))).alias("value"))
    out_dir = out_dir or new_work_dir(spark, "head-fit")
    _log(spark, f"{out_dir}/scalars", loss.select(F.lit("head").alias("run"), F.lit("loss/test").alias("tag"), F.lit(fit.summary.totalIterations).cast("long").alias("step"), "value"))
    return _write_params(spark, {"weight": weight, "bias": bias}, out_dir)


def _write_params(spark: SparkSession, tensors: dict[str, np.ndarray], out_dir: str) -> DataFrame:
    parts = [pd.DataFrame({"name": name, "idx": np.arange(t.size), "value": t.ravel()}) for name, t in tensors.items()]
    return write_output(spark.createDataFrame(pd.concat(parts), "name string, idx long, value double").coalesce(1), f"{out_dir}/params")


def fm_training_job(spark: SparkSession, data_dir: str, passes: int = 20, out_dir: str | None = None) -> DataFrame:
    """Fit a factorization machine to the sparse vectors; write its parameters, log each pass's loss.

    The vectors carry no target of their own: the supplied model's score of
    each stands in for one. The fit sees only vectors and targets.
    """
    entries = read_table(spark, data_dir, "fm_entries")
    teacher = load_model(read_table(spark, data_dir, "model_params"), "fm-a")
    table = fm_model_table(spark, teacher[(0, "linear")], teacher[(0, "factor")].reshape(-1, FM_FACTORS))
    targets = fm_score_sparse(entries, table, float(teacher[(0, "bias")][0]), FM_FACTORS).select("row_id", F.col("score").alias("target"))
    vectors = sparse_vectors(entries, FM_FEATURES).join(targets, "row_id")
    bias, linear, factors, losses = fm_fit(vectors, FM_FEATURES, FM_FACTORS, passes)
    out_dir = out_dir or new_work_dir(spark, "fm-fit")
    points = [("fm", "loss/train", step, float(loss)) for step, loss in enumerate(losses)]
    _log(spark, f"{out_dir}/scalars", spark.createDataFrame(points, "run string, tag string, step long, value double"))
    return _write_params(spark, {"bias": np.array([bias]), "linear": linear, "factor": factors}, out_dir)


def checkpoint_vectors(checkpoints: DataFrame) -> DataFrame:
    """One row per complete checkpoint (run, epoch) of the classifier, its parameters as one array.

    A checkpoint is complete if every parameter of the layout is there and
    finite. Parameters outside the layout are ignored; equal rows count once.
    """
    at, start = F.lit(None), 0
    for (layer, name), shape in CNN_SHAPES.items():
        size = int(np.prod(shape))
        here = (F.col("layer") == layer) & (F.col("name") == name) & F.col("idx").between(0, size - 1)
        at, start = F.when(here, F.col("idx") + start).otherwise(at), start + size
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") < float("inf"))
    placed = checkpoints.select("run", "epoch", at.cast("long").alias("at"), "value").where(F.col("at").isNotNull() & finite)
    listed = placed.dropDuplicates(["run", "epoch", "at"]).groupBy("run", "epoch").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("all"))
    return listed.where(F.size("all") == start).select("run", "epoch", F.col("all.value").alias("params"))


def holdout_curve_from_params(spark: SparkSession, data_dir: str, batch_size: int = 64, out_dir: str | None = None) -> DataFrame:
    """Holdout loss of the colour test split under every complete checkpoint, logged per epoch.

    ``reported_loss`` is the sum of the means of batches in ascending record
    order, ``mean_loss`` the mean over all records. The records are read once
    for as many checkpoints as fit a broadcast of bounded size.
    """
    valid, _ = colour_samples(read_table(spark, data_dir, "colour_records"))
    test = valid.where("split = 'test'")
    numbered = ds.batch_assign(ds.index_by(test.select("record_id"), ["record_id"]), batch_size).select("record_id", "batch_id")
    batched = lookup_join(test.select("record_id", "label", "pixels"), numbered, ["record_id"], "inner")
    saved = materialize(checkpoint_vectors(read_table(spark, data_dir, "checkpoints")))
    size = sum(int(np.prod(s)) for s in CNN_SHAPES.values())
    keys = sorted((r["run"], r["epoch"]) for r in saved.select("run", "epoch").collect())
    per_pass = CHECKPOINT_BROADCAST_BYTES // (8 * size)
    schema = "run string, epoch int, reported_loss double, mean_loss double"
    curve = spark.createDataFrame([], schema)
    for start in range(0, len(keys), per_pass):
        curve = curve.unionByName(_curve(batched, saved, keys[start : start + per_pass]))
    curve = materialize(curve)
    points = curve.select("run", F.lit("loss/test_reported").alias("tag"), F.col("epoch").cast("long").alias("step"), F.col("reported_loss").alias("value"))
    _log(spark, f"{out_dir or new_work_dir(spark, 'holdout-curve')}/scalars", points)
    return curve


def _curve(batched: DataFrame, saved: DataFrame, keys: list[tuple[str, int]]) -> DataFrame:
    """Losses of the batched records under the checkpoints ``keys``."""
    wanted = saved.where(F.struct("run", "epoch").isin([F.struct(F.lit(r), F.lit(e)) for r, e in keys]))
    models = {}
    for r in wanted.toLocalIterator():
        flat, start, layers = np.array(r["params"]), 0, {}
        for key, shape in CNN_SHAPES.items():
            layers[key] = flat[start : start + int(np.prod(shape))].reshape(shape)
            start += int(np.prod(shape))
        models[(r["run"], r["epoch"])] = layers
    bc = batched.sparkSession.sparkContext.broadcast(models)

    def score(chunks):
        for pdf in chunks:
            for start in range(0, len(pdf), mdl.CHUNK):
                part = pdf.iloc[start : start + mdl.CHUNK]
                x = np.frombuffer(b"".join(part["pixels"]), dtype=np.uint8).reshape(-1, 3, 32, 32) / 255.0
                for (run, epoch), layers in bc.value.items():
                    z = kernels.cnn_forward(x, layers)
                    top = z.max(axis=1)
                    loss = top + np.log(np.exp(z - top[:, None]).sum(axis=1)) - z[np.arange(len(part)), part["label"]]
                    yield pd.DataFrame({"run": run, "epoch": np.int32(epoch), "batch_id": part["batch_id"].to_numpy(), "loss": loss})

    losses = batched.mapInPandas(score, "run string, epoch int, batch_id long, loss double")
    means = losses.groupBy("run", "epoch", "batch_id").agg(F.avg("loss").alias("m"), F.sum("loss").alias("s"), F.count("*").alias("n"))
    return means.groupBy("run", "epoch").agg(F.sum("m").alias("reported_loss"), (F.sum("s") / F.sum("n")).alias("mean_loss"))
