"""Model scoring jobs: the convolutional classifier, its head variants, softmax
regression and user-supplied functions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tensorweave.functions import kernels
from tensorweave.operators import models as mdl
from tensorweave.operators.params import load_model, param_init, reinit_like
from tensorweave.operators.tensors import planar_to_tensor
from tensorweave.plans.images import colour_samples, grey_samples, valid_folder_images
from tensorweave.session import read_table

CNN_MODEL = "cnn-a"
SOFTMAX_MODEL = "soft-a"
HEAD_SEED = 42


def _cnn(spark: SparkSession, data_dir: str) -> dict:
    return kernels.cnn_layers(load_model(read_table(spark, data_dir, "model_params"), CNN_MODEL))


def _valid_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = colour_samples(read_table(spark, data_dir, "colour_records"))
    return valid


def cnn_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten class logits of the supplied CNN for every valid colour record."""
    records = _valid_colour(spark, data_dir)
    layers = _cnn(spark, data_dir)
    return records.select("record_id", mdl.cnn_logits(records, "pixels", layers).alias("logits"))


def param_init_table(spark: SparkSession, data_dir: str, scheme: str = "torch_default", seed: int = HEAD_SEED) -> DataFrame:
    """A fresh parameter table with the layout of every supplied model.

    Each (model_id, layer, name, idx) of ``model_params`` gets a new value
    drawn by ``scheme`` (see :func:`reinit_like`); by default what a freshly
    built layer of the original framework holds: U(+-1/sqrt(fan_in)) for
    weights and biases and N(0, 1) for FM factors.
    """
    return reinit_like(read_table(spark, data_dir, "model_params"), scheme, seed)


def _keyed_uniform_sql(purpose: str, key_sql: str, seed: int = HEAD_SEED) -> str:
    return f"(((('0x' || substr(md5('{seed}:{purpose}:' || {key_sql}), 1, 8))::BIGINT) + 0.5) / 4294967296.0)"


_PARAM_KEY_SQL = "model_id || ':' || layer || ':' || name || ':' || idx"

# The default (torch_default) parameter table in SQL: fans from the layout,
# uniform draws for weights and biases, Box-Muller normals for FM factors.
PARAM_INIT_SQL = f"""
WITH p AS (SELECT DISTINCT model_id, layer, name, idx FROM model_params),
s AS (SELECT model_id, layer, name, max(idx) + 1 AS size FROM p GROUP BY ALL),
l AS (SELECT model_id, layer,
             max(CASE WHEN name = 'bias' THEN size END) AS out,
             max(CASE WHEN name IN ('weight', 'linear') THEN size END) AS w_size
      FROM s GROUP BY ALL),
f AS (SELECT s.model_id, s.layer, s.name,
             CASE WHEN s.name = 'factor' THEN coalesce(l.w_size, s.size)::DOUBLE
                  ELSE coalesce(l.w_size::DOUBLE / coalesce(l.out, 1), s.size::DOUBLE) END AS fan_in
      FROM s JOIN l USING (model_id, layer))
SELECT model_id, layer::INTEGER AS layer, name, idx::BIGINT AS idx,
       CASE WHEN name = 'factor'
            THEN sqrt(-2.0 * ln({_keyed_uniform_sql("reinit#u1", _PARAM_KEY_SQL)}))
                 * cos(2.0 * pi() * {_keyed_uniform_sql("reinit#u2", _PARAM_KEY_SQL)})
            ELSE ({_keyed_uniform_sql("reinit", _PARAM_KEY_SQL)} * 2.0 - 1.0) / sqrt(fan_in) END AS value
FROM p JOIN f USING (model_id, layer, name)
"""


def replaced_head(spark: SparkSession, n_out: int, seed: int, n_in: int = 64) -> DataFrame:
    """A fresh 64 -> n_out layer, weights and bias uniform in +-1/8, as a parameter table."""
    spec = [(4, "weight", (n_out, n_in)), (4, "bias", (n_out,))]
    return param_init(spark, f"{CNN_MODEL}-head{n_out}", spec, "uniform", seed, bound=1.0 / 8.0)


def head_replace_scores(spark: SparkSession, data_dir: str, n_out: int = 10, seed: int = HEAD_SEED) -> tuple[DataFrame, DataFrame]:
    """(logits with the last layer replaced, the new layer's parameter table)."""
    head = replaced_head(spark, n_out, seed)
    flat = load_model(head, f"{CNN_MODEL}-head{n_out}")
    weight = flat[(4, "weight")].reshape(n_out, -1)
    bias = flat[(4, "bias")]
    records = _valid_colour(spark, data_dir)
    layers = _cnn(spark, data_dir)
    feats = records.select("record_id", mdl.cnn_feature_column(records, "pixels", layers).alias("f"))
    return feats.select("record_id", mdl.dense_layer("f", weight, bias).alias("logits")), head


def head_replace_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logits of the CNN whose last layer is a freshly initialized 64 -> 10 layer."""
    scores, _ = head_replace_scores(spark, data_dir)
    return scores


def appended_head(n_out: int = 10, n_in: int = 10, seed: int = HEAD_SEED) -> tuple[np.ndarray, np.ndarray]:
    """An extra n_in -> n_out layer drawn uniformly in +-1/sqrt(n_in) from the seed."""
    rng = np.random.default_rng(seed)
    bound = 1.0 / np.sqrt(n_in)
    return rng.uniform(-bound, bound, (n_out, n_in)), rng.uniform(-bound, bound, n_out)


def head_append_score_table(spark: SparkSession, data_dir: str, n_out: int = 10) -> DataFrame:
    """The CNN's logits projected through one more linear layer."""
    weight, bias = appended_head(n_out)
    scores = cnn_score_table(spark, data_dir)
    return scores.select("record_id", mdl.dense_layer("logits", weight, bias).alias("out"))


def softmax_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logits, predicted class and cross-entropy of the supplied softmax model on labelled grey images."""
    labelled, _ = grey_samples(read_table(spark, data_dir, "grey_images"), read_table(spark, data_dir, "grey_labels"))
    flat = load_model(read_table(spark, data_dir, "model_params"), SOFTMAX_MODEL)
    bias = flat[(0, "bias")]
    weight = flat[(0, "weight")].reshape(bias.size, -1)
    scored = mdl.softmax_scores(labelled, "pixels", "label", weight, bias)
    return scored.select("image_id", "label", "logits", "predicted", "loss")


# The supplied softmax model over the labelled grey images: x = pixels / 255,
# logits = W x + b (W row c holds idx 784c .. 784c + 783), the first class of
# the greatest logit, and logsumexp(logits) - logits[label].
SOFTMAX_SCORE_SQL = """
WITH g AS (SELECT i.image_id, l.label, i.pixels
           FROM grey_images i JOIN grey_labels l ON i.shard = l.shard AND i.idx = l.idx),
p AS (SELECT DISTINCT name, idx, value FROM model_params WHERE model_id = 'soft-a'),
w AS (SELECT idx // 784 AS c, list(value ORDER BY idx) AS wv FROM p WHERE name = 'weight' GROUP BY 1),
m AS (SELECT list(w.wv ORDER BY w.c) AS wm, list(p.value ORDER BY w.c) AS bv
      FROM w JOIN p ON p.name = 'bias' AND p.idx = w.c),
x AS (SELECT image_id, label,
             list_transform(range(0, 784), lambda i: (('0x' || substr(hex(pixels), 2 * i + 1, 2))::INTEGER) / 255.0) AS xv,
             (SELECT wm FROM m) AS wm, (SELECT bv FROM m) AS bv
      FROM g),
z AS (SELECT image_id, label, list_transform(range(1, 11), lambda c: list_inner_product(xv, wm[c]) + bv[c]) AS logits FROM x)
SELECT image_id, label, logits, (list_position(logits, list_max(logits)) - 1)::INTEGER AS predicted,
       list_max(logits) + ln(list_sum(list_transform(logits, lambda v: exp(v - list_max(logits))))) - logits[label + 1] AS loss
FROM z
"""


def _mirror_planes(px: bytes) -> bytes:
    """Left-right mirror of a 3x32x32 planar record."""
    return np.frombuffer(px, dtype=np.uint8).reshape(3, 32, 32)[:, :, ::-1].tobytes()


def map_samples_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """User code on the features (a left-right mirror); labels pass through unchanged."""
    records = _valid_colour(spark, data_dir).select("record_id", "label", "pixels")
    return mdl.map_samples(records, "pixels", _mirror_planes, T.BinaryType())


def _mirror_image(image) -> bytes:
    """Left-right mirror of an RGB image with its height, width and data."""
    return np.frombuffer(image.data, dtype=np.uint8).reshape(image.height, image.width, 3)[:, ::-1].tobytes()


def map_samples_folder_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same mirror on all valid folder images, whatever their size; labels pass through unchanged."""
    images = valid_folder_images(spark, data_dir).select("sample_id", "label", "height", "width", F.struct("height", "width", "data").alias("image"))
    return mdl.map_samples(images, "image", _mirror_image, T.BinaryType(), "data").drop("image")


def custom_model_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supplied CNN applied as a user batch function through predict_batch_udf."""
    layers = _cnn(spark, data_dir)
    bc = spark.sparkContext.broadcast(layers)

    def make_predict_fn():
        model = bc.value

        def predict(x: np.ndarray) -> np.ndarray:
            batch = x.reshape(-1, 3, 32, 32)
            return kernels.cnn_forward(batch, model)

        return predict

    tensors = planar_to_tensor(_valid_colour(spark, data_dir), "record_id", "pixels", (3, 32, 32), "record_id")
    scored = mdl.custom_model_score(
        tensors, ["values"], make_predict_fn, T.ArrayType(T.DoubleType()), batch_size=256, input_tensor_shapes=[[3072]]
    )
    return scored.select("record_id", F.col("prediction").alias("logits"))
