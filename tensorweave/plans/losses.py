"""Loss and training-log jobs over per-sample losses, class scores and regression rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensorweave.operators import losses as L
from tensorweave.operators.params import load_model
from tensorweave.operators.scoring import linear_score
from tensorweave.session import new_work_dir, read_table
from tensorweave.sinks.logs import append_scalars, content_fingerprint, scalar_points

LINEAR_MODEL = "lin-a"


def epoch_loss_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, epoch and split: the reported sum of batch means and the true mean."""
    return L.epoch_loss(read_table(spark, data_dir, "train_losses"))


def global_step_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches numbered across epochs."""
    return L.global_steps(read_table(spark, data_dir, "train_losses"))


def running_loss_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum of batch mean losses within each training epoch."""
    return L.running_loss(read_table(spark, data_dir, "train_losses"))


def every_nth_step_table(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """One batch's loss every 100 global steps."""
    return L.every_nth_step(read_table(spark, data_dir, "train_losses"), n)


def holdout_curve_table(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Holdout loss per epoch with the global step reached; appended to a scalar log."""
    curve = L.holdout_curve(read_table(spark, data_dir, "train_losses"))
    log_path = log_path or new_work_dir(spark, "scalar-log")
    points = scalar_points("", "loss/test", "step", "reported_loss", curve, run_col="run")
    append_scalars(spark, log_path, points, append_id="holdout-" + content_fingerprint(curve))
    return curve


def loss_quantiles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate loss quartiles and 99th percentile per run, epoch and split."""
    return L.loss_quantiles(read_table(spark, data_dir, "train_losses"))


def cross_entropy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy of stored class logits per model and split."""
    scored = read_table(spark, data_dir, "scored_samples")
    return L.cross_entropy_loss(scored, by=["model_id", "split"]).select(
        "model_id", "split", F.col("rows").cast("long"), F.col("skipped").cast("long"), "loss"
    )


def class_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall per model, split and class of the stored class scores."""
    return L.class_report(read_table(spark, data_dir, "scored_samples"), ["model_id", "split"])


def linear_predictions(spark: SparkSession, data_dir: str, model_id: str = LINEAR_MODEL) -> DataFrame:
    model = load_model(read_table(spark, data_dir, "model_params"), model_id)
    weight, bias = model[(0, "weight")], model[(0, "bias")]
    rows = read_table(spark, data_dir, "regression_samples")
    return linear_score(rows, "features", weight.reshape(len(bias), -1), bias)


def linear_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the supplied linear model for every regression sample."""
    return linear_predictions(spark, data_dir).select("sample_id", "prediction")


def l1_loss_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of the supplied linear model."""
    return L.l1_loss(linear_predictions(spark, data_dir))


def mse_loss_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the supplied linear model."""
    return L.mse_loss(linear_predictions(spark, data_dir))


_COUNTED_SQL = """
    SELECT * FROM (SELECT DISTINCT * FROM train_losses)
    WHERE loss IS NOT NULL AND NOT isnan(loss)
"""

_BATCHES_SQL = f"""
    SELECT run, epoch, split, batch_id, count(*) AS n, sum(loss) AS total, avg(loss) AS batch_loss
    FROM ({_COUNTED_SQL}) GROUP BY ALL
"""

EPOCH_LOSS_SQL = f"""
SELECT run, epoch, split, count(*)::BIGINT AS batches, sum(batch_loss) AS reported_loss,
       sum(total) / sum(n) AS mean_loss
FROM ({_BATCHES_SQL}) GROUP BY ALL
"""

_STEPS_SQL = """
    SELECT run, epoch, batch_id,
           row_number() OVER (PARTITION BY run ORDER BY epoch, batch_id)::BIGINT AS step,
           batch_size
    FROM (SELECT run, epoch, batch_id, count(DISTINCT pos)::INTEGER AS batch_size
          FROM train_losses WHERE split = 'train' GROUP BY ALL)
"""

GLOBAL_STEP_SQL = f"""
SELECT run, epoch, batch_id, step, step - 1 AS image_step, batch_size FROM ({_STEPS_SQL})
"""

RUNNING_LOSS_SQL = f"""
SELECT run, epoch, batch_id, batch_loss,
       sum(batch_loss) OVER (PARTITION BY run, epoch ORDER BY batch_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_loss
FROM ({_BATCHES_SQL}) WHERE split = 'train'
"""

EVERY_NTH_STEP_SQL = f"""
SELECT s.run, s.step, s.epoch, s.batch_id, b.batch_loss
FROM ({_STEPS_SQL}) s
LEFT JOIN ({_BATCHES_SQL}) b ON b.split = 'train' AND b.run = s.run AND b.epoch = s.epoch AND b.batch_id = s.batch_id
WHERE s.step % 100 = 0
"""

HOLDOUT_CURVE_SQL = f"""
WITH t AS (SELECT * FROM ({EPOCH_LOSS_SQL}) WHERE split = 'test'),
tb AS (SELECT run, epoch, count(DISTINCT batch_id) AS nb FROM train_losses WHERE split = 'train' GROUP BY ALL)
SELECT t.run, t.epoch,
       coalesce((SELECT sum(nb) FROM tb WHERE tb.run = t.run AND tb.epoch <= t.epoch), 0)::BIGINT AS step,
       t.reported_loss, t.mean_loss
FROM t
"""

CROSS_ENTROPY_SQL = """
WITH r AS (
  SELECT model_id, split,
         CASE WHEN logits IS NOT NULL AND len(logits) = 10 AND list_count(logits) = 10
                   AND label IS NOT NULL AND label BETWEEN 0 AND 9
              THEN list_max(logits)
                   + ln(list_sum(list_transform(logits, lambda z: exp(z - list_max(logits)))))
                   - logits[label + 1]
         END AS l
  FROM scored_samples)
SELECT model_id, split, count(l)::BIGINT AS rows, (count(*) - count(l))::BIGINT AS skipped, avg(l) AS loss
FROM r GROUP BY ALL
"""

CLASS_REPORT_SQL = """
WITH r AS (SELECT model_id, split, label, list_position(logits, list_max(logits)) - 1 AS predicted
           FROM scored_samples
           WHERE len(logits) = 10 AND list_count(logits) = 10 AND label BETWEEN 0 AND 9
                 AND len(list_filter(logits, lambda z: isnan(z))) = 0)
SELECT model_id, split, c::INTEGER AS class, count(*) FILTER (label = c) AS support, count(*) FILTER (predicted = c) AS predicted,
       count(*) FILTER (label = c AND predicted = c) AS correct,
       count(*) FILTER (label = c AND predicted = c) / nullif(count(*) FILTER (predicted = c), 0) AS precision,
       count(*) FILTER (label = c AND predicted = c) / nullif(count(*) FILTER (label = c), 0) AS recall
FROM r, range(0, 10) k(c) GROUP BY model_id, split, c
"""

_LINEAR_SQL = """
    WITH w AS (
      SELECT max(CASE WHEN name = 'weight' AND idx = 0 THEN value END) AS w0,
             max(CASE WHEN name = 'weight' AND idx = 1 THEN value END) AS w1,
             max(CASE WHEN name = 'bias' AND idx = 0 THEN value END) AS b
      FROM model_params WHERE model_id = 'lin-a')
    SELECT sample_id, target,
           CASE WHEN features IS NOT NULL AND len(features) = 2 AND list_count(features) = 2
                THEN features[1] * w0 + features[2] * w1 + b END AS prediction
    FROM regression_samples, w
"""

LINEAR_SCORE_SQL = f"SELECT sample_id, prediction FROM ({_LINEAR_SQL})"

L1_LOSS_SQL = f"""
SELECT count(*)::BIGINT AS pairs, avg(abs(prediction - target)) AS loss
FROM ({_LINEAR_SQL}) WHERE prediction IS NOT NULL AND target IS NOT NULL
"""

MSE_LOSS_SQL = f"""
SELECT count(*)::BIGINT AS pairs, avg((prediction - target) * (prediction - target)) AS loss
FROM ({_LINEAR_SQL}) WHERE prediction IS NOT NULL AND target IS NOT NULL
"""
