"""Losses and training-log aggregates: per-batch and per-epoch losses, counters.

Per-sample loss tables carry ``run, epoch, split, batch_id, pos`` and a
``loss``. Exact repeated rows count once, and a null or NaN loss is left out
of sums, means and batch sizes. All aggregates are hash aggregates with a
map-side partial step; the row-level shuffle is keyed by batch, so no run,
however large, lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tensorweave.operators.joins import lookup_join
from tensorweave.operators.scoring import argmax_first

BATCH_KEY = ["run", "epoch", "split", "batch_id"]
EPOCH_KEY = ["run", "epoch", "split"]


def counted_losses(df: DataFrame, loss: str = "loss") -> DataFrame:
    """Distinct sample rows with a usable loss.

    Rows equal in (run, epoch, split, batch_id, pos) are copies, so dropping
    duplicates on that key is exact. The de-duplication is an aggregate with a
    map-side step: each task keeps one row per key before the shuffle, so even
    a group of copies holding a third of the table reaches the shuffle as at
    most one row per task.
    """
    distinct = df.dropDuplicates(BATCH_KEY + ["pos"])
    return distinct.filter(F.col(loss).isNotNull() & ~F.isnan(F.col(loss)))


# Windows over the batches of one (run, epoch) are cut into ranges of at most
# this many batch ids; a rank or running sum adds the totals of the run's
# earlier ranges, read from a small per-range table, so no window partition
# grows with the size of a run.
BATCHES_PER_RANGE = 1 << 20
_RANGE = "__range"


def _with_range(df: DataFrame, range_size: int) -> DataFrame:
    return df.withColumn(_RANGE, F.floor(F.col("batch_id") / F.lit(range_size)).cast("long"))


def batch_means(df: DataFrame, loss: str = "loss") -> DataFrame:
    """One row per batch with counted losses: n, sum and mean of its losses."""
    return counted_losses(df, loss).groupBy(*BATCH_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum(loss).alias("total"), F.avg(loss).alias("batch_loss")
    )


def epoch_loss(df: DataFrame, loss: str = "loss") -> DataFrame:
    """Per (run, epoch, split): batches, the sum of batch means and the true mean."""
    batches = batch_means(df, loss)
    return batches.groupBy(*EPOCH_KEY).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("batch_loss").alias("reported_loss"),
        (F.sum("total") / F.sum("n")).alias("mean_loss"),
    ).select("run", "epoch", "split", F.col("batches").cast("long"), "reported_loss", "mean_loss")


def global_steps(df: DataFrame, split: str = "train", range_size: int = BATCHES_PER_RANGE) -> DataFrame:
    """Number the distinct training batches of each run from 1 in (epoch, batch_id) order.

    Batches are ranked within a range of batch ids of their epoch; each
    range's offset is the count of the run's batches in earlier epochs and
    ranges, taken from a small per-range table. No window spans a whole run
    or a whole epoch.
    """
    batches = _with_range(
        df.filter(F.col("split") == split)
        .groupBy("run", "epoch", "batch_id")
        .agg(F.count_distinct("pos").cast("int").alias("batch_size")),
        range_size,
    )
    per_range = batches.groupBy("run", "epoch", _RANGE).agg(F.count(F.lit(1)).alias("nb"))
    w_run = Window.partitionBy("run").orderBy("epoch", _RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select("run", "epoch", _RANGE, F.coalesce(F.sum("nb").over(w_run), F.lit(0)).alias("offset"))
    w_range = Window.partitionBy("run", "epoch", _RANGE).orderBy("batch_id")
    ranked = batches.withColumn("rank_in_range", F.row_number().over(w_range))
    out = lookup_join(ranked, offsets, ["run", "epoch", _RANGE], how="inner", salt_by=["batch_id"])
    step = (F.col("offset") + F.col("rank_in_range")).cast("long")
    return out.select("run", "epoch", "batch_id", step.alias("step"), (step - 1).alias("image_step"), "batch_size")


def running_loss(df: DataFrame, split: str = "train", loss: str = "loss", range_size: int = BATCHES_PER_RANGE) -> DataFrame:
    """Batch mean losses and their running sum within each epoch, by batch_id.

    The sum runs within ranges of batch ids and starts from the total of the
    epoch's earlier ranges (a small per-range table).
    """
    batches = _with_range(batch_means(df.filter(F.col("split") == split), loss), range_size)
    per_range = batches.groupBy("run", "epoch", _RANGE).agg(F.sum("batch_loss").alias("t"))
    w_prev = Window.partitionBy("run", "epoch").orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    bases = per_range.select("run", "epoch", _RANGE, F.sum("t").over(w_prev).alias("base"))
    w = Window.partitionBy("run", "epoch", _RANGE).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    within = batches.select("run", "epoch", _RANGE, "batch_id", "batch_loss", F.sum("batch_loss").over(w).alias("within"))
    out = lookup_join(within, bases, ["run", "epoch", _RANGE], how="inner", salt_by=["batch_id"])
    running = F.when(F.col("base").isNull(), F.col("within")).otherwise(F.col("base") + F.col("within"))
    return out.select("run", "epoch", "batch_id", "batch_loss", running.alias("running_loss"))


def every_nth_step(df: DataFrame, n: int = 100, split: str = "train", loss: str = "loss") -> DataFrame:
    """The loss of the one batch at every n-th global step (null when it counted no loss)."""
    steps = global_steps(df, split).filter(F.pmod(F.col("step"), F.lit(n)) == 0)
    means = batch_means(df.filter(F.col("split") == split), loss).select("run", "epoch", "batch_id", "batch_loss")
    return steps.join(means, ["run", "epoch", "batch_id"], "left").select("run", "step", "epoch", "batch_id", "batch_loss")


def holdout_curve(df: DataFrame, loss: str = "loss", test_split: str = "test", train_split: str = "train") -> DataFrame:
    """Holdout loss after each epoch, keyed by epoch and the global step reached."""
    test = epoch_loss(df.filter(F.col("split") == test_split), loss).drop("split", "batches").withColumn("is_test", F.lit(True))
    train_batches = (
        df.filter(F.col("split") == train_split).select("run", "epoch", "batch_id").distinct()
        .groupBy("run", "epoch").agg(F.count(F.lit(1)).alias("nb"))
    )
    # one narrow row per epoch and split; a running sum over a run's epochs gives the steps
    both = test.withColumn("nb", F.lit(0)).unionByName(train_batches, allowMissingColumns=True)
    so_far = Window.partitionBy("run").orderBy("epoch").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("step", F.sum("nb").over(so_far)).where(F.col("is_test")).select(
        "run", "epoch", F.col("step").cast("long"), "reported_loss", "mean_loss"
    )


def loss_quantiles(df: DataFrame, loss: str = "loss", accuracy: int = 10_000) -> DataFrame:
    """Approximate p25, p50, p75 and p99 of counted losses per (run, epoch, split)."""
    counted = counted_losses(df, loss)
    q = F.percentile_approx(loss, [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = counted.groupBy(*EPOCH_KEY).agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select(
        "run", "epoch", "split", F.col("rows").cast("long"),
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), F.col("q")[3].alias("p99"),
    )


def row_cross_entropy(logits: Column, label: Column) -> Column:
    """logsumexp(z) - z[label], shifted by the maximum so large logits cannot overflow."""
    m = F.array_max(logits)
    lse = m + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, z: acc + F.exp(z - m)))
    return lse - F.element_at(logits, (label + 1).cast("int"))


def valid_logits(logits: Column, label: Column, n_classes: int) -> Column:
    return (
        logits.isNotNull()
        & (F.size(logits) == n_classes)
        & F.forall(logits, lambda z: z.isNotNull())
        & label.isNotNull()
        & (label >= 0)
        & (label < n_classes)
    )


def cross_entropy_loss(df: DataFrame, logits: str = "logits", label: str = "label", by: Sequence[str] = (), n_classes: int = 10) -> DataFrame:
    """Mean cross-entropy of raw logits per group; unusable rows counted as skipped."""
    ok = valid_logits(F.col(logits), F.col(label), n_classes)
    row_loss = F.when(ok, row_cross_entropy(F.col(logits), F.col(label)))
    return df.groupBy(*by).agg(
        F.count(row_loss).alias("rows"),
        F.count(F.when(~ok, F.lit(1))).alias("skipped"),
        F.avg(row_loss).alias("loss"),
    )


def class_report(df: DataFrame, by: Sequence[str], logits: str = "logits", label: str = "label", n_classes: int = 10) -> DataFrame:
    """Support, predictions, hits, precision and recall of every class per group ``by``.

    Rows without ``n_classes`` proper logits or with a label outside the
    classes are left out. The rows are first counted per (label, prediction),
    so a class with most of the rows costs no more than another.
    """
    usable = df.where(valid_logits(F.col(logits), F.col(label), n_classes) & ~F.exists(logits, F.isnan))
    pairs = usable.groupBy(*by, F.col(label).alias("__label"), argmax_first(F.col(logits)).alias("__predicted")).agg(F.count("*").alias("__n"))
    per_class = pairs.withColumn("class", F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1))))
    labelled, predicted = F.col("__label") == F.col("class"), F.col("__predicted") == F.col("class")

    def rows(which: Column) -> Column:
        return F.sum(F.when(which, F.col("__n")).otherwise(0))

    counts = per_class.groupBy(*by, "class").agg(
        rows(labelled).alias("support"), rows(predicted).alias("predicted"), rows(labelled & predicted).alias("correct")
    )
    return counts.withColumn("precision", F.try_divide("correct", "predicted")).withColumn("recall", F.try_divide("correct", "support"))


def _pairwise_mean(df: DataFrame, pred: str, target: str, by: Sequence[str], fn) -> DataFrame:
    p, t = F.col(pred), F.col(target)
    ok = p.isNotNull() & t.isNotNull()
    return df.groupBy(*by).agg(
        F.count(F.when(ok, F.lit(1))).cast("long").alias("pairs"), F.avg(F.when(ok, fn(p - t))).alias("loss")
    )


def l1_loss(df: DataFrame, pred: str = "prediction", target: str = "target", by: Sequence[str] = ()) -> DataFrame:
    """Mean absolute difference over the pairs where both sides are present."""
    return _pairwise_mean(df, pred, target, by, F.abs)


def mse_loss(df: DataFrame, pred: str = "prediction", target: str = "target", by: Sequence[str] = ()) -> DataFrame:
    """Mean squared difference (no factor 1/2) over the pairs where both sides are present."""
    return _pairwise_mean(df, pred, target, by, lambda d: d * d)
