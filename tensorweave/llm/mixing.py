"""Mixing of sources by temperature, as a schedule of blocks.

Each source's share of all tokens is raised to an exponent between 0 (all equal)
and 1 (as they are). The largest exponent that keeps every source within a limit
of repetitions, or reaches a wanted entropy, is found by bisection. The budget
is the least one at which no document is left out: the most heavily reduced
source is read once, the others as often as their weights ask. Each source runs
through one random permutation after another, and every block takes from it a
share of tokens equal to its weight.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tensorweave.llm.tables import keep
from tensorweave.session import read_table

MOST_PASSES = 2.0
BLOCK_TOKENS = 1_000_000
SEED = 5
# Parts of a permutation whose tokens are summed before a running total is taken within each.
PARTS = 4_096
# Two hashes of a whole row, by which the schedule finds its text.
KEY = ["__key", "__check"]


def bisect_exponent(holds: Callable[[float], bool], steps: int = 40) -> float:
    """The largest exponent in 0..1 for which ``holds``; it must hold below that and fail above."""
    if holds(1.0):
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if holds(middle) else (low, middle)
    return low


def source_exponent(sources: DataFrame, passes: float = MOST_PASSES, entropy: float | None = None) -> float:
    """Exponent for the token counts in ``sources`` (column tokens).

    With ``entropy`` (in nats) it is the largest one whose weights reach it, and
    0 if even equal weights do not. Otherwise it is the smallest one at which no
    source is read more than ``passes`` times.
    """
    least, most, total = sources.agg(F.min("tokens"), F.max("tokens"), F.sum("tokens")).first()
    if not total:
        return 1.0
    if entropy is None:
        return 1 - bisect_exponent(lambda x: (most / least) ** x <= passes)
    share = F.col("tokens") / total

    def reaches(x: float) -> bool:
        norm, logs = sources.agg(F.sum(F.pow(share, F.lit(x))), F.sum(F.pow(share, F.lit(x)) * F.log(share))).first()
        return math.log(norm) - x * logs / norm >= entropy - 1e-9

    return bisect_exponent(reaches)


def _source() -> Column:
    return F.coalesce("source", F.lit(""))


def _draw(turn: Column) -> Column:
    """Place of a document in its source's permutation number ``turn``."""
    return F.xxhash64("doc_id", turn, F.lit(SEED))


def source_weights(sized: DataFrame, passes: float = MOST_PASSES, entropy: float | None = None) -> DataFrame:
    """Per source its tokens, weight and budget of tokens, from (source, tokens) per document."""
    sources = keep(sized.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source-tokens")
    exponent = source_exponent(sources, passes, entropy)
    total, top = sources.agg(F.sum(F.pow("tokens", F.lit(exponent))), F.max(F.pow("tokens", F.lit(1 - exponent)))).first()
    power = F.pow("tokens", F.lit(exponent))
    return sources.select("source", F.col("tokens").alias("source_tokens"), (power / total).alias("weight"), (power * top).alias("budget"))


def mix_schedule(docs: DataFrame, passes: float = MOST_PASSES, entropy: float | None = None, block_tokens: int = BLOCK_TOKENS, key: Sequence[str] = ()) -> DataFrame:
    """One row for each time a document is read: source, turn, block and place in the block.

    Tokens are words between white space; a text without any counts as one.
    ``turn`` numbers a source's permutations from 0, and turn 0 holds every
    document. A null source counts as the empty name. Repeated rows are read as
    often as they occur. Needs doc_id, source and text; of the others, those in
    ``key`` are kept.
    """
    tokens = F.greatest(F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("long")
    sized = keep(docs.select("doc_id", _source().alias("source"), tokens.alias("tokens"), *key), "document-tokens")
    plan = keep(source_weights(sized, passes, entropy), "source-plan")
    turns = F.sequence(F.lit(0), F.ceil(F.col("budget") / F.col("source_tokens") - 1e-9).cast("int") - 1)
    reads = sized.join(plan, "source").withColumn("turn", F.explode(turns)).withColumn("draw", _draw(F.col("turn")))
    reads = reads.withColumn("part", F.floor(F.col("draw") / (2.0**64 / PARTS)).cast("int"))
    parts = reads.groupBy("source", "turn", "part").agg(F.sum("tokens").alias("part_tokens"))
    earlier = Window.partitionBy("source").orderBy("turn", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "turn", "part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("source", "turn", "part").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reads = reads.withColumn("upto", F.sum("tokens").over(within) - F.col("tokens")).join(parts, ["source", "turn", "part"])
    start = F.col("earlier") + F.col("upto")
    reads = reads.where((F.col("turn") == 0) | (start < F.col("budget"))).withColumn("block", F.floor(start / (F.col("weight") * block_tokens)))
    place = F.row_number().over(Window.partitionBy("block").orderBy("draw", "doc_id")) - 1
    return reads.select("doc_id", "source", "tokens", "turn", "draw", "block", place.alias("place"), *key)


def mix_documents(docs: DataFrame, passes: float = MOST_PASSES, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``docs`` in training order, every row as often as its source's weight asks.

    Adds ``mix_block``, the block in which a row is read, in place of a column
    that already has this name. Each block lies whole in one partition, in the
    order of its places.
    """
    docs = docs.drop("mix_block")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    values = [*columns, *map(F.isnull, columns)]
    keyed = docs.withColumns({"__key": F.xxhash64(*values), "__check": F.xxhash64(F.lit(SEED), *values)})
    reads = mix_schedule(keyed, passes, block_tokens=block_tokens, key=KEY)
    schedule = keep(reads.select(*KEY, F.col("block").alias("mix_block"), F.col("place").alias("__place")), "mix-schedule")
    # equal rows become one, and the schedule has a row for each time that one of them is read
    mixed = keyed.dropDuplicates(KEY).join(schedule, KEY)
    return mixed.repartitionByRange("mix_block").sortWithinPartitions("mix_block", "__place").select(*columns, "mix_block")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training order of all documents after temperature mixing of their sources."""
    return mix_schedule(read_table(spark, data_dir, "documents")).drop("draw")
