"""Categorical features: vocabularies, id lookup, embeddings and token statistics.

Tokens are compared exactly: case, spaces and composed versus decomposed
accents make different tokens, and the string 'None' is an ordinary token.
Id 0 is the unknown slot '[UNK]'; ids 1..V follow frequency (descending) with
ties broken by token, descending in code-point order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensorweave.functions.keyed_random import keyed_uniform
from tensorweave.operators.joins import lookup_join
from tensorweave.operators.positions import attach_index
from tensorweave.session import materialize

UNKNOWN_TOKEN = "[UNK]"


def token_counts(df: DataFrame, col: str = "tokens") -> DataFrame:
    """(token, freq) over every non-null element of every list; map-side combined."""
    return (
        df.select(F.explode(F.col(col)).alias("token"))
        .filter(F.col("token").isNotNull())
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def vocab_from_counts(counts: DataFrame) -> DataFrame:
    """Vocabulary table (token_id, token, freq) from token counts.

    The counts and the finished vocabulary are each computed once and stored
    as checkpoints: numbering reads the counts three times (count, split-point
    sample, bucket sizes) and every lookup, embedding and size check reads the
    vocabulary, none of which should rerun the scan of all token lists.
    """
    counts = materialize(counts)
    ranked = attach_index(counts, [("freq", False), ("token", False)], "__rank")
    spark = counts.sparkSession
    unk = spark.createDataFrame([(0, UNKNOWN_TOKEN, None)], "token_id long, token string, freq long")
    body = ranked.select((F.col("__rank") + 1).alias("token_id"), "token", F.col("freq").cast("long"))
    return materialize(unk.unionByName(body))


def vocab_fit(df: DataFrame, col: str = "tokens") -> DataFrame:
    """Learn a vocabulary from all token lists."""
    return vocab_from_counts(token_counts(df, col))


def vocab_from_list(spark, tokens: Sequence[str]) -> DataFrame:
    """Vocabulary of a given ordered list: ids 1..V in list order."""
    rows = [(0, UNKNOWN_TOKEN, None)] + [(i + 1, t, None) for i, t in enumerate(tokens)]
    return spark.createDataFrame(rows, "token_id long, token string, freq long")


def token_ids(df: DataFrame, vocab: DataFrame, col: str = "tokens", key: str = "sample_id") -> DataFrame:
    """One row (key, pos, token_id) for each token of each list; unknown and null tokens have id 0.

    The vocabulary is joined by a checked broadcast, else by a join that
    splits hot tokens. Empty and null lists give no rows.
    """
    known = vocab.filter(F.col("token_id") > 0).select("token", "token_id")
    exploded = df.select(key, F.posexplode(F.col(col)).alias("pos", "token"))
    joined = lookup_join(exploded, known, ["token"], "left", salt_by=[key, "pos"])
    return joined.select(key, "pos", F.coalesce("token_id", F.lit(0)).cast("long").alias("token_id"))


def token_lookup(df: DataFrame, vocab: DataFrame, col: str = "tokens", key: str = "sample_id", out: str = "ids") -> DataFrame:
    """Replace each token list by its list of ids; unknown and null tokens give 0.

    The ids of :func:`token_ids` are regrouped per row in position order.
    Empty lists stay empty and null lists give null.
    """
    regrouped = token_ids(df, vocab, col, key).groupBy(key).agg(F.sort_array(F.collect_list(F.struct("pos", "token_id"))).alias("__ids"))
    lists = regrouped.select(key, F.col("__ids.token_id").alias(out))
    rest = df.filter(F.col(col).isNull() | (F.size(F.col(col)) == 0)).select(
        key, F.when(F.col(col).isNull(), F.lit(None)).otherwise(F.array().cast("array<bigint>")).cast("array<bigint>").alias(out)
    )
    return lists.unionByName(rest)


def category_lookup(df: DataFrame, categories: Sequence[str], col: str = "category", key: str = "sample_id") -> DataFrame:
    """Id of each row's category in a fixed list (1-based), else 0.

    The list is a small literal map evaluated inside the scan's stage.
    """
    pairs = []
    for i, c in enumerate(categories):
        pairs += [F.lit(c), F.lit(i + 1).cast("long")]
    mapping = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,bigint>")
    looked = F.when(F.col(col).isNull(), F.lit(None).cast("long")).otherwise(F.try_element_at(mapping, F.col(col)))
    return df.select(key, F.coalesce(looked, F.lit(0).cast("long")).alias("category_id"))


def embedding_init(vocab: DataFrame, dim: int = 4, seed: int = 42, scale: float = 0.05) -> DataFrame:
    """One vector per token id, each value uniform in [-scale, scale], keyed by (seed, id, i)."""
    ids = vocab.select(F.col("token_id").cast("long").alias("token_id"))
    vec = F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda i: keyed_uniform(seed, "embedding", F.col("token_id"), i) * F.lit(2.0 * scale) - F.lit(scale),
    )
    return ids.select("token_id", vec.alias("vector"))


def token_embedding_lookup(ids: DataFrame, table: DataFrame, key: str = "sample_id") -> DataFrame:
    """Add its vector to each row of :func:`token_ids`; no pooling."""
    joined = lookup_join(ids, table.select("token_id", "vector"), ["token_id"], "left", salt_by=[key, "pos"])
    return joined.select(key, F.col("pos").cast("int").alias("pos"), "token_id", "vector")


def fm_pairwise_score(ids: DataFrame, table: DataFrame, dim: int, key: str = "sample_id") -> DataFrame:
    """Factorization-machine pair interaction of each key's tokens, from the rows of :func:`token_ids`.

    x_i is the number of times id i occurs for a key and v_i its vector:
    score = 1/2 sum_f [(sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2]. Tokens are
    counted before they meet the table, so each (key, id) does so once. Keys
    without tokens give no row.
    """
    counted = ids.groupBy(key, "token_id").agg(F.count(F.lit(1)).cast("double").alias("x"))
    joined = lookup_join(counted, table.select("token_id", "vector"), ["token_id"], "inner", salt_by=[key, "token_id"])
    aggs = []
    for f in range(dim):
        vx = F.col("vector")[f].cast("double") * F.col("x")
        aggs += [F.sum(vx).alias(f"s{f}"), F.sum(vx * vx).alias(f"q{f}")]
    summed = joined.groupBy(key).agg(*aggs)
    score = F.lit(0.0)
    for f in range(dim):
        score = score + F.col(f"s{f}") * F.col(f"s{f}") - F.col(f"q{f}")
    return summed.select(key, (F.lit(0.5) * score).alias("score"))


def top_tokens(df: DataFrame, k: int = 100, col: str = "tokens") -> DataFrame:
    """The k most frequent tokens with their counts (ties: token descending)."""
    counts = token_counts(df, col)
    top = counts.orderBy(F.col("freq").desc(), F.col("token").desc()).limit(k)
    # at most k rows reach this window
    from pyspark.sql import Window

    w = Window.orderBy(F.col("freq").desc(), F.col("token").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "token", F.col("freq").cast("long"))


def distinct_tokens_approx(df: DataFrame, group_col: str = "category", col: str = "tokens", rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Distinct non-null tokens per group, estimated with HyperLogLog++.

    Groups whose estimate is small (below ``exact_below``) are recounted
    exactly over their few distinct pairs, so small groups are exact while
    large groups keep a fixed-size sketch. The group column may be null,
    which forms its own group.
    """
    base = df.select(F.col(group_col).alias("g"), F.col(col).alias("t"))
    rows = base.groupBy("g").agg(F.count(F.lit(1)).alias("rows"))
    toks = base.select("g", F.explode("t").alias("token")).filter(F.col("token").isNotNull())
    est = toks.groupBy("g").agg(F.approx_count_distinct("token", rsd).alias("est"))
    small = est.filter(F.col("est") < exact_below).select("g")
    small_pairs = toks.join(small, toks["g"].eqNullSafe(small["g"]), "left_semi")
    exact = small_pairs.groupBy("g").agg(F.count_distinct("token").alias("exact"))
    merged = est.join(exact, est["g"].eqNullSafe(exact["g"]), "left").select(est["g"], F.coalesce("exact", "est").alias("d"))
    out = rows.join(merged, rows["g"].eqNullSafe(merged["g"]), "left").select(
        rows["g"].alias(group_col), F.col("rows").cast("long"), F.coalesce("d", F.lit(0)).cast("long").alias("distinct_tokens")
    )
    return out


def _misra_gries_partition(k: int):
    def run(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            tokens = pdf["token"].dropna()
            total += len(tokens)
            if tokens.empty:
                continue
            merged = summary.add(tokens.value_counts(), fill_value=0)
            if len(merged) > k:
                cut = merged.nlargest(k + 1).iloc[-1]
                merged = merged - cut
                merged = merged[merged > 0]
            summary = merged.astype("int64")
        out = pd.DataFrame({"token": summary.index.astype(object), "count": summary.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"token": [None], "count": [total]})], ignore_index=True)

    return run


def heavy_hitters(df: DataFrame, share: float = 0.01, col: str = "tokens") -> DataFrame:
    """Tokens whose share of all tokens may exceed ``share``, in bounded memory.

    Each partition keeps a Misra-Gries summary of ceil(2 / share) counters,
    built from vectorized batch counts; summaries are summed per token. Each
    summary undercounts by at most its own rows / (k + 1), so the summed
    estimate is within share * N / 2 of the truth. Tokens are reported when
    the estimate reaches share * N / 2: every token above share * N appears and
    none below half of it.

    The tokens are read once: the summed summaries (at most k counters per
    partition, plus each partition's token total under a null token) are
    stored, and the total and the report both come from them.
    """
    k = math.ceil(2.0 / share)
    toks = df.select(F.explode(F.col(col)).alias("token"))
    summaries = toks.mapInPandas(_misra_gries_partition(k), "token string, count long")
    summed = materialize(summaries.groupBy("token").agg(F.sum("count").alias("est_freq")))
    total = summed.filter(F.col("token").isNull()).collect()
    threshold = 0.5 * share * (total[0]["est_freq"] or 0 if total else 0)
    est = summed.filter(F.col("token").isNotNull())
    return est.filter(F.col("est_freq") >= F.lit(threshold)).select("token", F.col("est_freq").cast("long"))
