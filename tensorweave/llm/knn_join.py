"""Exact search for the rows with the highest inner product, as a Voronoi join.

With one more component, sqrt(m^2 - |x|^2) for data and 0 for queries, where m
is the greatest length of a data vector, a higher inner product is a smaller
distance. So each vector goes to its nearest pivot. A summary per pivot, the
radius of its queries and the data nearest to it, bounds how far the k-th best
row of any of its queries can be. A data row is copied only to those groups of
queries for which, by the triangle inequality, it may lie within that bound.
Each group is then searched by itself, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tensorweave.llm.tables import keep
from tensorweave.llm.vectors import as_matrix, blocks, every, usable
from tensorweave.session import read_table

LEAST_PIVOTS = 12
QUERIES_PER_PIVOT = 10_000
BLOCK_ROWS = 20_000
QUERIES_AT_ONCE = 256
NEIGHBOURS = 5


def _nearest_pivot(rows: DataFrame, pivots: np.ndarray, width: int, longest: float) -> DataFrame:
    """Add to (id, vector, is_query) the nearest pivot and the distance to it."""
    shared = rows.sparkSession.sparkContext.broadcast(pivots)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = as_matrix(batch["vector"], width)
            last = np.where(batch["is_query"], 0.0, np.sqrt(np.maximum(longest**2 - (x**2).sum(1), 0)))
            x = np.column_stack([x, last])
            far = (x**2).sum(1)[:, None] - 2 * x @ shared.value.T + (shared.value**2).sum(1)
            yield batch.assign(pivot=far.argmin(1), far=np.sqrt(np.maximum(far.min(1), 0)))

    return rows.mapInPandas(assign, "id long, vector array<long>, is_query boolean, pivot int, far double")


def _search(rows: pd.DataFrame, width: int, k: int) -> pd.DataFrame:
    """The k best data rows of one block for each query of another; ties go to smaller ids."""
    queries, data = rows[rows["is_query"]], rows[~rows["is_query"]].sort_values("id")
    out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)]
    y, ids = as_matrix(data["vector"], width), data["id"].to_numpy()
    for i in range(0, len(queries) if len(data) else 0, QUERIES_AT_ONCE):
        part = queries[i : i + QUERIES_AT_ONCE]
        own = part["id"].to_numpy()
        score = (as_matrix(part["vector"], width) @ y.T).astype(np.int64)
        # one number orders by score, then by smaller id
        order = score * len(ids) + np.arange(len(ids))[::-1]
        order[own[:, None] == ids] = -np.iinfo(np.int64).max
        top = np.argpartition(-order, min(k, len(ids)) - 1, axis=1)[:, :k]
        at, line = top.ravel(), np.repeat(np.arange(len(part)), top.shape[1])
        real = own[line] != ids[at]
        out.append(pd.DataFrame({"query_id": own[line], "vec_id": ids[at], "score": score[line, at]})[real])
    return pd.concat(out)


def top_inner_products(vectors: DataFrame, is_query, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row, ties to smaller ids.

    ``vectors`` has ``id`` and ``vector`` (array of whole numbers); ``is_query``
    is a condition on them. A query's own id is no candidate. Rows whose vector
    is null or empty or holds nulls take no part; components that a shorter
    vector lacks count as 0. Rows repeated with the same id and vector count
    once, as queries and as candidates. Returns query_id, rank (from 1), vec_id, score.
    """
    data = vectors.where(F.size("vector") > 0).where(~F.exists("vector", lambda x: x.isNull()))
    data = keep(data.select(F.col("id").cast("long"), F.col("vector").cast("array<long>"), is_query.alias("asks")).distinct(), "knn-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    width, longest, asking = data.agg(F.max(F.size("vector")), F.sqrt(F.max(square)), F.count_if("asks")).first()
    if not asking:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    n_pivots = max(LEAST_PIVOTS, asking // QUERIES_PER_PIVOT)
    some = data.select("vector").orderBy(F.xxhash64("id", "vector")).limit(n_pivots).toPandas()
    pivots = as_matrix(some["vector"], width)
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(longest**2 - (pivots**2).sum(1), 0))])

    roles = F.when(F.col("asks"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    placed = keep(_nearest_pivot(data.select("id", "vector", F.explode(roles).alias("is_query")), pivots, width, longest), "knn-cells")
    rows, queries = placed.where("not is_query"), placed.where("is_query")

    # summaries: the radius of each group of queries, and the k + 1 data rows nearest to each pivot
    nearest = Window.partitionBy("pivot").orderBy("far")
    close = rows.select("pivot", "far", F.row_number().over(nearest).alias("nth")).where(F.col("nth") <= k + 1).toPandas()
    radius = queries.groupBy("pivot").agg(F.max("far").alias("radius")).toPandas()
    apart = np.sqrt(np.maximum(((pivots[:, None] - pivots[None]) ** 2).sum(2), 0))
    reach = []
    for group, r in zip(radius["pivot"], radius["radius"], strict=True):
        within = np.sort(r + apart[group, close["pivot"]] + close["far"].to_numpy())
        bound = within[k] if len(within) > k else np.inf  # one of them may be the query itself
        least = apart[group] - r - bound  # a row of another pivot has to lie this far out
        reach += [(int(group), j, float(x) - 1e-6 * (longest + 1)) for j, x in enumerate(least)]
    reach = vectors.sparkSession.createDataFrame(reach, "query_group int, pivot int, least double")

    asked = blocks(queries, "pivot", F.xxhash64("id"), BLOCK_ROWS, "query_block")
    split = asked.groupBy(F.col("pivot").alias("query_group")).agg(F.max("query_blocks").alias("query_blocks"))
    held = blocks(rows, "pivot", F.xxhash64("id"), BLOCK_ROWS, "data_block")
    # pivots, groups and blocks are few: a fixed number of pivots for a given number of queries
    sent = held.join(F.broadcast(reach.join(split, "query_group")), "pivot").where("far >= least")
    sent = sent.select("query_group", every("query_blocks").alias("query_block"), "pivot", "data_block", "id", "vector", "is_query")
    targets = held.groupBy("pivot").agg(F.max("data_blocks").alias("data_blocks")).join(reach, "pivot")
    targets = targets.select("query_group", F.col("pivot").alias("data_pivot"), every("data_blocks").alias("data_block"))
    asked = asked.withColumnRenamed("pivot", "query_group").join(F.broadcast(targets), "query_group")
    asked = asked.select("query_group", "query_block", F.col("data_pivot").alias("pivot"), "data_block", "id", "vector", "is_query")
    found = sent.union(asked).groupBy("query_group", "query_block", "pivot", "data_block")
    found = found.applyInPandas(lambda g: _search(g, width, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str, every_nth: int = 50) -> DataFrame:
    """The five best matches of every 50th embedding among all others, by whole-number inner product."""
    rows = read_table(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_inner_products(rows.select(F.col("vec_id").alias("id"), scaled.alias("vector")), F.col("id") % every_nth == 0)
