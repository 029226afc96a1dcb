"""Near-duplicate vectors by cosine, over a product-quantised inverted index.

Vectors of length 1 are assigned to coarse lists, and what is left after the
list's centre is coded by one of 256 codewords in each subspace. A query visits
every list in which a vector that similar can be expected, reads approximate
distances from a table of its distances to all codewords, and compares exactly
where the approximate distance, less the known coding error, is within reach.
Only the choice of lists is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensorweave.llm.graph import connected_components, local_components
from tensorweave.llm.tables import keep
from tensorweave.llm.vectors import as_matrix, blocks, every, usable
from tensorweave.session import read_table

SIMILARITY = 0.95
# Vectors on which centres and codewords are fitted; every vector is indexed.
SAMPLE_ROWS = 20_000
VECTORS_PER_LIST = 2_000
MOST_LISTS = 4_096
SUBSPACES = 8
CODEWORDS = 256
ROUNDS = 8
# Lists are visited where crossing into them takes up to this many standard deviations of a step
# of the greatest length that links, along the direction in which the vectors vary most.
DEVIATIONS = 2.5
BLOCK_ROWS = 4_000
QUERIES_AT_ONCE = 256


def k_means(points: np.ndarray, k: int, rounds: int = ROUNDS) -> np.ndarray:
    """Centres after Lloyd's rounds, starting from evenly spread points; empty ones stay."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        at = nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, at, points)
        counts = np.bincount(at, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


class ProductQuantiser:
    """Coarse centres and residual codewords, with the codes and distances they give."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.width = sample.shape[1]
        self.cuts = np.array_split(np.arange(self.width), min(SUBSPACES, self.width))
        self.centres = k_means(sample, lists)
        rest = sample - self.centres[nearest(sample, self.centres)]
        self.words = [k_means(rest[:, c], CODEWORDS) for c in self.cuts]
        spread = np.linalg.eigvalsh(np.cov(rest, rowvar=False).reshape(self.width, self.width)) if len(rest) > 1 else np.ones(1)
        self.step = min(1.0, DEVIATIONS * float(np.sqrt(spread[-1] / max(spread.sum(), 1e-300)))) if spread[-1] > 0 else 1.0

    def encode(self, x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors in their lists, and how far each code lies from its vector."""
        rest = x - self.centres[at]
        codes = np.column_stack([nearest(rest[:, c], w) for c, w in zip(self.cuts, self.words, strict=True)])
        back = np.column_stack([w[codes[:, i]] for i, w in enumerate(self.words)])
        return codes.astype(np.uint8), np.sqrt(((rest - back) ** 2).sum(1))

    def probes(self, x: np.ndarray, at: np.ndarray, reach: float) -> np.ndarray:
        """Which lists to visit: those whose border lies within reach of a likely step."""
        size, own = (self.centres**2).sum(1), self.centres[at]
        far = size - 2 * x @ self.centres.T
        between = np.sqrt(np.maximum(size[at][:, None] - 2 * own @ self.centres.T + size, 0))
        return far - far[np.arange(len(x)), at][:, None] <= 2 * self.step * reach * between + 1e-9

    def distances(self, x: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """Distances from queries to coded vectors of one list, by table look-up."""
        rest = x - self.centres[at]
        total = np.zeros((len(x), len(codes)), np.float32)
        for i, (cut, words) in enumerate(zip(self.cuts, self.words, strict=True)):
            part = rest[:, cut]
            table = (part**2).sum(1)[:, None] - 2 * part @ words.T + (words**2).sum(1)
            total += table.astype(np.float32)[:, codes[:, i]]
        return np.sqrt(np.maximum(total, 0))


def _unit(vectors: pd.Series, width: int) -> np.ndarray:
    x = as_matrix(vectors, width)
    x /= np.abs(x).max(1, keepdims=True)  # first, so that squares of tiny or huge components stay finite
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def _compare(rows: pd.DataFrame, model: ProductQuantiser, similarity: float) -> pd.DataFrame:
    """Links of one block of queries into one block of a list, thinned to one per component."""
    asks = rows["asks"].to_numpy()
    queries, held = rows[asks], rows[~asks]
    if not len(queries) or not len(held):
        return pd.DataFrame({"id": [], "links": [], "other": []}, dtype=np.int64)
    x, y = (_unit(r["vector"], model.width) for r in (queries, held))
    widths, y_widths = (r["vector"].map(len).to_numpy() for r in (queries, held))
    ids, y_ids, copies = queries["id"].to_numpy(), held["id"].to_numpy(), held["copies"].to_numpy()
    at = int(rows["list"].iloc[0])
    codes = np.frombuffer(b"".join(held["codes"]), np.uint8).reshape(len(held), -1)
    reach = np.sqrt(2 - 2 * similarity) + held["error"].to_numpy() + 1e-3
    links, pairs = np.zeros(len(x), np.int64), [np.zeros((2, 0), np.int64)]
    for i in range(0, len(x), QUERIES_AT_ONCE):
        part = slice(i, i + QUERIES_AT_ONCE)
        q, d = np.nonzero(model.distances(x[part], at, codes) <= reach)
        q += i
        for j in range(0, len(q), 100_000):  # exact cosine of what is left
            a, b = q[j : j + 100_000], d[j : j + 100_000]
            near = (np.einsum("ij,ij->i", x[a], y[b]) >= similarity) & (ids[a] != y_ids[b]) & (widths[a] == y_widths[b])
            a, b = a[near], b[near]
            links += np.bincount(a, copies[b], len(x)).astype(np.int64)
            pairs.append(np.stack([a, b]))
    a, b = np.concatenate(pairs, axis=1)
    distinct, number = np.unique(np.concatenate([ids, y_ids]), return_inverse=True)
    root = local_components(len(distinct), number[a], number[len(ids) + b])
    own = number[: len(ids)]
    out = pd.DataFrame({"id": ids, "links": links, "other": distinct[root[own]]})[links > 0]
    rest = np.setdiff1d(np.flatnonzero(root != np.arange(len(root))), own)  # found, but no query here
    return pd.concat([out, pd.DataFrame({"id": distinct[rest], "links": 0, "other": distinct[root[rest]]})])


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links and groups of all vectors whose cosine is at least ``similarity``.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns per row vec_id, n_links
    (other rows linked directly), component_id (the smallest vec_id that links
    lead to, itself included) and kept (whether that is its own). Equal vectors
    are linked and searched once. Vectors that are null, empty, all zero or hold
    nulls or non-finite components link with nothing, nor do vectors of
    different lengths with each other.
    """
    good = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(good, F.col("embedding").cast("array<double>")).alias("vector"))
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = keep(distinct.where("id is not null"), "distinct-vectors")
    alone = [F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")]
    count, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return rows.select("vec_id", *alone)
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).toPandas()["vector"]
    model = ProductQuantiser(_unit(sample, width), min(MOST_LISTS, -(-count // VECTORS_PER_LIST)))
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    reach = float(np.sqrt(2 - 2 * similarity))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _unit(batch["vector"], width)
            at = nearest(x, shared.value.centres)
            codes, error = shared.value.encode(x, at)
            probes = [np.flatnonzero(p) for p in shared.value.probes(x, at, reach)]
            yield batch.assign(list=at, probes=probes, codes=[c.tobytes() for c in codes], error=error)

    schema = "vector array<double>, id long, copies long, list int, probes array<int>, codes binary, error double"
    listed = keep(distinct.mapInPandas(assign, schema), "vector-lists")
    held = blocks(listed.drop("probes"), "list", F.xxhash64("id"), BLOCK_ROWS, "held_block")
    asked = listed.select("vector", "id", "copies", F.explode("probes").alias("list"))
    asked = blocks(asked, "list", F.xxhash64("id"), BLOCK_ROWS, "asking_block")
    held_blocks = held.groupBy("list").agg(F.max("held_blocks").alias("held_blocks"))
    asking_blocks = asked.groupBy("list").agg(F.max("asking_blocks").alias("asking_blocks"))
    columns = ["list", "held_block", "asking_block", "vector", "id", "copies", "codes", "error"]
    asked = asked.withColumns({"codes": F.lit(None).cast("binary"), "error": F.lit(None).cast("double")})
    asked = asked.join(held_blocks, "list").withColumn("held_block", every("held_blocks")).select(*columns, F.lit(True).alias("asks"))
    held = held.join(asking_blocks, "list").withColumn("asking_block", every("asking_blocks")).select(*columns, F.lit(False).alias("asks"))
    found = asked.union(held).groupBy("list", "held_block", "asking_block")
    found = keep(found.applyInPandas(lambda g: _compare(g, shared.value, similarity), "id long, links long, other long"), "vector-links")

    roots = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = distinct.join(links, "id", "left").join(roots, F.col("id") == F.col("node"), "left")
    groups = groups.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "id").alias("root"))
    own = F.coalesce("root", "vec_id")
    return rows.join(groups, "vector", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), (own == F.col("vec_id")).alias("kept")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
