"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints of 64 bits that differ in at most two bits agree in at least
two of their four 16-bit blocks. Each distinct fingerprint is therefore sent to
the six pairs of blocks, and only those that meet there are compared, by a
BK-tree for each block pair: a child hangs under its parent by its Hamming
distance, and a search follows only the edges within the radius. Trees are of
bounded size. Where many fingerprints share a block pair, several trees hold
them, and each tree is sent to the queries of every other. The trees of all
documents together grow with the input, so they travel by shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tensorweave.llm.graph import connected_components, local_components
from tensorweave.llm.subwords import ragged_places
from tensorweave.llm.tables import keep
from tensorweave.operators.positions import row_place
from tensorweave.session import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCKS = 4
TREE_SIZE = 2_000
ROWS_PER_GROUP = 100_000
QUERIES_AT_ONCE = 4_096
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words)), strict=False) if len(tokens) >= words else [tokens]
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    hashes = np.fromiter(map(digest, map(b" ".join, shingles)), "<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
    set_bits = (np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BITS_OF_BYTE).ravel()
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes), bitorder="little").tobytes(), "little")


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return of(text)


class BKForest:
    """BK-trees over fingerprints, one for each value of ``tree``, as sorted arrays of edges."""

    def __init__(self, prints: np.ndarray, tree: np.ndarray):
        self.prints = prints
        self.trees, roots, at = np.unique(tree, return_index=True, return_inverse=True)
        self.roots = roots
        under = roots[at]  # the node below which each fingerprint still looks for its place
        rest = np.flatnonzero(under != np.arange(len(prints)))
        edges, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(rest):
            edge = under[rest] * 65 + np.bitwise_count(prints[rest] ^ prints[under[rest]])
            found, first, at = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(found)
            nodes.append(rest[first])
            under[rest] = rest[first][at]
            rest = rest[under[rest] != rest]
        edge, node = np.concatenate(edges), np.concatenate(nodes)
        order = np.argsort(edge)
        self.edge, self.node = edge[order], node[order]

    def search(self, prints: np.ndarray, tree: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, node) of all fingerprints within ``radius`` bits in each query's own tree."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        at = np.minimum(np.searchsorted(self.trees, tree), len(self.trees) - 1)
        known = np.flatnonzero(self.trees[at] == tree)
        for i in range(0, len(known), QUERIES_AT_ONCE):
            query = known[i : i + QUERIES_AT_ONCE]
            node = self.roots[at[query]]
            while len(query):
                far = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
                near = far <= radius
                found.append((query[near], node[near]))
                low = np.searchsorted(self.edge, node * 65 + np.maximum(far - radius, 0))
                high = np.searchsorted(self.edge, node * 65 + np.minimum(far + radius, 64), "right")
                query, node = np.repeat(query, high - low), self.node[ragged_places(low, high - low)]
        return np.concatenate([q for q, _ in found]), np.concatenate([n for _, n in found])


def _link_group(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links of one group of trees, thinned to one per fingerprint and component."""
    prints, tree = rows["print"].to_numpy().view(np.uint64), rows["tree"].to_numpy()
    held, asks = np.flatnonzero(rows["held"].to_numpy()), np.flatnonzero(rows["asks"].to_numpy())
    query, node = BKForest(prints[held], tree[held]).search(prints[asks], tree[asks], radius)
    distinct, number = np.unique(rows["print"].to_numpy(), return_inverse=True)
    root = local_components(len(distinct), number[asks[query]], number[held[node]])
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pd.DataFrame({"a": distinct[linked], "b": distinct[root[linked]]})


def fingerprint_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` <= 2 bits.

    ``prints`` has one distinct fingerprint per row in column ``print``.
    """
    if not 0 <= radius <= BLOCKS - 2:
        raise ValueError(f"radius must lie between 0 and {BLOCKS - 2}")
    block = [F.shiftrightunsigned("print", 16 * i).bitwiseAND(0xFFFF) for i in range(BLOCKS)]
    pairs = [(i, j) for i in range(BLOCKS) for j in range(i)]
    keys = F.array(*[F.lit(n << 32) + F.shiftleft(block[i], 16) + block[j] for n, (i, j) in enumerate(pairs)])
    sent = prints.select("print", F.explode(keys).alias("key"))
    shared = sent.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = sent.join(shared, "key").withColumn("trees", F.ceil(F.col("n") / TREE_SIZE).cast("int"))
    own = F.pmod(F.xxhash64("print"), F.col("trees")).cast("int")
    met = met.select("key", "print", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("other"))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    met = met.select("print", F.xxhash64("key", low, high).alias("tree"), (F.col("own") == low).alias("held"), (F.col("own") == high).alias("asks"))
    met = keep(met, "block-pairs")
    groups = max(2 * met.sparkSession.sparkContext.defaultParallelism, -(-met.count() // ROWS_PER_GROUP))
    groups = met.groupBy(F.pmod("tree", F.lit(groups)).alias("part"))
    return groups.applyInPandas(lambda rows: _link_group(rows, radius), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id (the smallest doc_id that near copies lead to).

    Documents whose fingerprints differ in at most ``radius`` bits are linked.
    Texts that are null, empty or blank have fingerprint 0 and are linked like
    any other. Equal fingerprints are compared once, however many documents
    share them. Other columns are ignored; repeated rows stay. ``doc_id`` may
    have any type that can be ordered.
    """
    marked = keep(docs.select("doc_id", simhash(F.col("text"), words).alias("print")), "fingerprints")
    prints = keep(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(prints.select("print"), radius))
    joined = prints.join(roots, prints["print"] == roots["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = joined.select("print", "root").join(smallest, "root").select("print", "component_id")
    text = F.lpad(F.lower(F.hex("print")), 16, "0")
    return marked.join(groups, "print").select("doc_id", text.alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``docs`` without near copies: of each group the row with the smallest doc_id stays.

    Rows without a doc_id come after all others, and rows that are equal in it
    are told apart by their place in the files, so each row counts by its text
    alone. The groups are found on narrow rows, and the texts are joined to
    them once.
    """
    if row_place(docs) is None:
        docs = keep(docs, "documents")
    key = F.struct(F.isnull("doc_id"), F.coalesce("doc_id", F.lit(0)), row_place(docs))
    marked = docs.withColumn("__row", key)
    groups = near_duplicates(marked.select(F.col("__row").alias("doc_id"), "text"), words, radius)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__row"))
    return marked.join(first, "__row", "left_semi").drop("__row")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
