"""Prefix tree of conversations: which ones begin with the same turns, and what that saves.

Every distinct sequence of turns from the start of a conversation is a node.
Conversations are sorted by their turns and cut into ranges. Each task numbers
the turns of its range and hangs its conversations into a ternary search tree,
the middle one first, so that the tree is balanced. One walk over the tree sums
members, leaves and savings. Only the first and the last conversation of a range
can share nodes with other ranges; those nodes are merged afterwards, and their
sums travel up in steps of doubling length. Turns are compared by a 128-bit digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensorweave.llm.tables import keep
from tensorweave.operators.joins import lookup_join

DIGEST = 16
# Turns, repeats of whole conversations not counted, that one tree holds.
TURNS_PER_TREE = 2_000_000
# Ids of equal conversations that are joined into one text before they are sent on.
IDS_PER_CHUNK = 65_536
NODES = (
    "key binary, above binary, chars long, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NO_IDS = hashlib.sha256().hexdigest()


class TernaryTree:
    """Ternary search tree over sequences of numbers; node 0 stands for the empty sequence."""

    def __init__(self):
        self.turn, self.above, self.depth = [-1], [-1], [0]
        self.low, self.same, self.high = [-1], [-1], [-1]

    def _add(self, turn: int, above: int) -> int:
        for column, value in ((self.turn, turn), (self.above, above), (self.depth, self.depth[above] + 1)):
            column.append(value)
        for links in (self.low, self.same, self.high):
            links.append(-1)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> int:
        """The node of a sequence, made with those before it where they are missing."""
        node = 0
        for turn in turns:
            links, at = self.same, node
            while links[at] >= 0 and self.turn[links[at]] != turn:
                at = links[at]
                links = self.low if turn < self.turn[at] else self.high
            if links[at] < 0:
                links[at] = self._add(turn, node)
            node = links[at]
        return node


def middle_first(n: int) -> Iterator[int]:
    """0..n-1 in an order that puts the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        a, b = ranges.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            ranges += [(a, middle), (middle + 1, b)]


def _tree_nodes(paths: list[bytes], sizes: list[list[int]], members: list[tuple[int, int, str]]) -> Iterator[tuple]:
    """Rows of all nodes of one range of distinct, sorted conversations.

    ``members`` gives for each one how many there are, the smallest id and the
    hash of all ids. Nodes that other ranges may share carry a key, and leave
    out what their shared children hold.
    """
    number = {d: i for i, d in enumerate(sorted({p[j : j + DIGEST] for p in paths for j in range(0, len(p), DIGEST)}))}
    tree, end = TernaryTree(), [0] * len(paths)
    for i in middle_first(len(paths)):
        end[i] = tree.insert([number[paths[i][j : j + DIGEST]] for j in range(0, len(paths[i]), DIGEST)])
    n = len(tree.turn)
    count, first, chars, ids = [0] * n, [None] * n, [None] * n, [None] * n
    for node, size, (count[node], first[node], ids[node]) in zip(end, sizes, members, strict=True):
        while node and chars[node] is None:
            chars[node], node = size[tree.depth[node] - 1], tree.above[node]
    keys = {0: b"root"}
    for i in {0, len(paths) - 1}:
        node = end[i]
        while node not in keys:
            keys[node] = hashlib.sha256(paths[i][: tree.depth[node] * DIGEST]).digest()[:DIGEST]
            node = tree.above[node]
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    # a node is made after the one above it, so this order meets every node after all below it
    for node in range(n - 1, 0, -1):
        up = tree.above[node]
        count[up] += count[node]
        first[up] = first[node] if first[up] is None else min(first[up], first[node])
        if node not in keys:
            leaves[node] += children[node] == 0
            saved[node] += (count[node] - 1) * chars[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    for node, up in enumerate(tree.above):
        parent = None if up in keys or node == 0 else first[up]
        yield keys.get(node), keys.get(up), chars[node] or 0, first[node], tree.depth[node], parent, count[node], children[node], leaves[node], saved[node], ids[node]


def _trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of one range; equal conversations arrive as sorted chunks of ids, one after the other."""
    paths, sizes, members, ids = [], [], [], None
    for batch in batches:
        for path, size, n, first, text in batch.itertuples(index=False, name=None):
            if paths and path == paths[-1]:
                ids.update(b"," + text.encode())
                members[-1] = (members[-1][0] + n, members[-1][1], ids.hexdigest())
            else:
                ids = hashlib.sha256(text.encode())
                paths.append(bytes(path))
                sizes.append(size)
                members.append((n, first, ids.hexdigest()))
    rows = []
    names = [c.split()[0] for c in NODES.split(", ")]
    for row in _tree_nodes(paths, sizes, members) if paths else ():
        rows.append(row)
        if len(rows) == 10_000:
            yield pd.DataFrame(rows, columns=names).astype({"parent_conv_id": "Int64"})
            rows = []
    yield pd.DataFrame(rows, columns=names).astype({"parent_conv_id": "Int64"})


def _merged(shared: DataFrame) -> DataFrame:
    """One row per shared node, with the sums of everything below it.

    In each round a node hands its sums to the node twice as far above as in
    the round before, so a path of any length takes few rounds.
    """
    sums = {c: F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    once = [F.first(c).alias(c) for c in ("above", "chars", "depth")]
    nodes = shared.groupBy("key").agg(*once, F.min("conv_id").alias("conv_id"), *sums.values(), F.max("ends_sha256").alias("ends_sha256"))
    below = nodes.where("above is not null").groupBy(F.col("above").alias("key")).agg(F.count("*").alias("below"))
    nodes = keep(nodes.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("below", F.lit(0))).drop("below"), "shared-nodes")
    own = F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars")
    totals = nodes.select("key", F.col("above").alias("up"), (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"), own.alias("saved_tokens"))
    while not totals.where("up is not null").isEmpty():
        given = totals.where("up is not null").groupBy(F.col("up").alias("key")).agg(F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s"))
        further = totals.select(F.col("key").alias("up"), F.col("up").alias("next"))
        totals = totals.join(given, "key", "left").join(further, "up", "left")
        more = [(F.col(c) + F.coalesce(g, F.lit(0))).alias(c) for c, g in (("n_leaves", "l"), ("saved_tokens", "s"))]
        totals = keep(totals.select("key", F.col("next").alias("up"), *more), "shared-sums")
    parent = nodes.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.drop("n_leaves", "saved_tokens").join(totals.drop("up"), "key").join(parent, "above", "left")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, per_tree: int = TURNS_PER_TREE) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one at depth 0.

    ``conv_id`` is the smallest member, a member being every conversation that
    begins so, ``parent_conv_id`` that of the node above. ``n_leaves`` counts
    childless nodes below and including the node, ``saved_tokens`` the
    characters there that need not be computed again because members share them.
    ``ends_sha256`` is the hash of the ids of the members that end here.

    Needs conv_id, turn, role and text; other columns are ignored. Turns are
    ordered by ``turn``, nulls first, then by content, and repeated rows stay.
    A null role or text counts as empty; rows without a conv_id are left out.
    ``conversations`` may name further ones by conv_id, which have no turn.
    Without conversations there are no nodes. Of each conversation, 24 bytes
    a turn are held together.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    digest = F.substring(F.sha2(content, 256), 1, 2 * DIGEST)
    said = turns.select(F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(None).alias("said")))
    whole = said.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    whole = whole.select("conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.chars").alias("sizes"))
    chunk = F.floor(F.col("conv_id") / IDS_PER_CHUNK)
    chunks = whole.groupBy("path", chunk.alias("chunk")).agg(F.first("sizes").alias("sizes"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
    chunks = keep(chunks.select("path", "chunk", "sizes", F.size("ids").alias("n"), F.col("ids")[0].alias("first"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")), "conversations")
    size = chunks.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    trees = max(turns.sparkSession.sparkContext.defaultParallelism, -(-size // per_tree))
    ranges = chunks.repartitionByRange(trees, "path").sortWithinPartitions("path", "chunk").select("path", "sizes", "n", "first", "ids")
    nodes = keep(ranges.mapInPandas(_trees, NODES), "trie-nodes")
    shared = keep(_merged(nodes.where("key is not null")), "merged-nodes")
    own = nodes.where("key is null")
    parent = shared.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    under_shared = lookup_join(own.where("above is not null").drop("parent_conv_id"), parent, ["above"])
    return own.where("above is null").select(COLUMNS).unionByName(under_shared.select(COLUMNS)).unionByName(shared.select(COLUMNS)).fillna(NO_IDS, ["ends_sha256"])
