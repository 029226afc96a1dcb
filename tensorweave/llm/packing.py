"""Packing of documents into training sequences by the sum-of-squares rule.

Each task encodes its documents, cuts those longer than a sequence into pieces
and places the pieces, longest first. A piece goes where the sum of the squared
numbers of open sequences per remaining gap becomes smallest: into an open
sequence, or into a new one. This keeps gaps of all sizes in store, so later
pieces find one that they fill exactly. No text or token is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensorweave.llm.subwords import encoder, ragged_places
from tensorweave.llm.tables import tokenizer_path
from tensorweave.session import read_table

SEQUENCE_TOKENS = 2048
# Tokens that one task holds while it packs; beyond them it starts a new set of sequences.
TOKENS_IN_MEMORY = 32_000_000
ROWS_PER_BATCH = 2_000
PACKED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def place_by_squares(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``sizes`` lie between 1 and ``room``."""
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_at = np.zeros(room + 1, np.int64)  # open sequences by how full they are
    filled: list[list[int]] = [[] for _ in range(room + 1)]
    used = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        level = 0
        if size < room:
            # change of the sum of squares when a sequence moves from level h to h + size
            change = 2 * (open_at[size:] - open_at[: room + 1 - size]) + 2
            change[room - size] -= 2 * open_at[room] + 1  # a full one leaves the count
            change[open_at[: room + 1 - size] == 0] = np.iinfo(np.int64).max
            change[0] = 2 * open_at[size] + 1
            level = room - size - int(change[::-1].argmin())  # of equals, the fullest
        if level:
            number = filled[level].pop()
            open_at[level] -= 1
        else:
            number, used = used, used + 1
        sequence[i], offset[i] = number, level
        if level + size < room:
            filled[level + size].append(number)
            open_at[level + size] += 1
    return sequence, offset


def _pack(keys: list, ids: list[np.ndarray], counts: list[np.ndarray], room: int, first: int) -> Iterator[pd.DataFrame]:
    """Rows of all pieces of the given documents, numbering sequences from ``first``."""
    flat, lengths = np.concatenate(ids), np.concatenate(counts)
    pieces = -(-lengths // room)
    doc = np.repeat(np.arange(len(lengths)), pieces)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = piece * room
    size = np.minimum(lengths[doc] - start, room)
    at = (np.cumsum(lengths) - lengths)[doc] + start
    sequence, offset = place_by_squares(size, room)
    for i in range(0, len(doc), ROWS_PER_BATCH):
        part = slice(i, i + ROWS_PER_BATCH)
        yield pd.DataFrame(
            {
                "doc_id": pd.Series([keys[d] for d in doc[part]], dtype="Int64"),
                "piece": piece[part].astype(np.int32),
                "start": start[part],
                "length": size[part],
                "ids": [flat[a : a + n].astype("<u4").tobytes() for a, n in zip(at[part], size[part], strict=True)],
                "sequence_id": sequence[part] + first,
                "offset": offset[part],
            }
        )


def pack_documents(docs: DataFrame, path: str, room: int = SEQUENCE_TOKENS, end_id: int = 0, block: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``room`` tokens.

    Every document is followed by ``end_id``, so a null or empty text is one
    token. Only documents longer than a sequence are cut. One row per piece:
    its ids as little-endian unsigned 32-bit integers, its sequence and its
    place there. Needs ``doc_id`` and ``text``; other columns are ignored, and
    repeated rows are packed as often as they occur. ``block`` names a column
    by which the rows lie together: no sequence then holds documents of two blocks.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 40
        keys, ids, counts, held, last = [], [], [], 0, None
        for batch in (part for whole in batches for _, part in whole.groupby("block", sort=False, dropna=False)):
            if held and batch["block"].iloc[0] != last:
                yield from _pack(keys, ids, counts, room, first)
                first += held
                keys, ids, counts, held = [], [], [], 0
            last = batch["block"].iloc[0]
            texts = batch["text"].tolist()
            flat, n = encoder(path).encode(texts)
            ended = np.full(len(flat) + len(n), end_id, np.int32)
            ended[ragged_places(np.cumsum(n + 1) - n - 1, n)] = flat
            keys += [None if pd.isna(k) else int(k) for k in batch["doc_id"].tolist()]
            ids.append(ended)
            counts.append(n + 1)
            held += len(ended)
            if held > TOKENS_IN_MEMORY:
                yield from _pack(keys, ids, counts, room, first)
                first += held
                keys, ids, counts, held = [], [], [], 0
        if held:
            yield from _pack(keys, ids, counts, room, first)

    number = F.col(block).cast("long") if block else F.lit(0).cast("long")
    # ids as text, because pandas would turn a column with nulls into doubles
    return docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), "text", number.alias("block")).mapInPandas(pack, PACKED)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, each piece's ids by their checksum."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
