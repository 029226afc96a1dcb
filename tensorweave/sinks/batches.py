"""Stored tables to which many writers add batches at the same time.

Every batch has an id and a folder of its own, and counts once an empty marker
file with its name exists in the store's folder. No writer changes what another
has written, so batches that are added at once are all kept, on any file system
that can create files. A batch that is added again is left out.

Small batches are merged from time to time. The merge is written beside them,
and then a list of all parts of the store with the batches that each one holds.
Readers take the list that covers most batches and add those that it lacks. It
does not matter when two writers merge at once: either list is right. A reader
lists one folder and reads one small file, however many batches there are.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tensorweave.sinks.attempts import _hadoop_path, subfolders

BATCH, PARTS = "_BATCH-", "_PARTS-"
# Rows of a row group in tables whose rows are wide. Spark reads up to 4,096 rows of a
# group at once: of pictures with 120 KB each, that would be half a gigabyte in every task.
WIDE_ROWS_PER_GROUP = 256
# Parts that a store may have before the smallest of them are merged.
MOST_PARTS = 32


def same(rows: DataFrame) -> DataFrame:
    return rows


class Table(NamedTuple):
    """Rows kept in a store, how the rows of several parts are merged, and by which column they lie in folders.

    Wide rows, such as pictures, have a single ``folder``: they are written where
    they are computed, in small row groups. Spark reads a store with folders as
    one plain table too.
    """

    schema: str | T.StructType
    merge: Callable[[DataFrame], DataFrame] = same
    folders: str | None = None
    folder: str | None = None


class Part(NamedTuple):
    path: str
    batches: list[str]


def batch_name(batch_id: str) -> str:
    return hashlib.sha1(batch_id.encode()).hexdigest()[:20]


class BatchStore:
    """A folder of batches, each holding rows of the same ``tables``."""

    def __init__(self, spark: SparkSession, folder: str, tables: Mapping[str, Table]):
        self.spark, self.folder, self.tables = spark, folder.rstrip("/"), tables

    def parts(self) -> list[Part]:
        """What the store holds now; no batch is in two parts."""
        names = subfolders(self.spark, self.folder, "_")
        # of two finished writes of one batch, the one whose name sorts first counts for every reader
        written = {n[len(BATCH) :].split("-")[0]: n[len(BATCH) :] for n in reversed(names) if n.startswith(BATCH)}
        lists = [n for n in names if n.startswith(PARTS)]
        parts = []
        if lists:
            text = self.spark.read.text(f"{self.folder}/data/{lists[-1][1:]}", wholetext=True).first()[0]
            parts = [Part(*p) for p in json.loads(text)]
        covered = {b for p in parts for b in p.batches}
        return parts + [Part(path, [b]) for b, path in sorted(written.items()) if b not in covered]

    def holds(self, batch_id: str) -> bool:
        return bool(subfolders(self.spark, self.folder, f"{BATCH}{batch_name(batch_id)}-"))

    def add(self, batch_id: str, rows: Mapping[str, DataFrame]) -> bool:
        """Add a batch with rows for each table, unless the store already holds it."""
        if self.holds(batch_id):
            return False
        name = f"{batch_name(batch_id)}-{uuid.uuid4().hex}"
        self._write(name, rows)
        self._mark(f"{BATCH}{name}")
        parts = self.parts()
        if len(parts) > MOST_PARTS:
            self._merge(parts)
        return True

    def read(self, table: str) -> DataFrame:
        """All rows of a table, merged."""
        return self._read(table, [p.path for p in self.parts()])

    def read_batch(self, table: str, batch_id: str) -> DataFrame:
        """The rows of a table that came with one batch."""
        marker = subfolders(self.spark, self.folder, f"{BATCH}{batch_name(batch_id)}-")[0]
        return self._read(table, [marker[len(BATCH) :]])

    def _read(self, table: str, paths: list[str]) -> DataFrame:
        kept = self.tables[table]
        if not paths:
            return self.spark.createDataFrame([], kept.schema)
        parts = [self.spark.read.schema(kept.schema).parquet(f"{self.folder}/data/{p}/{table}") for p in paths]
        return kept.merge(reduce(DataFrame.unionByName, [p.select(parts[0].columns) for p in parts]).select(_names(kept.schema)))

    def _write(self, name: str, rows: Mapping[str, DataFrame]) -> None:
        for table, kept in self.tables.items():
            data, folders = rows[table].select(_names(kept.schema)), []
            path, options = f"{self.folder}/data/{name}/{table}", {}
            if kept.folder:
                path, options = f"{path}/folder={kept.folder}", {"parquet.block.row.count.limit": WIDE_ROWS_PER_GROUP}
            if kept.folders:
                # a column of its own, because a folder name cannot tell an empty value from none
                data = data.selectExpr("*", f"concat('is-', coalesce(`{kept.folders}`, '')) folder").hint("rebalance", "folder")
                folders = ["folder"]
            data.write.options(**options).partitionBy(*folders).parquet(path)

    def _merge(self, parts: list[Part]) -> None:
        """Merge the smallest parts into one and write the list of parts that results."""
        parts = sorted(parts, key=lambda p: len(p.batches))
        small, rest = parts[:MOST_PARTS], parts[MOST_PARTS:]
        name = f"merged-{uuid.uuid4().hex}"
        self._write(name, {table: self._read(table, [p.path for p in small]) for table in self.tables})
        rest.append(Part(name, sorted(b for p in small for b in p.batches)))
        listed = f"{PARTS}{sum(len(p.batches) for p in rest):012d}-{uuid.uuid4().hex}"
        fs, path = _hadoop_path(self.spark, f"{self.folder}/data/{listed[1:]}")
        out = fs.create(path, False)
        out.write(json.dumps(rest).encode())
        out.close()
        self._mark(listed)

    def _mark(self, name: str) -> None:
        fs, path = _hadoop_path(self.spark, f"{self.folder}/{name}")
        fs.create(path, True).close()


def _names(schema: str | T.StructType) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")] if isinstance(schema, str) else schema.names
