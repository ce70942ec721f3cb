"""Source tables of a keyed store and the keyed tables built from them.

A store folder holds one Parquet data set per table (``<folder>/<name>.parquet``).
``store_table`` reads one; ``split_points`` turns a split-point table into the
ordered list of split keys a keyed table is divided at (split points are
table metadata: a few hundred to a few thousand keys, never table rows).

``keyed_table`` returns the range-partitioned, sorted copy of a source table,
building it on first use under the session's shared work folder.  The copy is
named after the source's path, size and modification time, so every job of a
session (or of later sessions sharing the work folder) reuses one build until
the source changes.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf import fs
from keyshelf.operators.table import KeyedTable, create_table
from keyshelf.session import workspace


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def store_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table of the store folder."""
    return spark.read.parquet(table_path(folder, name))


def split_points(splits: DataFrame, id_col: str = "split_id", name_col: str = "split_name",
                 order_col: str = "split_no") -> list[list]:
    """Split keys in ascending order, as ``[[id, name], ...]``."""
    rows = splits.orderBy(order_col).select(id_col, name_col).collect()
    return [[r[0], r[1]] for r in rows]


def split_frame(splits: DataFrame) -> DataFrame:
    """Split points as key columns (id, name) with their 1-based number."""
    return splits.select(
        F.col("split_no").cast("int").alias("split_no"),
        F.col("split_id").alias("id"),
        F.col("split_name").alias("name"),
    )


def keyed_table(spark: SparkSession, folder: str, name: str = "emp",
                key: Sequence[str] = ("id", "name"), splits_table: str = "region_splits") -> KeyedTable:
    """The keyed (range-partitioned, sorted) copy of a store table, built once."""
    src = table_path(folder, name)
    tag = hashlib.sha1(
        (fs.fingerprint(spark, src) + "|" + fs.fingerprint(spark, table_path(folder, splits_table))).encode()
    ).hexdigest()[:16]
    root = workspace(spark, "tables", f"{name}-{tag}")
    if KeyedTable.exists(spark, root):
        return KeyedTable.open(spark, root)
    splits = split_points(store_table(spark, folder, splits_table))
    return create_table(spark.read.parquet(src), root, list(key), splits,
                        extra={"hidden": [["_seq", "bigint"], ["_deleted", "boolean"]]})


def working_copy(table: KeyedTable, remember: bool = True) -> KeyedTable:
    """A private copy of a keyed table to change; the original stays as it is.

    The copy shares the original's data files; a change writes new range
    generations for the copy only.  Without ``remember`` the copy keeps no
    trace of applied changes and deleted keys beside its rows.
    """
    name = "work-" + uuid.uuid4().hex[:12]
    return table.fork(name) if remember else table.fork(name, hidden=[])
