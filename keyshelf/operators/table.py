"""Keyed tables: Parquet divided into key ranges at fixed split points.

Layout under a table root::

    root/gen=<g>/range_id=<r>/part-*.parquet   immutable data, sorted by key
    root/_log/<name>/v<NNNNNNNN>.json          descriptor versions of a table

A descriptor records the schema, the key columns, the split points and, for
each non-empty range, the generation folder that holds its current rows.
Data folders are never changed after they are written: rewriting a range
writes a new generation and commits a new descriptor version, so

* ranges that a change does not touch keep their files,
* a reader sees either the old or the new version, never a partial write
  (creating the next descriptor file is the commit; a second writer racing
  for the same version fails instead of overwriting),
* several logical tables (``name``) can share the data of one root, which
  makes a copy of a table free (``fork``).

Reads go through ``spark.read.parquet(root)`` with filters on ``range_id``
and ``gen``, so the ranges skipped never reach a task (``PartitionFilters``),
and key predicates are pushed into the Parquet reader.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from keyshelf import fs
from keyshelf.functions.keys import in_range, route

LOG = "_log"

# Column of rows to write that tells what becomes of their key, and its values.
CHANGE = "_change"
STORED, REMOVED, NEW = 0, 1, 2

# Types a hidden bookkeeping column may have.
_HIDDEN_TYPES = {"bigint": LongType(), "boolean": BooleanType()}


class KeyError_(ValueError):
    """A load was rejected because a key field was null or a key repeated."""


class ConflictError(RuntimeError):
    """Two writers changed the same range of a table at the same time."""


def _version_name(v: int) -> str:
    return f"v{v:08d}.json"


class KeyedTable:
    """Handle on one version of a keyed table."""

    def __init__(self, spark: SparkSession, root: str, name: str, desc: dict):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.desc = desc

    # ---- descriptor -------------------------------------------------------
    @property
    def key(self) -> list[str]:
        return list(self.desc["key"])

    @property
    def splits(self) -> list[list]:
        return [list(s) for s in self.desc["splits"]]

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.desc["schema"])

    @property
    def hidden(self) -> list[str]:
        """Bookkeeping columns stored beside the rows (change state, tombstones)."""
        return [h[0] for h in self.desc.get("hidden", [])]

    @property
    def stored_schema(self) -> StructType:
        """The schema of the data files: the table's columns, then hidden ones."""
        sch = StructType(list(self.schema.fields))
        for name, typ in self.desc.get("hidden", []):
            sch = sch.add(name, _HIDDEN_TYPES[typ], True)
        return sch

    @property
    def ranges(self) -> dict[int, str]:
        return {int(k): v for k, v in self.desc["ranges"].items()}

    @property
    def version(self) -> int:
        return int(self.desc["version"])

    @property
    def key_casts(self) -> list[str]:
        sch = self.schema
        return [sch[k].dataType.simpleString() for k in self.key]

    @staticmethod
    def exists(spark: SparkSession, root: str, name: str = "main") -> bool:
        return bool(_versions(spark, root, name))

    @staticmethod
    def open(spark: SparkSession, root: str, name: str = "main", version: int | None = None) -> "KeyedTable":
        versions = _versions(spark, root, name)
        if not versions:
            raise FileNotFoundError(f"no keyed table '{name}' at {root}")
        v = version if version is not None else versions[-1]
        if v not in versions:
            raise FileNotFoundError(f"version {v} of keyed table '{name}' at {root} is expired or was never written")
        text = fs.read_text(spark, f"{root}/{LOG}/{name}/{_version_name(v)}")
        return KeyedTable(spark, root, name, json.loads(text))

    def _commit(self, **changes) -> "KeyedTable":
        """Commit ``changes`` on top of the version this handle was opened at.

        Versions that others committed since are merged in, also those of a
        writer who takes the next version number first; a range or a setting
        that both sides changed raises ``ConflictError`` and leaves the table
        as it is.  A table created anew (version 0) replaces whatever is there.
        """
        while True:
            desc = dict(self.desc, **changes)
            versions = _versions(self.spark, self.root, self.name)
            newest = versions[-1] if versions else 0
            if self.version and newest > self.version:
                desc = merged_descriptor(self.desc, desc, KeyedTable.open(self.spark, self.root, self.name, newest).desc)
            desc["version"] = newest + 1
            path = f"{self.root}/{LOG}/{self.name}/{_version_name(desc['version'])}"
            if fs.create_text(self.spark, path, json.dumps(desc, sort_keys=True)):
                return KeyedTable(self.spark, self.root, self.name, desc)

    def fork(self, name: str, **changes) -> "KeyedTable":
        """A new logical table in the same root that starts as this version, but for some descriptor fields."""
        if _versions(self.spark, self.root, name):
            raise FileExistsError(f"table '{name}' already exists at {self.root}")
        return KeyedTable(self.spark, self.root, name, dict(self.desc, version=0, **changes))._commit()

    def folder(self, range_id: int, gen: str) -> str:
        """Where one generation of a range lies."""
        return f"{self.root}/gen={gen}/range_id={range_id}"

    # ---- reading ----------------------------------------------------------
    def read(self, ranges: Iterable[int] | None = None, with_range_id: bool = False,
             columns: Sequence[str] | None = None, with_state: bool = False) -> DataFrame:
        """Rows of the current version, optionally only some ranges.

        Ranges are selected by partition filters, so unselected range folders
        are pruned at planning time and never opened.  Tombstones (rows kept
        only to remember a delete) are hidden unless ``with_state`` is set,
        which also returns the hidden bookkeeping columns.
        """
        current = self.ranges
        wanted = sorted(current) if ranges is None else sorted(set(int(r) for r in ranges) & set(current))
        cols = list(columns) if columns else [f.name for f in self.schema.fields]
        if with_state:
            cols += [h for h in self.hidden if h not in cols]
        full = self.stored_schema
        if not wanted:
            sch = StructType([full[c] for c in cols])
            df = self.spark.createDataFrame([], sch)
            return df.withColumn("range_id", F.lit(None).cast("int")) if with_range_id else df
        gens = sorted({current[r] for r in wanted})
        # Name the range folders directly: only they are listed and opened.
        paths = [self.folder(r, current[r]) for r in wanted]
        df = self.spark.read.schema(full).option("basePath", self.root).parquet(*paths)
        if "_deleted" in self.hidden and not with_state:
            df = df.where(F.col("_deleted").isNull() | ~F.col("_deleted"))
        pairs = F.lit(False)
        for g in gens:
            rs = [r for r in wanted if current[r] == g]
            pairs = pairs | ((F.col("gen") == g) & F.col("range_id").isin(rs))
        df = df.where(pairs)
        return df.select(*cols, "range_id") if with_range_id else df.select(*cols)

    def route(self, df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
        """Add ``range_id`` to a DataFrame holding this table's key columns."""
        return df.withColumn("range_id", route(cols or self.key, self.splits, self.key_casts))

    def scan(self, start=None, end=None) -> DataFrame:
        """Rows with ``start <= key < end``; reads only overlapping ranges."""
        lo = 0 if start is None or all(v is None for v in start) else _route_value(self.splits, start)
        hi = len(self.splits) if end is None or all(v is None for v in end) else _route_value(self.splits, end, end=True)
        return self.read(ranges=range(lo, hi + 1)).where(in_range(self.key, start, end, self.key_casts))

    # ---- writing ----------------------------------------------------------
    def _write_ranges(self, rows: DataFrame) -> dict[int, str]:
        """Write rows (with range_id) as a new generation; return range -> gen.

        Rows with a ``_change`` column are merged on the way: a stored row stays
        only if its key has no removed or new row.  Rows of one key are in one
        partition for the sorted write anyway, so this takes no further shuffle.
        """
        gen = "g" + uuid.uuid4().hex[:16]
        cols = [f.name for f in self.schema.fields] + [h for h in self.hidden if h in rows.columns]
        merged = CHANGE in rows.columns
        out = rows.select(*cols, "range_id", *[CHANGE] * merged).repartitionByRange("range_id", *self.key)
        if merged:
            of_key = F.max(CHANGE).over(Window.partitionBy("range_id", *self.key))
            out = out.withColumn("_of_key", of_key).where((F.col(CHANGE) == NEW) | (F.col("_of_key") == STORED)).drop(CHANGE, "_of_key")
        out = out.sortWithinPartitions("range_id", *self.key)
        # A folder of its own, so that writers side by side don't share Spark's temporary files.
        out.write.partitionBy("range_id").parquet(f"{self.root}/gen={gen}")
        written = fs.glob_partition_values(self.spark, f"{self.root}/gen={gen}/range_id=*", "range_id")
        for r in written:
            fs.mark_created(fs.qualify(self.spark, self.folder(r, gen)))
        return {r: gen for r in written}

    def change_ranges(self, changes: DataFrame, touched: Iterable[int], **extra) -> "KeyedTable":
        """Merge ``changes`` into the ``touched`` ranges that they fall in.

        They carry ``range_id``, the stored columns and ``_change``: a ``NEW``
        row replaces what is stored under its key, a ``REMOVED`` one only
        removes it.
        """
        stored = self.read(ranges=touched, with_state=True, with_range_id=True).withColumn(CHANGE, F.lit(STORED))
        return self.replace_ranges(stored.unionByName(changes.select(*stored.columns)), touched, **extra)

    def replace_ranges(self, rows: DataFrame, touched: Iterable[int], **extra) -> "KeyedTable":
        """Replace the rows of the ``touched`` ranges by ``rows`` (which carry
        ``range_id``); touched ranges left without rows drop out of the layout.
        ``extra`` descriptor fields are committed in the same version."""
        touched = set(int(t) for t in touched)
        written = self._write_ranges(rows) if touched else {}
        ranges = {r: g for r, g in self.ranges.items() if r not in touched}
        ranges.update({r: g for r, g in written.items() if r in touched})
        return self._commit(ranges={str(k): v for k, v in sorted(ranges.items())}, **extra)


def _versions(spark: SparkSession, root: str, name: str) -> list[int]:
    names = fs.list_names(spark, f"{root}/{LOG}/{name}")
    return sorted(int(n[1:-5]) for n in names if n.startswith("v") and n.endswith(".json"))


def _route_value(splits: list[list], key: Sequence, end: bool = False) -> int:
    """Range id of a key given as Python values (nulls first).

    With ``end`` the key is an exclusive upper bound: when it equals the
    start of its range, no key of that range lies below it, and the range
    before is the last one needed.
    """
    from keyshelf.functions.keys import sort_key

    width = len(splits[0]) if splits else len(key)
    k = sort_key(list(key) + [None] * (width - len(key)))
    n = sum(1 for s in splits if sort_key(s) <= k)
    if end and n > 0 and sort_key(splits[n - 1]) == k:
        n -= 1
    return n


def merged_descriptor(base: dict, mine: dict, theirs: dict) -> dict:
    """Both sides' changes to ``base``, entry by entry for ranges and other maps.

    Two removals of one entry clash like any other two changes of it.
    """
    out = {}
    for field in sorted({*base, *mine, *theirs} - {"version"}):
        was, own, other = base.get(field), mine.get(field), theirs.get(field)
        if isinstance(own, dict) and isinstance(other, dict):
            out[field] = merged_descriptor(was or {}, own, other)
        elif own != was and other != was and (own != other or own is None):
            raise ConflictError(f"'{field}' was changed by another writer")
        else:
            value = own if own != was else other
            if value is not None:
                out[field] = value
    return out


def check_keys(df: DataFrame, key: Sequence[str]) -> dict:
    """Count rows with a null key field and keys held by more than one row."""
    null_any = F.lit(False)
    for k in key:
        null_any = null_any | F.col(k).isNull()
    stats = df.agg(F.sum(null_any.cast("long")).alias("n_null"), F.count(F.lit(1)).alias("n")).first()
    repeated = df.where(~null_any).groupBy(*key).count().where("count > 1").count()
    return {"rows": int(stats["n"]), "null_keys": int(stats["n_null"] or 0), "repeated_keys": int(repeated)}


def create_table(df: DataFrame, root: str, key: Sequence[str], splits: Sequence[Sequence],
                 name: str = "main", check: bool = True, extra: dict | None = None) -> KeyedTable:
    """Create (or replace) a keyed table from a DataFrame.

    The key must be non-null and unique; with ``check`` a violation raises
    before anything is written.  Rows are routed to ranges by the split
    points, range-partitioned so that a large range spreads over several
    tasks, sorted by key and written as one new generation.  Replacing a
    table commits a new descriptor version that no longer lists the old
    generation; earlier data stays readable through older versions.
    """
    spark = df.sparkSession
    key = list(key)
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} not in {df.columns}")
    if check:
        stats = check_keys(df, key)
        if stats["null_keys"] or stats["repeated_keys"]:
            raise KeyError_(f"rejected load: {stats}")
    splits = [list(s) for s in splits]
    data_schema = StructType([f for f in df.schema.fields if f.name != "range_id"])
    desc = {"schema": json.loads(data_schema.json()), "key": key, "splits": splits,
            "ranges": {}, "version": 0}
    if extra:
        desc.update(extra)
    table = KeyedTable(spark, root, name, desc)
    routed = df.withColumn("range_id", route(key, splits, table.key_casts))
    written = table._write_ranges(routed)
    return table._commit(ranges={str(k): v for k, v in sorted(written.items())})
