"""Sorted key files: one globally sorted, size-capped Parquet copy of a DataFrame.

``write_sorted`` range-partitions a DataFrame by its key, sorts each
partition and writes GZIP Parquet files of at most ``ceil(n ** 0.67)`` rows,
so the files are in ascending, non-overlapping key order.  It then records a
manifest with each file's first key, last key and row count.  Readers use
the manifest to open only the files whose key span meets a requested range.

Folder layout::

    folder/keys-<id>/part-*.gz.parquet     the current data set
    folder/_manifest-<id>/                 its manifest (Parquet)
    folder/_keyset/v<NNNNNNNN>.json        pointer to the current set

A new write creates a new set and commits a new pointer, which replaces the
folder's contents for every reader; a set written earlier by the same
process is removed once the new pointer is committed.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyshelf import fs
from keyshelf.functions.keys import in_range, is_open, key_ge, key_lt

POINTER = "_keyset"


def rows_per_file(n: int) -> int:
    """The cap on rows per key file: ceil(n ** 0.67), at least 1."""
    return max(1, math.ceil(math.pow(n, 0.67))) if n > 0 else 1


def target_files(n: int) -> int:
    """The target number of key files: ceil(n / cap), at least 1."""
    return max(1, math.ceil(n / rows_per_file(n)))


def layout_size(df: DataFrame) -> DataFrame:
    """One row: n_rows, rows_per_file and n_files of a sorted write of ``df``.

    The count runs on the cluster; the two derived numbers are computed in
    double precision exactly as the writer computes them.
    """
    n = F.count(F.lit(1))
    m = F.greatest(F.ceil(F.pow(n.cast("double"), F.lit(0.67))), F.lit(1)).cast("long")
    out = df.agg(n.alias("n_rows"))
    out = out.withColumn(
        "rows_per_file",
        F.greatest(F.ceil(F.pow(F.col("n_rows").cast("double"), F.lit(0.67))), F.lit(1)).cast("long"),
    )
    return out.withColumn(
        "n_files", F.greatest(F.ceil(F.col("n_rows") / F.col("rows_per_file")), F.lit(1)).cast("long")
    ).select("n_rows", "rows_per_file", "n_files")


def sort_by_key(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Total ascending order over the key columns (all columns by default), nulls first."""
    key = list(key or df.columns)
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in key])


def _pointer_versions(spark: SparkSession, folder: str) -> list[int]:
    names = fs.list_names(spark, f"{folder}/{POINTER}")
    return sorted(int(n[1:9]) for n in names if n.startswith("v") and n.endswith(".json"))


def current_set(spark: SparkSession, folder: str) -> dict | None:
    """The pointer of the folder's current key set, or None when nothing was written."""
    vs = _pointer_versions(spark, folder)
    if not vs:
        return None
    return json.loads(fs.read_text(spark, f"{folder}/{POINTER}/v{vs[-1]:08d}.json"))


def write_sorted(df: DataFrame, folder: str, key: Sequence[str] | None = None,
                 compression: str = "gzip") -> dict:
    """Replace the folder's data set by a globally sorted copy of ``df``.

    Duplicates are kept.  Returns the committed pointer (set path, manifest
    path, schema, key, row count and the cap on rows per file).
    """
    spark = df.sparkSession
    key = list(key or df.columns)
    # Microsecond timestamps with min/max statistics, standard (non-legacy) Parquet.
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.parquet.writeLegacyFormat", "false")
    n = df.count()
    cap = rows_per_file(n)
    sid = uuid.uuid4().hex[:16]
    set_path = f"{folder}/keys-{sid}"
    (
        df.repartitionByRange(target_files(n), *[F.col(k).asc_nulls_first() for k in key])
        .sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in key])
        .write.option("compression", compression)
        .option("maxRecordsPerFile", cap)
        .parquet(set_path)
    )
    fs.mark_created(fs.qualify(spark, set_path))
    man_path = f"{folder}/_manifest-{sid}"
    build_manifest(spark.read.schema(df.schema).parquet(set_path), key).coalesce(1).write.parquet(man_path)
    fs.mark_created(fs.qualify(spark, man_path))
    previous = current_set(spark, folder)
    vs = _pointer_versions(spark, folder)
    pointer = {
        "version": (vs[-1] if vs else 0) + 1,
        "set": set_path,
        "manifest": man_path,
        "schema": json.loads(df.schema.json()),
        "key": key,
        "n_rows": n,
        "rows_per_file": cap,
    }
    fs.write_text(spark, f"{folder}/{POINTER}/v{pointer['version']:08d}.json", json.dumps(pointer))
    if previous:
        fs.remove_own(spark, previous["set"])
        fs.remove_own(spark, previous["manifest"])
    return pointer


def build_manifest(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per data file of a file-based DataFrame: first key, last key and row count."""
    k = F.struct(*key)
    g = df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.min(k).alias("_lo"), F.max(k).alias("_hi"), F.count(F.lit(1)).alias("n_rows")
    )
    return g.select(
        "file_path",
        *[F.col("_lo." + c).alias("lo_" + c) for c in key],
        *[F.col("_hi." + c).alias("hi_" + c) for c in key],
        "n_rows",
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the folder's current key set (empty when there is none)."""
    p = current_set(spark, folder)
    if p is None:
        raise FileNotFoundError(f"no key set written at {folder}")
    return spark.read.parquet(p["manifest"])


def files_for_range(manifest: DataFrame, key: Sequence[str], start=None, end=None) -> DataFrame:
    """Manifest rows of the files whose key span meets ``[start, end)``:
    last key ``>= start`` and first key ``< end``; an open bound always meets."""
    cond = F.lit(True)
    if not is_open(start):
        cond = cond & key_ge(["hi_" + c for c in key], start)
    if not is_open(end):
        cond = cond & key_lt(["lo_" + c for c in key], end)
    return manifest.where(cond)


def read_sorted(spark: SparkSession, folder: str, schema: StructType | None = None,
                start=None, end=None) -> DataFrame:
    """Rows of a key folder, optionally only those with ``start <= key < end``.

    Only files whose manifest span meets the range are opened; ``schema``
    selects (and types) the columns read.  A missing or empty folder gives
    an empty result.
    """
    p = current_set(spark, folder)
    if p is None:
        if schema is None:
            raise FileNotFoundError(f"no key set written at {folder}")
        return spark.createDataFrame([], schema)
    stored = StructType.fromJson(p["schema"])
    schema = schema or stored
    key = p["key"]
    if is_open(start) and is_open(end):
        return spark.read.schema(schema).parquet(p["set"])
    files = [r["file_path"] for r in files_for_range(spark.read.parquet(p["manifest"]), key, start, end)
             .select("file_path").collect()]
    if not files:
        return spark.createDataFrame([], schema)
    casts = [stored[k].dataType.simpleString() for k in key]
    return spark.read.schema(schema).parquet(*files).where(in_range(key, start, end, casts))


def global_positions(df: DataFrame, order: Sequence[str], pos_col: str = "pos",
                     partitions: int | None = None) -> DataFrame:
    """``df`` in one total order (ascending, nulls first) with 1-based positions.

    The rows are range-partitioned and sorted per partition; each row's
    index inside its partition comes from ``monotonically_increasing_id``
    (partition number in the high bits).  The sorted rows are checkpointed to
    the shared folder so the sampled partition bounds stay fixed, then only
    the per-partition row counts (one row per partition) are aggregated into
    offsets and broadcast back.  No step gathers the rows in one task.
    """
    spark = df.sparkSession
    from keyshelf.session import checkpoint_root

    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in order]
    ranked = (
        df.repartitionByRange(max(1, n), *keys).sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = ranked.join(F.broadcast(offsets), "_pid").withColumn(pos_col, F.col("_off") + local + 1)
    return out.drop("_pid", "_mono", "_off")


def sized_files(manifest: DataFrame, cap: int) -> DataFrame:
    """Per written file: its row count, the cap and whether the count keeps it."""
    return manifest.select(
        "file_path", "n_rows", F.lit(cap).cast("long").alias("rows_per_file"),
        ((F.col("n_rows") >= 1) & (F.col("n_rows") <= cap)).alias("within_cap"),
    )
