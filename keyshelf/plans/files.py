"""Jobs on sorted key files: sorted writes, file sizing, manifests, pruning,
staged key sets and lookups driven by them.

Each job writes into a new folder under the session's shared work folder,
which outlives the returned (lazy) DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyshelf.operators.layout import (
    files_for_range,
    global_positions,
    layout_size,
    read_manifest,
    read_sorted,
    sized_files,
    write_sorted,
)
from keyshelf.operators.lookup import distinct_keys, lookup
from keyshelf.operators.table import KeyedTable
from keyshelf.plans.reads import requested
from keyshelf.session import fresh_path
from keyshelf.sources.catalog import keyed_table, store_table

KEY_SCHEMA = StructType([StructField("id", LongType()), StructField("name", StringType())])


# ---------------------------------------------------------------- sizes and sorts
LAYOUT_SIZE_SQL = """
SELECT n AS n_rows, greatest(ceil(pow(n, 0.67)), 1)::BIGINT AS rows_per_file,
       greatest(ceil(n / greatest(ceil(pow(n, 0.67)), 1)), 1)::BIGINT AS n_files
FROM (SELECT count(*) AS n FROM emp)
"""


def emp_layout_size(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of ``emp`` and the file cap and file count of its sorted write."""
    return layout_size(store_table(spark, folder, "emp"))


CHANGE_KEY_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY id ASC NULLS FIRST, name ASC NULLS FIRST,
                          change_seq ASC NULLS FIRST, batch_id ASC NULLS FIRST) AS pos,
       id, name, change_seq, batch_id
FROM emp_changes
"""


def change_key_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every change-log row with its 1-based position in key order."""
    df = store_table(spark, folder, "emp_changes").select("id", "name", "change_seq", "batch_id")
    out = global_positions(df, ["id", "name", "change_seq", "batch_id"])
    return out.select("pos", "id", "name", "change_seq", "batch_id")


# ---------------------------------------------------------------- sorted writes
SORTED_CHANGE_KEYS_SQL = "SELECT id, name FROM emp_changes"


def sorted_change_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(id, name) of every change written as one sorted GZIP key set, read back."""
    target = fresh_path(spark, "sorted")
    df = store_table(spark, folder, "emp_changes").select("id", "name")
    write_sorted(df, target)
    return read_sorted(spark, target)


def _sorted_emp(spark: SparkSession, folder: str) -> tuple[str, dict]:
    target = fresh_path(spark, "sorted-emp")
    pointer = write_sorted(store_table(spark, folder, "emp"), target, key=["id", "name"])
    return target, pointer


def emp_file_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Files of a sorted write of ``emp`` with their row counts against the cap."""
    target, pointer = _sorted_emp(spark, folder)
    return sized_files(read_manifest(spark, target), pointer["rows_per_file"])


def emp_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """First key, last key and row count of each file of a sorted write of ``emp``."""
    target, _ = _sorted_emp(spark, folder)
    return read_manifest(spark, target)


def emp_files_for_range(spark: SparkSession, folder: str, start=(3, "ha"), end=(7, "qf")) -> DataFrame:
    """Files of a sorted write of ``emp`` that can hold keys in ``[start, end)``."""
    target, _ = _sorted_emp(spark, folder)
    return files_for_range(read_manifest(spark, target), ["id", "name"], list(start), list(end))


# ---------------------------------------------------------------- staged key sets
STAGED_KEYS_SQL = "SELECT id, name FROM key_requests WHERE table_name = 'EMP' AND kind = 'key'"


def stage_keys(keys: DataFrame, target: str) -> dict:
    """Write a key set as sorted, size-capped GZIP key files replacing ``target``."""
    return write_sorted(keys, target, key=keys.columns)


def staged_request_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Requested full keys staged as sorted key files, read back."""
    target = fresh_path(spark, "staged")
    stage_keys(requested(spark, folder).select("id", "name"), target)
    return read_sorted(spark, target, KEY_SCHEMA)


STAGED_RANGE_SQL = """
SELECT id, name FROM key_requests WHERE table_name = 'EMP' AND kind = 'key'
  AND (id > 3 OR (id = 3 AND name >= 'ha')) AND (id < 7 OR (id = 7 AND (name IS NULL OR name < 'qf')))
"""


def staged_keys_in_range(spark: SparkSession, folder: str, start=(3, "ha"), end=(7, "qf")) -> DataFrame:
    """Staged request keys in ``[start, end)``, opening only files whose span meets it."""
    target = fresh_path(spark, "staged")
    stage_keys(requested(spark, folder).select("id", "name"), target)
    return read_sorted(spark, target, KEY_SCHEMA, list(start), list(end))


def read_by_key_folder(table: KeyedTable | str, key_folder: str, key_schema: StructType,
                       spark: SparkSession | None = None, name: str = "main") -> DataFrame:
    """Rows of a keyed table whose full key is in a staged key folder.

    ``table`` is an open keyed table or the path of one (with ``spark`` and
    the table ``name``).  The keys are read under ``key_schema``,
    deduplicated across the whole key set, routed to the table's ranges, and
    joined against those ranges only.  An empty or missing key folder gives
    an empty result with the table's schema.
    """
    if isinstance(table, str):
        table = KeyedTable.open(spark, table, name)
    keys = read_sorted(table.spark, key_folder, key_schema)
    return lookup(table, distinct_keys(keys, table.key))


def emp_by_staged_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of ``emp`` for a key set staged as sorted key files."""
    target = fresh_path(spark, "staged")
    stage_keys(requested(spark, folder).select("id", "name"), target)
    return read_by_key_folder(keyed_table(spark, folder), target, KEY_SCHEMA)

