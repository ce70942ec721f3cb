"""Read jobs on the keyed table ``emp``: range scans, key and prefix lookups,
request reports and projected scans.

``emp`` is read through its keyed copy (``keyed_table``): range-partitioned
at the store's split points and sorted by key, so each job opens only the
range folders its keys or bounds can touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyshelf.operators.lookup import lookup, lookup_prefix, lookup_text_prefix, multi_get
from keyshelf.sources.catalog import keyed_table, split_frame, store_table

EMP_COLUMNS_SQL = "id, name, descr, dept, salary, hired, tags, version, updated_at"


def requested(spark: SparkSession, folder: str, table: str = "EMP", kind: str = "key") -> DataFrame:
    """Rows of the lookup request log for one table and request kind."""
    kr = store_table(spark, folder, "key_requests")
    return kr.where((F.col("table_name") == table) & (F.col("kind") == kind))


# ---------------------------------------------------------------- range scans
RANGE_SCAN_SQL = """
SELECT * FROM emp WHERE (id > 3 OR (id = 3 AND name >= 'ha')) AND (id < 7 OR (id = 7 AND name < 'qf'))
"""


def scan_key_range(spark: SparkSession, folder: str, start=(3, "ha"), end=(7, "qf")) -> DataFrame:
    """Rows with ``start <= (id, name) < end``; only overlapping ranges are read and
    the bound predicates reach the Parquet reader."""
    return keyed_table(spark, folder).scan(list(start), list(end))


OPEN_END_SCAN_SQL = "SELECT * FROM emp WHERE id >= 7"


def scan_from_short_bound(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at or after the partly null bound (7, null): null sorts before every name."""
    return keyed_table(spark, folder).scan([7, None], None)


def _split_ranges_sql(wanted: str) -> str:
    return """
WITH s AS (SELECT split_no, split_id, split_name FROM region_splits),
routed AS (
  SELECT e.*, (SELECT count(*) FROM s WHERE s.split_id < e.id OR (s.split_id = e.id AND s.split_name <= e.name))::INTEGER AS range_id
  FROM emp e
)
SELECT * FROM routed WHERE range_id IN (""" + wanted + ")"


SEVERAL_RANGES_SQL = _split_ranges_sql("1, 3, 8")


def read_ranges(spark: SparkSession, folder: str, ranges=(1, 3, 8)) -> DataFrame:
    """Whole key ranges of the split table, each row tagged with its range id.
    Only the wanted range folders are listed and opened."""
    t = keyed_table(spark, folder)
    return t.read(ranges=ranges, with_range_id=True).withColumn("range_id", F.col("range_id").cast("int"))


# ---------------------------------------------------------------- key lookups
MULTI_GET_KEYS = [(3, "ha"), (7, "qf"), (3, "qf"), (7, "ha"), (3, "ha"), (3, "HA"), (0, ""), (7, None)]

MULTI_GET_SQL = """
SELECT * FROM emp WHERE (id, name) IN ((3,'ha'), (7,'qf'), (3,'qf'), (7,'ha'), (3,'HA'), (0,''))
"""


def get_listed_keys(spark: SparkSession, folder: str, keys=None) -> DataFrame:
    """Rows for a short literal list of full keys."""
    return multi_get(keyed_table(spark, folder), keys if keys is not None else MULTI_GET_KEYS)


TYPED_VALUES_BY_ID_SQL = """
SELECT * FROM typed_values WHERE row_id IN
  (SELECT id FROM key_requests WHERE table_name = 'TYPED_VALUES')
"""


def typed_values_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the one-column-key table ``typed_values`` whose row_id is requested."""
    keys = store_table(spark, folder, "key_requests").where("table_name = 'TYPED_VALUES'").select(F.col("id").alias("row_id"))
    return lookup(store_table(spark, folder, "typed_values"), keys, key=["row_id"])


EMP_BY_REQUESTED_KEY_SQL = """
SELECT * FROM emp WHERE (id, name) IN
  (SELECT (id, name) FROM key_requests WHERE table_name = 'EMP' AND kind = 'key')
"""


def emp_by_requested_key(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of ``emp`` whose full key is requested, reading only the ranges the keys fall in."""
    keys = requested(spark, folder).select("name", "id")
    return lookup(keyed_table(spark, folder), keys)


EMP_BY_REQUESTED_ID_SQL = """
SELECT * FROM emp WHERE id IN
  (SELECT id FROM key_requests WHERE table_name = 'EMP' AND kind = 'id_prefix')
"""


def emp_by_requested_id(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose id is requested, across every range one id spans."""
    keys = requested(spark, folder, kind="id_prefix").select("id")
    return lookup_prefix(keyed_table(spark, folder), keys, ["id"])


EMP_BY_NAME_PREFIX_SQL = """
SELECT * FROM emp e WHERE EXISTS (
  SELECT 1 FROM key_requests k WHERE k.table_name = 'EMP' AND k.kind = 'name_prefix'
    AND k.id = e.id AND k.name IS NOT NULL AND starts_with(e.name, k.name))
"""


def emp_by_name_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose id matches and whose name starts with a requested prefix."""
    keys = requested(spark, folder, kind="name_prefix").select("id", "name")
    return lookup_text_prefix(keyed_table(spark, folder), keys)


BORDER_KEYS_SQL = """
SELECT * FROM emp WHERE (id, name) IN (SELECT (split_id, split_name) FROM region_splits)
"""


def emp_on_split_points(spark: SparkSession, folder: str) -> DataFrame:
    """Rows sitting exactly on a split point, each once."""
    keys = split_frame(store_table(spark, folder, "region_splits")).select("id", "name")
    return lookup(keyed_table(spark, folder), keys)


# ---------------------------------------------------------------- request reports
MISSING_KEYS_SQL = """
SELECT k.id, k.name, count(*) AS n_requests, count(DISTINCT request_id) AS n_request_ids
FROM key_requests k
WHERE k.table_name = 'EMP' AND k.kind = 'key' AND k.id IS NOT NULL AND k.name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM emp e WHERE e.id = k.id AND e.name = k.name)
GROUP BY k.id, k.name
"""


def missing_requested_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Requested full keys with no row, with request-row and request counts.

    Requests are pre-aggregated per (key, request) before the anti join, so a
    popular key ships one row per request instead of every repeat.
    """
    req = requested(spark, folder).where(F.col("id").isNotNull() & F.col("name").isNotNull())
    per = req.groupBy("id", "name", "request_id").agg(F.count(F.lit(1)).alias("n"))
    emp_keys = keyed_table(spark, folder).read(columns=["id", "name"])
    miss = per.join(emp_keys, ["id", "name"], "left_anti")
    return miss.groupBy("id", "name").agg(
        F.sum("n").cast("bigint").alias("n_requests"), F.count(F.lit(1)).alias("n_request_ids")
    )


REQUEST_REPORT_SQL = """
WITH k AS (SELECT * FROM key_requests WHERE table_name = 'EMP' AND kind = 'key'),
d AS (SELECT DISTINCT request_id, id, name FROM k WHERE id IS NOT NULL AND name IS NOT NULL)
SELECT r.request_id, r.n_rows, coalesce(x.n_keys, 0) AS n_keys, coalesce(x.n_found, 0) AS n_found
FROM (SELECT request_id, count(*) AS n_rows FROM k GROUP BY request_id) r
LEFT JOIN (
  SELECT request_id, count(*) AS n_keys,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM emp e WHERE e.id = d.id AND e.name = d.name)) AS n_found
  FROM d GROUP BY request_id) x USING (request_id)
"""


def request_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per lookup request: rows, distinct full keys and keys found in ``emp``."""
    req = requested(spark, folder)
    per = req.groupBy("request_id", "id", "name").agg(F.count(F.lit(1)).alias("n"))
    full = per.where(F.col("id").isNotNull() & F.col("name").isNotNull())
    emp_keys = keyed_table(spark, folder).read(columns=["id", "name"]).withColumn("_found", F.lit(1))
    hit = full.join(emp_keys, ["id", "name"], "left")
    keyed = hit.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_keys"), F.count("_found").alias("n_found"))
    rows = per.groupBy("request_id").agg(F.sum("n").cast("bigint").alias("n_rows"))
    return rows.join(keyed, "request_id", "left").select(
        "request_id", "n_rows",
        F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
        F.coalesce("n_found", F.lit(0)).cast("bigint").alias("n_found"),
    )


# ---------------------------------------------------------------- projected scan
PROJECTED_SCAN_SQL = "SELECT id, name, dept FROM emp"

PROJECTION = StructType([
    StructField("id", LongType()), StructField("name", StringType()), StructField("dept", StringType()),
])


def read_columns(spark: SparkSession, path: str, schema: StructType, foreign: bool = False) -> DataFrame:
    """Only the columns of ``schema`` from a Parquet data set, typed by it.

    For files written by other tools, ``foreign`` reads binary as string and
    INT96 as timestamps.
    """
    if foreign:
        spark.conf.set("spark.sql.parquet.binaryAsString", "true")
        spark.conf.set("spark.sql.parquet.int96AsTimestamp", "true")
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def emp_projection(spark: SparkSession, folder: str) -> DataFrame:
    """id, name and dept of every ``emp`` row, reading only those columns."""
    from keyshelf.sources.catalog import table_path

    return read_columns(spark, table_path(folder, "emp"), PROJECTION)
