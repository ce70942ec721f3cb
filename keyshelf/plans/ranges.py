"""Jobs on the key ranges of ``emp``: routing, range listings, table creation
at split points, split-point choice, rebalancing and per-range statistics of
the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from keyshelf.functions.changes import valid_changes
from keyshelf.functions.keys import route
from keyshelf.operators.ranges import cap_for, choose_splits, range_bounds_frame, range_contents, rebalance
from keyshelf.operators.table import create_table
from keyshelf.plans.reads import requested
from keyshelf.session import fresh_path, workspace
from keyshelf.sources.catalog import keyed_table, split_frame, split_points, store_table

# Range id of a key in plain SQL: the number of split points at or below it.
RANGE_OF_KEY_SQL = ("(SELECT count(*) FROM region_splits s WHERE s.split_id < {t}.id "
                    "OR (s.split_id = {t}.id AND s.split_name <= {t}.name))::INTEGER")


def splits_of(spark: SparkSession, folder: str) -> list[list]:
    return split_points(store_table(spark, folder, "region_splits"))


ROUTED_REQUESTS_SQL = """
SELECT request_id, id, name,
  (SELECT count(*) FROM region_splits s WHERE s.split_id < k.id
     OR (s.split_id = k.id AND k.name IS NOT NULL AND s.split_name <= k.name))::INTEGER AS range_id
FROM key_requests k WHERE table_name = 'EMP' AND kind = 'key'
"""


def route_requested_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every requested full key with the range that holds it (repeats kept)."""
    req = requested(spark, folder).select("request_id", "id", "name")
    return req.withColumn("range_id", route(["id", "name"], splits_of(spark, folder), ["bigint", "string"]))


KEY_RANGES_SQL = """
WITH s AS (SELECT split_no, split_id, split_name FROM region_splits),
r AS (SELECT 0 AS range_id UNION ALL SELECT split_no FROM s),
e AS (SELECT id, name, """ + RANGE_OF_KEY_SQL.format(t="emp") + """ AS range_id FROM emp),
st AS (SELECT range_id, arg_min(id, (id, name)) AS f_id, arg_min(name, (id, name)) AS f_name,
              arg_max(id, (id, name)) AS l_id, arg_max(name, (id, name)) AS l_name,
              count(*) AS n FROM e GROUP BY range_id)
SELECT r.range_id::INTEGER AS range_id, a.split_id AS start_id, a.split_name AS start_name,
       b.split_id AS end_id, b.split_name AS end_name,
       st.f_id AS first_id, st.f_name AS first_name, st.l_id AS last_id, st.l_name AS last_name,
       coalesce(st.n, 0) AS n_rows
FROM r LEFT JOIN s a ON a.split_no = r.range_id LEFT JOIN s b ON b.split_no = r.range_id + 1
LEFT JOIN st ON st.range_id = r.range_id
"""


def emp_key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Every range of ``emp`` with bounds, first and last key and row count, empty ones included."""
    t = keyed_table(spark, folder)
    rows = t.read(columns=["id", "name"], with_range_id=True)
    bounds = range_bounds_frame(split_frame(store_table(spark, folder, "region_splits")))
    return range_contents(rows, ["id", "name"], bounds)


ROWS_PER_RANGE_SQL = """
SELECT range_id, count(*) AS n_rows FROM (SELECT """ + RANGE_OF_KEY_SQL.format(t="emp") + """ AS range_id FROM emp)
GROUP BY range_id
"""


def split_emp_rows_per_range(spark: SparkSession, folder: str) -> DataFrame:
    """Create a new keyed copy of ``emp`` split at the store's split points
    (rejecting null or repeated keys) and count its rows per range."""
    t = create_table(store_table(spark, folder, "emp"), fresh_path(spark, "tables", "emp-split"),
                     ["id", "name"], splits_of(spark, folder))
    return t.read(columns=["id"], with_range_id=True).groupBy(F.col("range_id").cast("int").alias("range_id")) \
        .agg(F.count(F.lit(1)).alias("n_rows"))


ROWS_WITH_RANGE_SQL = "SELECT *, " + RANGE_OF_KEY_SQL.format(t="emp") + " AS range_id FROM emp"


def recreate_split_emp(spark: SparkSession, folder: str) -> DataFrame:
    """Drop and recreate the keyed table ``emp`` at its fixed place under the
    work folder, split at the store's split points, and return its rows with range ids."""
    root = workspace(spark, "tables", "EMP")
    t = create_table(store_table(spark, folder, "emp"), root, ["id", "name"], splits_of(spark, folder))
    return t.read(with_range_id=True).withColumn("range_id", F.col("range_id").cast("int"))


TOUCHED_RANGES_SQL = """
WITH first_delivery AS (
  SELECT * FROM emp_changes QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY batch_id) = 1
),
v AS (
  SELECT * FROM first_delivery
  WHERE upper(trim(op)) IN ('UPSERT', 'DELETE') AND id IS NOT NULL
    AND name IS NOT NULL AND name <> '' AND version IS NOT NULL
)
SELECT range_id, count(*) AS n_changes, count(DISTINCT (id, name)) AS n_keys
FROM (SELECT *, """ + RANGE_OF_KEY_SQL.format(t="v") + """ AS range_id FROM v) GROUP BY range_id
"""


def change_touched_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges holding valid changes, with their change and distinct-key counts."""
    v = valid_changes(store_table(spark, folder, "emp_changes"))
    routed = v.withColumn("range_id", route(["id", "name"], splits_of(spark, folder), ["bigint", "string"]))
    per_key = routed.groupBy("range_id", "id", "name").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("range_id").agg(
        F.sum("n").cast("bigint").alias("n_changes"), F.count(F.lit(1)).alias("n_keys"))


SPLIT_POINTS_SCHEMA = StructType([
    StructField("split_no", IntegerType()), StructField("split_id", LongType()),
    StructField("split_name", StringType()),
])


def balanced_split_points(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """``k`` split points dividing ``emp`` into ranges of about equal row count."""
    pts = choose_splits(store_table(spark, folder, "emp"), ["id", "name"], k)
    return spark.createDataFrame([(i + 1, p[0], p[1]) for i, p in enumerate(pts)], SPLIT_POINTS_SCHEMA)


REBALANCED_SCHEMA = StructType([
    StructField("split_no", IntegerType()), StructField("split_id", LongType()),
    StructField("split_name", StringType()), StructField("added", BooleanType()),
    StructField("n_rows", LongType()),
])


def rebalanced_split_points(spark: SparkSession, folder: str, parts: int = 50) -> DataFrame:
    """Split points after halving every range above ``ceil(n / parts)`` rows at its median."""
    emp = store_table(spark, folder, "emp").select("id", "name")
    n = emp.count()
    out = rebalance(emp, ["id", "name"], splits_of(spark, folder), cap_for(n, parts))
    rows = [(i + 1, o["split"][0], o["split"][1], o["added"], o["n_rows"]) for i, o in enumerate(out)]
    return spark.createDataFrame(rows, REBALANCED_SCHEMA)


def distinct_keys_per_range(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (id, name) keys of the change log per range (HyperLogLog++).

    One 64-bit hash per key feeds the sketch; sketches merge map-side, so
    the shuffle carries one small sketch per range and task.
    """
    ch = store_table(spark, folder, "emp_changes").where(F.col("id").isNotNull() & F.col("name").isNotNull())
    routed = ch.select(route(["id", "name"], splits_of(spark, folder), ["bigint", "string"]).alias("range_id"),
                       F.xxhash64("id", "name").alias("h"))
    return routed.groupBy("range_id").agg(F.approx_count_distinct("h", rsd).cast("bigint").alias("approx_keys"))


def hot_ids(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Leading key values carrying at least ``share`` of the change log's rows.

    Counts per id are combined map-side, so even an id holding a third of
    the rows ships one partial count per task; the total is one number.
    """
    ch = store_table(spark, folder, "emp_changes").where(F.col("id").isNotNull())
    total = ch.count()
    per = ch.groupBy("id").agg(F.count(F.lit(1)).alias("approx_rows"))
    return per.where(F.col("approx_rows") >= F.lit(total * share)).select("id", "approx_rows")
