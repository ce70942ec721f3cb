"""Jobs that answer the lookup request log from more than the current rows:
a row as it stood when it was asked for, and totals of the rows under a key prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyshelf.functions.changes import ROW_COLUMNS, dated_changes
from keyshelf.operators.lookup import key_bytes, lookup, prefix_ranges, sized_for_broadcast
from keyshelf.operators.table import KeyedTable
from keyshelf.plans.changelog import CHANGE_RULES_SQL
from keyshelf.plans.reads import requested
from keyshelf.session import keep
from keyshelf.sources.catalog import keyed_table, store_table

# ---------------------------------------------------------------- rows at a time
ROWS_AT_REQUEST_SQL = "WITH " + CHANGE_RULES_SQL + """,
arrived AS (SELECT change_seq, min(loaded_at) AS arrived_at FROM emp_changes GROUP BY change_seq),
asked AS (SELECT DISTINCT request_id, requested_at, id, name FROM key_requests WHERE table_name = 'EMP' AND kind = 'key'),
latest AS (
  SELECT a.request_id, a.requested_at, v.* FROM asked a JOIN valid_change v USING (id, name) JOIN arrived USING (change_seq)
  WHERE arrived_at <= a.requested_at
  QUALIFY row_number() OVER (PARTITION BY a.request_id, a.requested_at, id, name ORDER BY version DESC, change_seq DESC) = 1
)
SELECT a.request_id, a.requested_at, e.* FROM asked a JOIN emp e USING (id, name) LEFT JOIN latest l USING (request_id, requested_at, id, name)
WHERE l.change_seq IS NULL OR e.version IS NULL OR l.version < e.version
UNION ALL
SELECT l.request_id, l.requested_at, l.id, l.name, l.descr, l.dept, l.salary, l.hired, l.tags, l.version, l.changed_at
FROM latest l LEFT JOIN emp e USING (id, name) WHERE l.op = 'UPSERT' AND (e.id IS NULL OR l.version >= e.version)
"""


def rows_at_request(table: KeyedTable, changes: DataFrame, requests: DataFrame) -> DataFrame:
    """The row of every requested key as it stood at ``requested_at``, with ``request_id`` and ``requested_at``.

    Requests and changes of a key are put in one order of time, so a key that
    is often changed and often asked for costs the sum of both, not the
    product.  The order is worked out day by day, and each day starts from the
    greatest change of the days before, so such a key is spread over tasks.
    Repeated requests count once; requests with a null field, and keys that
    had no row at the time, give nothing.
    """
    key = ["id", "name"]
    asked = keep(requests.select("request_id", "requested_at", *key).dropna().distinct())
    changed = keep(dated_changes(changes).join(asked.select(*key).distinct(), key, "left_semi"))
    events = asked.select(*key, F.col("requested_at").alias("at"), "request_id", F.lit(None).cast("struct<version:bigint,change_seq:bigint>").alias("change")).unionByName(
        changed.select(*key, F.col("arrived_at").alias("at"), F.lit(None).cast("bigint").alias("request_id"),
                       F.struct("version", "change_seq").cast("struct<version:bigint,change_seq:bigint>").alias("change"))).withColumn("day", F.to_date("at"))
    so_far = Window.partitionBy(*key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days_before = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*key, "day").agg(F.max("change").alias("top")).select(*key, "day", F.max("top").over(days_before).alias("before"))
    latest = events.withColumn("today", F.max("change").over(so_far)).where("request_id is not null").join(days, [*key, "day"]).select(
        "request_id", F.col("at").alias("requested_at"), *key, F.greatest("today", "before")["change_seq"].alias("change_seq"))

    rest = [c for c in ROW_COLUMNS if c not in key]
    stored = lookup(table, asked).select(*key, F.struct(*rest).alias("stored"))
    new = changed.withColumn("updated_at", F.col("changed_at")).select("change_seq", "op", F.struct(*rest).alias("new"))
    found = latest.join(stored, key, "left").join(new, "change_seq", "left")
    counts = F.col("new").isNotNull() & (F.col("stored").isNull() | F.coalesce(F.col("new.version") >= F.col("stored.version"), F.lit(False)))
    row = F.when(counts, F.when(F.col("op") == "UPSERT", F.col("new"))).otherwise(F.col("stored"))
    return found.withColumn("row", row).where("row is not null").select("request_id", "requested_at", *key, "row.*")


def emp_at_request(spark: SparkSession, folder: str) -> DataFrame:
    """Every requested row of ``emp`` as the changes loaded until the request had left it."""
    return rows_at_request(keyed_table(spark, folder), store_table(spark, folder, "emp_changes"), requested(spark, folder))


# ---------------------------------------------------------------- totals per prefix
PREFIX_TOTALS_SQL = """
WITH wanted AS (
  SELECT DISTINCT id, CASE kind WHEN 'id_prefix' THEN '' ELSE name END AS prefix FROM key_requests
  WHERE table_name = 'EMP' AND id IS NOT NULL AND (kind = 'id_prefix' OR kind = 'name_prefix' AND name IS NOT NULL)
)
SELECT w.id, w.prefix, count(e.id) AS n_emp, sum(e.salary)::DECIMAL(22,2) AS total_salary, max(e.salary) AS max_salary
FROM wanted w LEFT JOIN emp e ON e.id = w.id AND starts_with(e.name, w.prefix) GROUP BY w.id, w.prefix
"""


def prefix_totals(table: KeyedTable, prefixes: DataFrame) -> DataFrame:
    """Number of rows and sum and maximum of their salaries under each distinct ``(id, prefix)``.

    A row is cut to the prefix lengths that are asked for its own id only, and
    what is left of it are its id, the cut name and the salary.  Only ranges
    that the ids span are read.  Prefixes without a row count 0.
    """
    wanted = keep(prefixes.select("id", "prefix").dropna().distinct())
    lengths = wanted.groupBy("id").agg(F.collect_set(F.length("prefix")).alias("lengths"))
    size = wanted.agg(F.sum(key_bytes(["id", "prefix"]))).first()[0] or 0
    rows = table.read(ranges=prefix_ranges(table, wanted.select("id").distinct(), 1)).select("id", "name", "salary")
    cut = rows.join(sized_for_broadcast(lengths, size), "id").select("id", "name", "salary", F.explode("lengths").alias("n")).where(
        F.col("n") <= F.length("name")).select("id", F.expr("substring(name, 1, n)").alias("prefix"), "salary")
    totals = cut.join(sized_for_broadcast(wanted, size), ["id", "prefix"]).groupBy("id", "prefix").agg(
        F.count("*").alias("n_emp"), F.sum("salary").alias("total_salary"), F.max("salary").alias("max_salary"))
    return wanted.join(totals, ["id", "prefix"], "left").select(
        "id", "prefix", F.coalesce("n_emp", F.lit(0)).cast("bigint").alias("n_emp"), "total_salary", "max_salary")


def emp_totals_per_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount and salary totals of ``emp`` under every requested id and name prefix."""
    ids = requested(spark, folder, kind="id_prefix").select("id", F.lit("").alias("prefix"))
    names = requested(spark, folder, kind="name_prefix").select("id", F.col("name").alias("prefix"))
    return prefix_totals(keyed_table(spark, folder), ids.unionByName(names))
