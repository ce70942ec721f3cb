"""Jobs over the change log of the keyed table ``emp``.

Each job takes the store folder and returns a DataFrame.  The rules of a
change (first delivery, validity, winner per key, version check) live in
``keyshelf.functions.changes``; the SQL constants beside the jobs state the
same results in plain SQL over the store tables and serve as their tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf.functions.changes import (
    PAYLOAD,
    ROW_COLUMNS,
    apply_changes,
    first_deliveries,
    invalid_reason,
    norm_op,
    valid_changes,
    winner_rows,
    winners,
)
from keyshelf.session import fresh_path, keep
from keyshelf.sources.catalog import store_table

# Shared SQL: the first delivery of each change and the valid ones among them.
CHANGE_RULES_SQL = """
first_delivery AS (
  SELECT * FROM emp_changes
  QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY batch_id) = 1
),
valid_change AS (
  SELECT * REPLACE (upper(trim(op)) AS op) FROM first_delivery
  WHERE upper(trim(op)) IN ('UPSERT', 'DELETE') AND id IS NOT NULL
    AND name IS NOT NULL AND name <> '' AND version IS NOT NULL
),
winner AS (
  SELECT * FROM valid_change
  QUALIFY row_number() OVER (PARTITION BY id, name ORDER BY version DESC, change_seq DESC) = 1
),
applied AS (
  SELECT e.* FROM emp e LEFT JOIN winner w USING (id, name)
  WHERE w.id IS NULL OR e.version IS NULL OR w.version < e.version
  UNION ALL
  SELECT w.id, w.name, w.descr, w.dept, w.salary, w.hired, w.tags, w.version, w.changed_at AS updated_at
  FROM winner w LEFT JOIN emp e USING (id, name)
  WHERE w.op = 'UPSERT' AND (e.id IS NULL OR w.version >= e.version)
)"""


def changes_of(spark: SparkSession, folder: str) -> DataFrame:
    return store_table(spark, folder, "emp_changes")


# ---------------------------------------------------------------- validation
CHANGE_QUARANTINE_SQL = "WITH " + CHANGE_RULES_SQL + """
SELECT change_seq, batch_id,
  CASE WHEN op IS NULL OR upper(trim(op)) NOT IN ('UPSERT', 'DELETE') THEN 'bad_op'
       WHEN id IS NULL THEN 'null_id'
       WHEN name IS NULL OR name = '' THEN 'null_name'
       ELSE 'null_version' END AS reason
FROM first_delivery
WHERE NOT (upper(trim(op)) IN ('UPSERT', 'DELETE') AND id IS NOT NULL
           AND name IS NOT NULL AND name <> '' AND version IS NOT NULL)
   OR op IS NULL
"""


def split_valid_changes(changes: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the changes that cannot be applied, with their reason, to
    ``quarantine_path`` and return the valid first deliveries.

    The first deliveries are checkpointed once, so the log is reduced a
    single time for both outputs and for every later use of the valid ones.
    """
    first = keep(first_deliveries(changes).withColumn("reason", invalid_reason()))
    first.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return first.where(F.col("reason").isNull()).drop("reason").withColumn("op", norm_op())


def quarantined_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change that cannot be applied, once per change_seq, with the first rule it breaks.

    The rejected changes are written apart (a quarantine folder under the
    work folder) and read back, so an operator can inspect and replay them.
    """
    path = fresh_path(spark, "quarantine", "changes")
    first = first_deliveries(changes_of(spark, folder)).withColumn("reason", invalid_reason())
    first.where(F.col("reason").isNotNull()).write.parquet(path)
    return spark.read.parquet(path).select("change_seq", "batch_id", "reason")


# ---------------------------------------------------------------- deliveries
CHANGE_DELIVERIES_SQL = """
SELECT change_seq, min(batch_id) AS first_batch_id, min(loaded_at) AS first_loaded_at,
       count(*) AS n_deliveries, count(DISTINCT batch_id) AS n_batches
FROM emp_changes GROUP BY change_seq
"""


def change_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per change_seq: first batch, first arrival, deliveries and batches.

    Two partial aggregations (per batch, then per change) keep the shuffle
    to one row per (change, batch) instead of every delivered copy.
    """
    per_batch = changes_of(spark, folder).groupBy("change_seq", "batch_id").agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("n")
    )
    return per_batch.groupBy("change_seq").agg(
        F.min("batch_id").alias("first_batch_id"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.sum("n").cast("bigint").alias("n_deliveries"),
        F.count(F.lit(1)).alias("n_batches"),
    )


# ---------------------------------------------------------------- winners
LATEST_CHANGE_SQL = "WITH " + CHANGE_RULES_SQL + """
SELECT w.id, w.name, w.op, w.version, w.change_seq, w.changed_at, c.n AS n_changes
FROM winner w JOIN (SELECT id, name, count(*) AS n FROM valid_change GROUP BY id, name) c USING (id, name)
"""


def latest_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The winning valid change per key, with the key's number of valid changes."""
    w = winners(valid_changes(changes_of(spark, folder)), count_col="n_changes")
    return w.select("id", "name", "op", "version", "change_seq", "changed_at", "n_changes")


SAME_VERSION_CONFLICTS_SQL = "WITH " + CHANGE_RULES_SQL + """
SELECT id, name, version, count(*) AS n_changes, max(change_seq) AS winner_seq
FROM valid_change GROUP BY id, name, version
HAVING count(DISTINCT (op, descr, dept, salary, hired, tags)) > 1
"""


def same_version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys holding different valid changes with one version.

    Changes are first grouped by key, version and content (nulls equal), so
    the second aggregation counts content variants without collecting any
    group's changes.
    """
    v = valid_changes(changes_of(spark, folder))
    variants = v.groupBy("id", "name", "version", "op", *PAYLOAD).agg(
        F.count(F.lit(1)).alias("n"), F.max("change_seq").alias("top")
    )
    g = variants.groupBy("id", "name", "version").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("n").cast("bigint").alias("n_changes"),
        F.max("top").alias("winner_seq"),
    )
    return g.where(F.col("n_variants") > 1).select("id", "name", "version", "n_changes", "winner_seq")


STALE_CHANGES_SQL = "WITH " + CHANGE_RULES_SQL + """
SELECT v.change_seq, v.id, v.name, v.version, e.version AS stored_version
FROM valid_change v JOIN emp e USING (id, name) WHERE e.version > v.version
"""


def stale_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid changes whose key is stored with a higher version."""
    v = valid_changes(changes_of(spark, folder)).select("change_seq", "id", "name", "version")
    e = store_table(spark, folder, "emp").select("id", "name", F.col("version").alias("stored_version"))
    return v.join(e, ["id", "name"]).where(F.col("stored_version") > F.col("version")) \
        .select("change_seq", "id", "name", "version", "stored_version")


# ---------------------------------------------------------------- batches
BATCH_REPORT_SQL = "WITH " + CHANGE_RULES_SQL + """,
firsts AS (SELECT change_seq, min(batch_id) AS fb FROM emp_changes GROUP BY change_seq),
per AS (
  SELECT batch_id, change_seq,
    bool_or(upper(trim(op)) IN ('UPSERT','DELETE') AND id IS NOT NULL AND name IS NOT NULL
            AND name <> '' AND version IS NOT NULL) AS ok,
    max(upper(trim(op))) AS nop
  FROM emp_changes GROUP BY batch_id, change_seq
)
SELECT b.batch_id, b.loaded_from, b.loaded_to, b.n_rows, p.n_changes, p.n_first, p.n_invalid,
       p.n_upserts, p.n_deletes
FROM (SELECT batch_id, min(loaded_at) AS loaded_from, max(loaded_at) AS loaded_to, count(*) AS n_rows
      FROM emp_changes GROUP BY batch_id) b
JOIN (SELECT per.batch_id, count(*) AS n_changes,
             count(*) FILTER (WHERE firsts.fb = per.batch_id) AS n_first,
             count(*) FILTER (WHERE NOT coalesce(ok, false)) AS n_invalid,
             count(*) FILTER (WHERE ok AND nop = 'UPSERT') AS n_upserts,
             count(*) FILTER (WHERE ok AND nop = 'DELETE') AS n_deletes
      FROM per JOIN firsts USING (change_seq) GROUP BY per.batch_id) p USING (batch_id)
"""


def batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery batch: arrival span, rows, distinct changes, first-seen,
    invalid, upsert and delete changes."""
    ch = changes_of(spark, folder)
    ok = invalid_reason().isNull()
    per = ch.groupBy("batch_id", "change_seq").agg(
        F.min("loaded_at").alias("lf"), F.max("loaded_at").alias("lt"),
        F.count(F.lit(1)).alias("n"),
        F.max(ok).alias("ok"), F.max(norm_op()).alias("nop"),
    )
    first = ch.groupBy("change_seq").agg(F.min("batch_id").alias("fb"))
    per = per.join(first, "change_seq")
    ok_c = F.coalesce(F.col("ok"), F.lit(False))
    return per.groupBy("batch_id").agg(
        F.min("lf").alias("loaded_from"), F.max("lt").alias("loaded_to"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(F.col("fb") == F.col("batch_id"), 1)).alias("n_first"),
        F.count(F.when(~ok_c, 1)).alias("n_invalid"),
        F.count(F.when(ok_c & (F.col("nop") == "UPSERT"), 1)).alias("n_upserts"),
        F.count(F.when(ok_c & (F.col("nop") == "DELETE"), 1)).alias("n_deletes"),
    )


# ---------------------------------------------------------------- SQL source
OPS_DELIVERED_SQL = """
SELECT upper(trim(op)) AS op, count(DISTINCT change_seq) AS n_changes
FROM emp_changes GROUP BY upper(trim(op))
"""


def changes_per_operation(spark: SparkSession, folder: str) -> DataFrame:
    """An SQL statement over the registered change log: distinct changes per normalized op."""
    from keyshelf.sources.sql import run_sql

    return run_sql(spark, """
        SELECT upper(regexp_replace(op, '^\\\\s+|\\\\s+$', '')) AS op, count(DISTINCT change_seq) AS n_changes
        FROM emp_changes GROUP BY 1
    """, emp_changes=changes_of(spark, folder))


# ---------------------------------------------------------------- snapshots
AS_OF_CUTOFF_SQL = """
WITH first_delivery AS (
  SELECT * FROM emp_changes
  QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY batch_id) = 1
),
valid_change AS (
  SELECT * REPLACE (upper(trim(op)) AS op) FROM first_delivery
  WHERE upper(trim(op)) IN ('UPSERT', 'DELETE') AND id IS NOT NULL
    AND name IS NOT NULL AND name <> '' AND version IS NOT NULL
    AND loaded_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
),
winner AS (
  SELECT * FROM valid_change
  QUALIFY row_number() OVER (PARTITION BY id, name ORDER BY version DESC, change_seq DESC) = 1
)
SELECT e.* FROM emp e LEFT JOIN winner w USING (id, name)
WHERE w.id IS NULL OR e.version IS NULL OR w.version < e.version
UNION ALL
SELECT w.id, w.name, w.descr, w.dept, w.salary, w.hired, w.tags, w.version, w.changed_at AS updated_at
FROM winner w LEFT JOIN emp e USING (id, name)
WHERE w.op = 'UPSERT' AND (e.id IS NULL OR w.version >= e.version)
"""

CUTOFF = "2026-07-01 00:00:00"


def table_as_of(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """``emp`` after the changes whose first delivery arrived before ``cutoff`` (UTC)."""
    first = first_deliveries(changes_of(spark, folder))
    at = dt.datetime.fromisoformat(cutoff).replace(tzinfo=dt.timezone.utc)
    counted = first.where(F.col("loaded_at") < F.lit(at))
    valid = counted.where(invalid_reason().isNull()).withColumn("op", norm_op())
    from keyshelf.functions.changes import merge_winners

    return merge_winners(store_table(spark, folder, "emp"), winner_rows(winners(valid)))


SNAPSHOT_DIFF_SQL = "WITH " + CHANGE_RULES_SQL + """
SELECT coalesce(a.id, b.id) AS id, coalesce(a.name, b.name) AS name,
  CASE WHEN b.id IS NULL THEN 'inserted' WHEN a.id IS NULL THEN 'deleted' ELSE 'updated' END AS change
FROM applied a FULL OUTER JOIN emp b ON a.id = b.id AND a.name = b.name
WHERE a.id IS NULL OR b.id IS NULL
   OR a.descr IS DISTINCT FROM b.descr OR a.dept IS DISTINCT FROM b.dept
   OR a.salary IS DISTINCT FROM b.salary OR a.hired IS DISTINCT FROM b.hired
   OR a.tags IS DISTINCT FROM b.tags OR a.version IS DISTINCT FROM b.version
   OR a.updated_at IS DISTINCT FROM b.updated_at
"""


def diff_rows(before: DataFrame, after: DataFrame, key=("id", "name")) -> DataFrame:
    """Keys whose row differs: 'inserted', 'deleted' or 'updated' (nulls equal)."""
    key = list(key)
    cols = [c for c in before.columns if c not in key]
    b = before.select(*key, F.struct(*cols).alias("_b"), F.lit(True).alias("_in_b"))
    a = after.select(*key, F.struct(*cols).alias("_a"), F.lit(True).alias("_in_a"))
    j = b.join(a, key, "full_outer")
    change = (
        F.when(F.col("_in_b").isNull(), F.lit("inserted"))
        .when(F.col("_in_a").isNull(), F.lit("deleted"))
        .when(~F.col("_a").eqNullSafe(F.col("_b")), F.lit("updated"))
    )
    return j.select(*key, change.alias("change")).where(F.col("change").isNotNull())


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose row the change log inserts, deletes or updates."""
    emp = store_table(spark, folder, "emp")
    return diff_rows(emp, apply_changes(emp, changes_of(spark, folder)))


# ---------------------------------------------------------------- before images
BEFORE_IMAGES_SQL = "WITH " + CHANGE_RULES_SQL + """
SELECT e.* FROM emp e WHERE EXISTS (SELECT 1 FROM valid_change v WHERE v.id = e.id AND v.name = e.name)
"""


def before_images(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of every key the valid changes touch, read from the ranges holding them."""
    from keyshelf.operators.lookup import lookup
    from keyshelf.sources.catalog import keyed_table

    keys = valid_changes(changes_of(spark, folder)).select("id", "name")
    return lookup(keyed_table(spark, folder), keys)


__all__ = [
    "ROW_COLUMNS", "batch_report", "before_images", "change_deliveries", "changes_per_operation",
    "latest_changes", "quarantined_changes", "same_version_conflicts", "snapshot_changes",
    "split_valid_changes", "stale_changes", "table_as_of",
]
