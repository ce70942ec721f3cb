"""Jobs that follow single keys and columns of ``emp`` through the change log:
updates of some columns only, and the versions every key went through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyshelf.functions.changes import PAYLOAD, valid_changes
from keyshelf.operators.maintain import _merge
from keyshelf.operators.table import KeyedTable
from keyshelf.plans.changelog import CHANGE_RULES_SQL
from keyshelf.sources.catalog import keyed_table, store_table, working_copy

# ---------------------------------------------------------------- updates of some columns
PATCHED_TABLE_SQL = "WITH " + CHANGE_RULES_SQL + """,
counting AS (
  SELECT v.* FROM valid_change v LEFT JOIN emp e USING (id, name)
  WHERE v.op = 'UPSERT' AND (e.id IS NULL OR v.version >= e.version)
),
patch AS (
  SELECT id, name, """ + ", ".join(
    f"first({c} ORDER BY version DESC, change_seq DESC) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in PAYLOAD) + """,
    max(version) AS version, first(changed_at ORDER BY version DESC, change_seq DESC) AS updated_at
  FROM counting GROUP BY id, name
)
SELECT id, name, """ + ", ".join(f"coalesce(p.{c}, e.{c}) AS {c}" for c in PAYLOAD) + """,
  coalesce(p.version, e.version) AS version, coalesce(p.updated_at, e.updated_at) AS updated_at
FROM emp e FULL OUTER JOIN patch p USING (id, name)
"""


def patch_columns(table: KeyedTable, changes: DataFrame) -> KeyedTable:
    """Set only the columns that updates carry, each from the latest update that gives it.

    Null means that an update doesn't give the column.  Deletes are ignored,
    and so are updates below the stored version of their key.  Only ranges in
    which a row then differs are rewritten, so a second run changes nothing.
    """
    updates = table.route(valid_changes(changes).where("op = 'UPSERT'"))
    touched = sorted(r[0] for r in updates.select("range_id").distinct().collect())
    stored = table.read(ranges=touched).select(*table.key, F.struct(*PAYLOAD, "version").alias("was"))
    counting = updates.join(stored, table.key, "left").where("was is null or version >= was.version")
    order = F.struct("version", "change_seq")
    latest = counting.groupBy(*table.key).agg(
        F.any_value("was").alias("was"), F.max_by(F.struct("version", F.col("changed_at").alias("updated_at")), order).alias("top"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in PAYLOAD])
    rows = latest.select(*table.key, *[F.coalesce(c, F.col("was")[c]).alias(c) for c in PAYLOAD], "top.*",
                         F.lit("UPSERT").alias("op"), F.lit(None).cast("bigint").alias("change_seq"))
    return _merge(table, rows, versioned=False)


def patched_emp(spark: SparkSession, folder: str) -> DataFrame:
    """``emp`` with the columns that updates carry set, and all others as stored."""
    return patch_columns(working_copy(keyed_table(spark, folder), remember=False), store_table(spark, folder, "emp_changes")).read()


# ---------------------------------------------------------------- versions of a key
VERSION_HISTORY_SQL = "WITH " + CHANGE_RULES_SQL + """,
state AS (
  SELECT v.id, v.name, v.version, v.op = 'DELETE' AS deleted, v.descr, v.dept, v.salary, v.hired, v.tags, v.changed_at AS valid_from, v.change_seq
  FROM valid_change v LEFT JOIN emp e USING (id, name) WHERE e.id IS NULL OR v.version >= e.version
  UNION ALL
  SELECT id, name, version, false, descr, dept, salary, hired, tags, updated_at, NULL FROM emp
),
one AS (SELECT * FROM state QUALIFY row_number() OVER (PARTITION BY id, name, version ORDER BY change_seq DESC NULLS LAST) = 1)
SELECT id, name, version, lead(version) OVER (PARTITION BY id, name ORDER BY version NULLS FIRST) AS next_version, deleted,
""" + ", ".join(f"CASE WHEN NOT deleted THEN {c} END AS {c}" for c in PAYLOAD) + """, valid_from
FROM one
"""

# Neighbouring versions of a key that one task orders; a key with more is spread over several.
STRETCH = 4096


def version_history(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per key and version that the key went through, with the version that followed.

    A changed key's versions are ordered in stretches of the number range, and
    the first version of each stretch follows the last one before it, so a key
    that holds much of the log doesn't fall to a single task.
    """
    key = ["id", "name"]
    stored = rows.select(*key, F.lit(True).alias("known"), F.col("version").alias("stored_version"))
    states = valid_changes(changes).join(stored, key, "left").where("known is null or version >= stored_version").select(
        *key, "version", (F.col("op") == "DELETE").alias("deleted"), *PAYLOAD, F.col("changed_at").alias("valid_from"), "change_seq")
    own = rows.select(*key, "version", F.lit(False).alias("deleted"), *PAYLOAD, F.col("updated_at").alias("valid_from"), F.lit(None).cast("bigint").alias("change_seq"))
    values = ["deleted", *PAYLOAD, "valid_from"]
    one = states.unionByName(own).groupBy(*key, "version").agg(F.max_by(F.struct(*values), F.struct("change_seq")).alias("state"))
    one = one.withColumn("stretch", F.floor(F.col("version") / STRETCH))
    within = Window.partitionBy(*key, "stretch").orderBy("version")
    first = one.groupBy(*key, "stretch").agg(F.min("version").alias("version"))
    following = first.select(*key, F.col("stretch").alias("of"), F.lead("version").over(Window.partitionBy(*key).orderBy("stretch")).alias("after"))
    following = following.select(F.col("id").alias("i"), F.col("name").alias("n"), "of", "after").where("after is not null")
    one = one.withColumn("next_version", F.lead("version").over(within)).join(
        following, (F.col("id") == F.col("i")) & (F.col("name") == F.col("n")) & F.col("stretch").eqNullSafe(F.col("of")), "left")
    return one.select(*key, "version", F.coalesce("next_version", "after").alias("next_version"), "state.deleted",
                      *[F.when(~F.col("state.deleted"), F.col(f"state.{c}")).alias(c) for c in PAYLOAD], "state.valid_from")


def emp_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version that each key of ``emp`` went through, deletes included."""
    return version_history(store_table(spark, folder, "emp"), store_table(spark, folder, "emp_changes"))
