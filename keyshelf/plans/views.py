"""Jobs on the materialized view EMP_BY_DEPT: ``emp`` rows with a salary,
keyed by dept then (id, name), standing in for a secondary index on dept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keyshelf.functions.changes import apply_changes, valid_changes, winner_rows, winners
from keyshelf.operators.lookup import lookup
from keyshelf.operators.maintain import apply_versioned
from keyshelf.operators.totals import create_totals, refresh_totals
from keyshelf.operators.views import create_view, lookup_via, refresh_view
from keyshelf.plans.changelog import CHANGE_RULES_SQL, diff_rows, split_valid_changes
from keyshelf.session import fresh_path, keep, workspace
from keyshelf.sources.catalog import keyed_table, store_table, working_copy

# The view definition: by dept, carrying salary, for rows whose salary is set.
BY = ["dept"]
INCLUDE = ["salary"]
WHERE = "salary IS NOT NULL"

DEPT_VIEW_SQL = "SELECT dept, id, name, salary FROM emp WHERE salary IS NOT NULL"


def build_dept_view(spark: SparkSession, folder: str, root: str | None = None):
    base = keyed_table(spark, folder)
    return base, create_view(base, root or fresh_path(spark, "views", "emp_by_dept"), BY, INCLUDE, WHERE)


def dept_view(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dept view of ``emp`` and return its rows."""
    _, view = build_dept_view(spark, folder)
    return view.read()


def rebuilt_dept_view(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the dept view at its fixed place, replacing every earlier row."""
    _, view = build_dept_view(spark, folder, workspace(spark, "views", "EMP_BY_DEPT"))
    return view.read()


REFRESHED_DEPT_VIEW_SQL = "WITH " + CHANGE_RULES_SQL + """
SELECT dept, id, name, salary FROM applied WHERE salary IS NOT NULL
"""


def refreshed_dept_view(spark: SparkSession, folder: str) -> DataFrame:
    """The dept view after the change log, refreshed in place of a rebuild.

    The old rows of changed keys (with their old dept) are read from the
    base before the base is rewritten; the new rows after.
    """
    base, view = build_dept_view(spark, folder)
    base = working_copy(base)
    valid = split_valid_changes(store_table(spark, folder, "emp_changes"), fresh_path(spark, "quarantine", "changes"))
    changes = keep(base.route(winner_rows(winners(valid))))
    keys = changes.select(*base.key)
    old_rows = keep(lookup(base, keys).select(*BY, *base.key, *INCLUDE))
    new_rows = lookup(apply_versioned(base, changes), keys)
    return refresh_view(view, old_rows, new_rows).read()


VIEW_LOOKUP_VALUES = ["D03", "D11", "d03", " D11"]
DEPT_LOOKUP_VALUES = ["D05", "D17", "D99"]

VIEW_LOOKUP_SQL = "SELECT * FROM emp WHERE salary IS NOT NULL AND dept IN ('D03', 'D11', 'd03', ' D11')"
DEPT_LOOKUP_SQL = "SELECT * FROM emp WHERE salary IS NOT NULL AND dept IN ('D05', 'D17', 'D99')"


def emp_by_dept_values(spark: SparkSession, folder: str, values=None) -> DataFrame:
    """Full ``emp`` rows for dept values, found through the dept view."""
    base, view = build_dept_view(spark, folder)
    vals = spark.createDataFrame([(v,) for v in (values or VIEW_LOOKUP_VALUES)],
                                 StructType([StructField("dept", StringType())]))
    return lookup_via(view, base, vals)


def emp_by_listed_depts(spark: SparkSession, folder: str) -> DataFrame:
    return emp_by_dept_values(spark, folder, DEPT_LOOKUP_VALUES)


VIEW_DRIFT_SQL = "WITH " + CHANGE_RULES_SQL + """,
sv AS (SELECT dept, id, name, salary FROM emp WHERE salary IS NOT NULL),
rv AS (SELECT dept, id, name, salary FROM applied WHERE salary IS NOT NULL)
SELECT coalesce(sv.id, rv.id) AS id, coalesce(sv.name, rv.name) AS name,
  CASE WHEN sv.id IS NULL THEN 'missing' WHEN rv.id IS NULL THEN 'orphan' ELSE 'stale' END AS issue,
  sv.dept, sv.salary
FROM sv FULL OUTER JOIN rv ON sv.id = rv.id AND sv.name = rv.name
WHERE sv.id IS NULL OR rv.id IS NULL OR sv.dept IS DISTINCT FROM rv.dept OR sv.salary IS DISTINCT FROM rv.salary
"""


def dept_view_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, orphaned and stale rows of the stored dept view against the
    view the changed base requires."""
    base, view = build_dept_view(spark, folder)
    stored = view.read()
    emp = store_table(spark, folder, "emp")
    required = apply_changes(emp, store_table(spark, folder, "emp_changes")) \
        .where(WHERE).select("dept", "id", "name", "salary")
    d = diff_rows(stored, required)
    issue = F.when(F.col("change") == "inserted", "missing").when(F.col("change") == "deleted", "orphan") \
        .otherwise("stale")
    return d.join(stored, ["id", "name"], "left").select(
        "id", "name", issue.alias("issue"), "dept", "salary")


DEPT_TOTALS_SQL = "WITH " + CHANGE_RULES_SQL + """
SELECT dept, count(*) AS n_emp, sum(salary)::DECIMAL(22,2) AS total_salary, max(salary) AS max_salary FROM applied GROUP BY dept
"""


def refreshed_dept_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount and salary figures per department, kept current from the change log without a rebuild."""
    base = working_copy(keyed_table(spark, folder))
    totals = create_totals(base, fresh_path(spark, "views", "dept_totals"), "dept", "salary")
    changes = keep(base.route(winner_rows(winners(valid_changes(store_table(spark, folder, "emp_changes"))))))
    changed = apply_versioned(base, changes)
    keys = changes.select(*base.key)
    view = refresh_totals(totals, lookup(base, keys), lookup(changed, keys), changed)
    return view.read().select("dept", F.col("n_rows").alias("n_emp"), F.col("total").alias("total_salary"), F.col("greatest").alias("max_salary"))
