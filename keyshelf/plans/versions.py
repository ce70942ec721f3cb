"""Jobs on several versions of the keyed table ``emp``: writers side by side,
clean-up of old versions, a table committed together with its view, and a
delivery batch taken back."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf.functions.changes import ROW_COLUMNS, dated_changes, first_deliveries, invalid_reason, merge_winners, norm_op, valid_changes, winner_rows, winners
from keyshelf.operators.lookup import distinct_keys, lookup
from keyshelf.operators.maintain import _merge, apply_versioned, delete_keys
from keyshelf.operators.table import ConflictError, KeyedTable
from keyshelf.operators.versions import expire_versions, open_group, publish
from keyshelf.operators.views import create_view, refresh_view
from keyshelf.plans.changelog import CHANGE_RULES_SQL
from keyshelf.plans.views import BY, INCLUDE, WHERE
from keyshelf.session import fresh_path, keep
from keyshelf.sources.catalog import keyed_table, store_table, working_copy

log = logging.getLogger(__name__)

# emp after the changes that arrived before each of two dates; "applied" has them all.
DATED_TABLES_SQL = "WITH " + CHANGE_RULES_SQL + "".join(f""",
{name}_winner AS (
  SELECT * FROM valid_change JOIN (SELECT change_seq, min(loaded_at) AS arrived_at FROM emp_changes GROUP BY change_seq) USING (change_seq)
  WHERE arrived_at < TIMESTAMPTZ '{date} 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY id, name ORDER BY version DESC, change_seq DESC) = 1
),
{name} AS (
  SELECT e.* FROM emp e LEFT JOIN {name}_winner w USING (id, name) WHERE w.id IS NULL OR e.version IS NULL OR w.version < e.version
  UNION ALL
  SELECT w.id, w.name, w.descr, w.dept, w.salary, w.hired, w.tags, w.version, w.changed_at AS updated_at
  FROM {name}_winner w LEFT JOIN emp e USING (id, name) WHERE w.op = 'UPSERT' AND (e.id IS NULL OR w.version >= e.version)
)""" for name, date in (("in_april", "2026-04-01"), ("in_july", "2026-07-01")))

APRIL, JULY = (dt.datetime(2026, month, 1, tzinfo=dt.timezone.utc) for month in (4, 7))


def _winners_between(changes: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """The winning change per key among those that arrived from ``start`` on and before ``end``; None is open."""
    arrived = F.col("arrived_at")
    return winner_rows(winners(changes.where(
        (F.lit(True) if start is None else F.coalesce(arrived >= F.lit(start), F.lit(True))) & (F.lit(True) if end is None else arrived < F.lit(end)))))


# ---------------------------------------------------------------- writers side by side
CONCURRENT_WRITES_SQL = "WITH " + CHANGE_RULES_SQL + """,
second_range AS (  -- rows of the range that starts at (3, 'ha'), before and after the changes
  SELECT 'old' AS side, * FROM emp WHERE (id > 3 OR id = 3 AND name >= 'ha') AND (id < 7 OR id = 7 AND name < 'qf')
  UNION ALL
  SELECT 'new', * FROM applied WHERE (id > 3 OR id = 3 AND name >= 'ha') AND (id < 7 OR id = 7 AND name < 'qf')
)
SELECT * FROM applied WHERE NOT (id = 3 AND name = 'ha' AND NOT EXISTS (
  SELECT id, name, descr, dept, salary, hired, tags, version, updated_at FROM second_range
  GROUP BY ALL HAVING count(*) = 1))
"""


def emp_after_concurrent_writes(spark: SparkSession, folder: str) -> DataFrame:
    """``emp`` after three writers who opened it together: the changes of even ranges, those of odd ranges, and a delete.

    The delete falls in an odd range, so it is refused if the second writer altered a row there.
    """
    table = working_copy(keyed_table(spark, folder), remember=False)
    changes = keep(table.route(winner_rows(winners(valid_changes(store_table(spark, folder, "emp_changes"))))))
    border = spark.createDataFrame([(3, "ha")], "id bigint, name string")
    writers = {
        "even ranges": lambda: apply_versioned(table, changes.where("range_id % 2 = 0").drop("range_id")),
        "odd ranges": lambda: apply_versioned(table, changes.where("range_id % 2 = 1").drop("range_id")),
        "delete": lambda: delete_keys(table, border),
    }
    for name, write in writers.items():
        try:
            write()
        except ConflictError as clash:
            log.warning("writer '%s' refused: %s", name, clash)
    return KeyedTable.open(spark, table.root, table.name).read()


# ---------------------------------------------------------------- clean-up
KEPT_VERSIONS_SQL = DATED_TABLES_SQL + """
SELECT 3::INTEGER AS table_version, * FROM in_july UNION ALL SELECT 4, * FROM applied
"""


def kept_emp_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the two newest of four versions of ``emp``, read after a clean-up that keeps those two."""
    table = working_copy(keyed_table(spark, folder))
    changes = keep(dated_changes(store_table(spark, folder, "emp_changes")))
    # The table remembers what was applied, so each version only takes what arrived since the one before.
    for start, end in ((None, APRIL), (APRIL, JULY), (JULY, None)):
        table = apply_versioned(table, _winners_between(changes, start, end))
    expire_versions(table, keep=2)
    third, fourth = (KeyedTable.open(spark, table.root, table.name, v).read().select(F.lit(v).alias("table_version"), "*") for v in (3, 4))
    return third.unionByName(fourth)


# ---------------------------------------------------------------- table and view in one commit
COMMITTED_DEPTS_SQL = DATED_TABLES_SQL + """
SELECT commit_no, dept, count(*) AS n_emp, count(salary) AS n_view, sum(salary)::DECIMAL(22,2) AS total_salary
FROM (SELECT 1::INTEGER AS commit_no, * FROM emp UNION ALL SELECT 2, * FROM in_april UNION ALL SELECT 3, * FROM applied)
GROUP BY commit_no, dept
"""


def update_with_view(spark: SparkSession, root: str, group: str, commit: int, changes: DataFrame) -> int:
    """Apply one winning change per key to the table of a group and to its view, and show both in the next commit."""
    now = open_group(spark, root, group, commit)
    table, view = now["table"], now["view"]
    changes = keep(table.route(changes))
    changed = apply_versioned(table, changes)
    keys = changes.select(*table.key)
    refreshed = refresh_view(view, lookup(table, keys), lookup(changed, keys))
    return publish(spark, root, group, {"table": changed, "view": refreshed}, after=commit)


def depts_per_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per department of ``emp`` and of its view, read at each of three joint commits."""
    table, root = working_copy(keyed_table(spark, folder)), fresh_path(spark, "groups")
    view = create_view(table, fresh_path(spark, "views", "emp_by_dept"), BY, INCLUDE, WHERE)
    changes = keep(dated_changes(store_table(spark, folder, "emp_changes")))
    commit = publish(spark, root, "emp", {"table": table, "view": view}, after=0)
    for start, end in ((None, APRIL), (APRIL, None)):
        commit = update_with_view(spark, root, "emp", commit, _winners_between(changes, start, end))
    read = []
    for no in range(1, commit + 1):
        seen = open_group(spark, root, "emp", no)
        n_emp = seen["table"].read(columns=["dept"]).groupBy("dept").agg(F.count("*").alias("n_emp"))
        in_view = seen["view"].read().groupBy(F.col("dept").alias("of")).agg(F.count("*").alias("n_view"), F.sum("salary").alias("total_salary"))
        read.append(n_emp.join(in_view, F.col("dept").eqNullSafe(F.col("of")), "left").select(
            F.lit(no).alias("commit_no"), "dept", "n_emp", F.coalesce("n_view", F.lit(0)).alias("n_view"), "total_salary"))
    return read[0].unionByName(read[1]).unionByName(read[2])


# ---------------------------------------------------------------- a batch taken back
WITHOUT_BATCH_SQL = "WITH " + CHANGE_RULES_SQL.replace("SELECT * FROM emp_changes\n", "SELECT * FROM emp_changes WHERE batch_id <> 1\n") + """
SELECT * FROM applied
"""


def revert_batch(table: KeyedTable, before: KeyedTable, changes: DataFrame, batch_id: int) -> KeyedTable:
    """Take a delivery batch out of a table that all ``changes`` were applied to, as if it had never arrived.

    ``before`` is the table without any of the changes.  Only keys of the
    batch are worked out again, from their own changes, and only ranges in
    which a row then differs are rewritten.  ``table`` must keep no trace of
    applied changes beside its rows (see ``working_copy``).
    """
    if table.hidden:
        raise ValueError("the table remembers applied changes; revert on a copy that does not")
    key = table.key
    own = F.col("batch_id") == batch_id
    faulty = changes.where(own).select("change_seq").distinct()
    keys = keep(distinct_keys(changes.join(faulty, "change_seq", "left_semi"), key))
    seqs = changes.join(keys, key, "left_semi").select("change_seq").distinct()
    rest = first_deliveries(changes.where(~own).join(seqs, "change_seq", "left_semi")).join(keys, key, "left_semi")
    valid = rest.where(invalid_reason().isNull()).withColumn("op", norm_op())
    now = merge_winners(lookup(before, keys), winner_rows(winners(valid))).withColumn("op", F.lit("UPSERT"))
    rows = keys.join(now, key, "left").withColumns({"op": F.coalesce("op", F.lit("DELETE")), "change_seq": F.lit(None).cast("bigint")})
    return _merge(table, rows.select(*ROW_COLUMNS, "op", "change_seq"), versioned=False)


def emp_without_batch(spark: SparkSession, folder: str, batch_id: int = 1) -> DataFrame:
    """``emp`` after the whole change log, with one delivery batch taken back."""
    before = keyed_table(spark, folder)
    changes = store_table(spark, folder, "emp_changes")
    table = apply_versioned(working_copy(before, remember=False), winner_rows(winners(valid_changes(changes))))
    return revert_batch(table, before, changes, batch_id).read()
