"""Rules of the change log.

A change log row says: at ``changed_at`` the source set key ``(id, name)``
to the given values (``UPSERT``) or removed it (``DELETE``), as ``version``.
Rows are delivered in batches; a change (one ``change_seq``) may be
delivered more than once, as an exact copy or re-sent in a later batch.

* A change counts once, as delivered in its smallest ``batch_id``.
* It is valid when its op, trimmed and upper-cased, is UPSERT or DELETE, id
  and version are set and name is non-empty (the store treats '' as null).
* Per key, the winner is the valid change with the greatest
  ``(version, change_seq)``; arrival order does not matter.
* The winner takes effect when the table lacks the key or its stored
  version is not above the winner's; a stored row without a version stays.
  An UPSERT replaces the whole row
  (``updated_at = changed_at``), a DELETE removes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Payload columns an UPSERT writes into the row.
PAYLOAD = ["descr", "dept", "salary", "hired", "tags"]
# Columns of a stored row, in table order.
ROW_COLUMNS = ["id", "name", *PAYLOAD, "version", "updated_at"]


def strip(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def norm_op(col: str | Column = "op") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(strip(c))


def invalid_reason() -> Column:
    """The first rule a (first-delivered) change breaks, or null when it is valid."""
    op = norm_op()
    return (
        F.when(op.isNull() | ~op.isin("UPSERT", "DELETE"), F.lit("bad_op"))
        .when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("name").isNull() | (F.col("name") == ""), F.lit("null_name"))
        .when(F.col("version").isNull(), F.lit("null_version"))
    )


def is_valid() -> Column:
    return invalid_reason().isNull()


def first_deliveries(changes: DataFrame, *totals: Column) -> DataFrame:
    """One row per change_seq: the delivery with the smallest batch_id.

    Rows equal in (batch_id, change_seq) are copies, so picking by batch_id is
    deterministic.  The aggregation combines map-side before the shuffle on
    change_seq, so repeated deliveries cost little network.  ``totals`` are
    further aggregates over all deliveries of a change, added as columns.
    """
    cols = [c for c in changes.columns if c != "change_seq"]
    picked = changes.groupBy("change_seq").agg(
        F.min_by(F.struct(*cols), F.col("batch_id")).alias("_first"), *totals
    )
    return picked.select("change_seq", *[F.col("_first." + c).alias(c) for c in cols], *picked.columns[2:])


def valid_changes(changes: DataFrame) -> DataFrame:
    """First deliveries that pass validation, with ``op`` normalized."""
    first = first_deliveries(changes)
    return first.where(is_valid()).withColumn("op", norm_op())


def dated_changes(changes: DataFrame) -> DataFrame:
    """``valid_changes`` with ``arrived_at``, the earliest time any delivery of the change was loaded."""
    first = first_deliveries(changes.where(F.col("change_seq").isNotNull()), F.min("loaded_at").alias("arrived_at"))
    return first.where(is_valid()).withColumn("op", norm_op())


def even_runs(sizes: Sequence[tuple], most: int) -> list[tuple]:
    """First and last of each run when ordered ``(unit, rows)`` pairs are cut into at most ``most`` runs of about equal rows."""
    total, before, runs = sum(n for _, n in sizes), 0, {}
    for unit, n in sizes:
        # A unit belongs to the run that its middle row falls in.
        runs.setdefault(int((before + n / 2) * most / total), []).append(unit)
        before += n
    return [(units[0], units[-1]) for units in runs.values()]


def winners(valid: DataFrame, count_col: str | None = None) -> DataFrame:
    """The winning change per key: greatest (version, change_seq).

    ``max_by`` aggregates partially on each map task, so a key with many
    changes (a hot key) sends one partial result per task, not all its rows.
    """
    cols = [c for c in valid.columns if c not in ("id", "name")]
    aggs = [F.max_by(F.struct(*cols), F.struct("version", "change_seq")).alias("_w")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    w = valid.groupBy("id", "name").agg(*aggs)
    out = [F.col("id"), F.col("name")] + [F.col("_w." + c).alias(c) for c in cols]
    if count_col:
        out.append(F.col(count_col))
    return w.select(*out)


def winner_rows(win: DataFrame) -> DataFrame:
    """Winning changes shaped as stored rows, plus ``op`` and ``change_seq``."""
    return win.select(
        "id", "name", *PAYLOAD, "version",
        F.col("changed_at").alias("updated_at"), "op", "change_seq",
    )


def merge_winners(base: DataFrame, win_rows: DataFrame, respect_version: bool = True) -> DataFrame:
    """Apply winning changes (shaped by ``winner_rows``) to stored rows.

    Both sides are unioned and reduced per key in one shuffle: the stored row
    ranks below a change of equal version, so ``max_by`` over
    ``(version, source)`` picks exactly the row that survives.  Without
    ``respect_version`` a change always replaces the stored row.
    """
    stored = base.select(*ROW_COLUMNS).withColumn("op", F.lit("UPSERT")).withColumn("_src", F.lit(0))
    changed = win_rows.select(*ROW_COLUMNS, "op").withColumn("_src", F.lit(1))
    both = stored.unionByName(changed)
    above_all = F.coalesce("version", F.lit(2 ** 63 - 1))  # stored rows without a version stay
    rank = F.struct(above_all, "_src") if respect_version else F.struct("_src")
    payload = [c for c in ROW_COLUMNS if c not in ("id", "name")] + ["op"]
    merged = both.groupBy("id", "name").agg(F.max_by(F.struct(*payload), rank).alias("_r"))
    return merged.where(F.col("_r.op") != "DELETE").select(
        "id", "name", *[F.col("_r." + c).alias(c) for c in ROW_COLUMNS[2:]]
    )


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after the whole change log, as a DataFrame (no layout)."""
    return merge_winners(base, winner_rows(winners(valid_changes(changes))))
