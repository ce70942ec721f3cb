"""Changing a keyed table: upserts, versioned change application and deletes.

A change rewrites only the ranges in which a row is added, removed or given
other values.  Their new rows are written as a new generation of the range
folders and committed as a new descriptor version; other ranges keep their
files, so writers of different ranges never disturb each other.  Ranges a change
leaves empty drop out of the layout.

Versioned application remembers, per changed key, the ``(version,
change_seq)`` of the change that last took effect, deleted keys included
(as hidden tombstones).  A change takes effect when its ``(version,
change_seq)`` is above the remembered one, or, for a key no change has
touched yet, when its version is not below the stored row's.  A stored row
without a version is never changed by version.  The rule is
order-independent, so applying a log in one run, batch by batch, or again
after a restart gives the same table, and re-applying a batch changes
nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshelf.operators.lookup import distinct_keys
from keyshelf.operators.table import CHANGE, NEW, REMOVED, KeyedTable
from keyshelf.session import keep

def touched_ranges(table: KeyedTable, keys: DataFrame) -> list[int]:
    """Range ids (in or outside the current layout) holding any of the keys."""
    return sorted(r[0] for r in table.route(keys.select(*table.key)).select("range_id").distinct().collect())


def _effective(table: KeyedTable, routed: DataFrame, stored: DataFrame, versioned: bool) -> DataFrame:
    """The changes that alter a stored row, add one or remove one.

    In a table that remembers applied changes, a versioned change also alters
    what is remembered, even where the row's values stay the same.
    """
    key = table.key
    payload = [c for c in table.schema.fieldNames() if c not in key]
    state = "_seq" in table.hidden
    # Where versions alone decide, the other values of stored rows need not be read.
    read = ["version"] if versioned and state else payload
    seq = F.col("_seq") if state else F.lit(None).cast("bigint")
    live = ~F.coalesce("_deleted", F.lit(False)) if state else F.lit(True)
    was = stored.select(F.struct(*key).alias("was_key"), F.struct(*read).alias("was"), seq.alias("was_seq"), live.alias("was_live"))
    both = routed.join(was, reduce(and_, [F.col("was_key")[k].eqNullSafe(routed[k]) for k in key]), "left")
    new = F.col("was").isNull()
    if versioned:
        stands = F.col("was")["version"]
        later = F.col("was_seq").isNull() | (F.col("change_seq") > F.col("was_seq"))
        both = both.where(new | (F.col("version") > stands) | ((F.col("version") == stands) & later))
    if not (versioned and state):
        present = ~new & F.col("was_live")
        same = present & F.col("was").eqNullSafe(F.struct(*payload))
        both = both.where(F.when(F.col("op") == "DELETE", present).otherwise(~same))
    return both.drop("was_key", "was", "was_seq", "was_live")


def _merge(table: KeyedTable, changes: DataFrame, versioned: bool, extra: dict | None = None) -> KeyedTable:
    """Apply change rows (table columns plus ``op`` and ``change_seq``), one for each key.

    Only ranges in which a row really changes are rewritten.
    """
    # Routed and kept once, so the upstream reduction of the log is not run again.
    routed = changes if "range_id" in changes.columns else keep(table.route(changes))
    touched = sorted(r[0] for r in routed.select("range_id").distinct().collect())
    effective = keep(_effective(table, routed, table.read(ranges=touched, with_state=True), versioned))
    altered = sorted(r[0] for r in effective.select("range_id").distinct().collect())
    if not altered:
        return table._commit(**(extra or {}))
    deleted = F.col("op") == "DELETE"
    if "_seq" in table.hidden:
        # A delete by version is remembered; one without a version just removes the row.
        stays = ~deleted | F.col("version").isNotNull()
        effective = effective.withColumns({"_seq": F.col("change_seq"), "_deleted": deleted})
    else:
        stays = ~deleted
    changes = effective.withColumn(CHANGE, F.when(stays, NEW).otherwise(REMOVED))
    return table.change_ranges(changes, altered, **(extra or {}))


def apply_versioned(table: KeyedTable, winners: DataFrame, extra: dict | None = None) -> KeyedTable:
    """Apply one winning change per key (``winner_rows`` shape) under the version rule.

    Changes that carry their ``range_id`` in this table are read several times
    as they are, so they should be kept; others are routed and kept here.
    ``extra`` descriptor fields (such as a progress marker) are committed in
    the same descriptor version as the data, so both become visible together.
    """
    return _merge(table, winners, versioned=True, extra=extra)


def upsert(table: KeyedTable, rows: DataFrame) -> KeyedTable:
    """Insert new keys and replace the rows of existing keys, whatever their version.

    ``rows`` holds at most one row per key, with the table's columns.
    Upserting the same rows again gives the same table.
    """
    changes = rows.withColumn("op", F.lit("UPSERT")).withColumn("change_seq", F.lit(None).cast("bigint"))
    return _merge(table, changes, versioned=False)


def upsert_ranked(table: KeyedTable, rows: DataFrame, rank: list[str], extra: dict | None = None) -> KeyedTable:
    """Insert or replace rows by key, keeping per key the row with the greatest
    ``rank`` columns (stored and new rows compete alike).

    ``rank`` columns are table columns, so the ordering survives across
    calls: applying rows out of order, or twice, gives the same table.
    """
    key = table.key
    cols = [f.name for f in table.schema.fields]
    body = [c for c in cols if c not in key]
    touched = touched_ranges(table, rows)
    if not touched:
        return table._commit(**(extra or {}))
    stored = table.read(ranges=touched, with_range_id=True).select(*key, "range_id", *body)
    new = table.route(rows.select(*cols)).select(*key, "range_id", *body)
    merged = (
        stored.unionByName(new)
        .groupBy(*key, "range_id")
        .agg(F.max_by(F.struct(*body), F.struct(*rank)).alias("_r"))
        .select(*key, "range_id", *[F.col("_r." + c).alias(c) for c in body])
    )
    return table.replace_ranges(merged, touched, **(extra or {}))


def delete_keys(table: KeyedTable, keys: DataFrame) -> KeyedTable:
    """Remove every row whose full key is in ``keys`` (matched by column name).

    Keys with a null field and keys without a row delete nothing.  Only the
    ranges that held a deleted row are rewritten; a range left without rows
    drops out of the layout.
    """
    gone = distinct_keys(keys, table.key)
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema.fields if f.name not in table.key]
    return _merge(table, gone.select(*table.key, *rest, F.lit("DELETE").alias("op"), F.lit(None).cast("bigint").alias("change_seq")), versioned=False)
