"""Materialized views that stand in for secondary indexes.

A view is a filtered projection of a keyed base table, stored as a keyed
table of its own under the key ``by + base key`` (so ``by`` may repeat and be
null) and carrying the base key, which makes it a covering index for the
included columns.  Its definition is stored in its descriptor.

* ``create_view`` builds or fully rebuilds it (a new descriptor version that
  lists only the new files).
* ``refresh_view`` applies base changes without a rebuild: the view rows of
  changed base keys are found from their *old* ``by`` values (read from the
  base before it is rewritten), so only view ranges holding an affected row
  are rewritten.
* ``lookup_via`` answers lookups by ``by`` values through the view and joins
  back to the base only for columns the view lacks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyshelf.operators.lookup import distinct_keys, lookup, prefix_ranges
from keyshelf.operators.ranges import choose_splits
from keyshelf.operators.table import CHANGE, NEW, REMOVED, KeyedTable, create_table
from keyshelf.session import keep


def view_rows(base_rows: DataFrame, by: Sequence[str], base_key: Sequence[str], include: Sequence[str],
              where: str | Column | None) -> DataFrame:
    rows = base_rows if where is None else base_rows.where(where)
    cols = list(dict.fromkeys([*by, *base_key, *include]))
    return rows.select(*cols)


def create_view(base: KeyedTable, root: str, by: Sequence[str], include: Sequence[str] = (),
                where: str | None = None, n_splits: int | None = None, name: str = "main") -> KeyedTable:
    """Build (or fully rebuild) a view of ``base`` keyed by ``by`` then the base key."""
    by, include = list(by), list(include)
    rows = view_rows(base.read(), by, base.key, include, where)
    key = [*by, *base.key]
    splits = choose_splits(rows, key, n_splits)
    definition = {"base_key": base.key, "by": by, "include": include, "where": where}
    return create_table(rows, root, key, splits, name=name, check=False, extra={"view": definition})


def refresh_view(view: KeyedTable, old_rows: DataFrame, new_rows: DataFrame) -> KeyedTable:
    """Bring a view up to date with changed base rows.

    ``old_rows`` are the stored base rows of every changed key as they were
    before the change (any columns including the view's ``by`` and the base
    key); ``new_rows`` are the rows of those keys after the change (deleted
    keys absent).  Only view ranges in which a row leaves, enters or gets
    another value are rewritten.
    """
    d = view.desc["view"]
    by, base_key, include, where = d["by"], d["base_key"], d["include"], d["where"]
    vkey = view.key
    cols = view.schema.fieldNames()
    entering = keep(view_rows(new_rows, by, base_key, include, where).select(*cols))
    held = view.route(old_rows.select(*vkey).unionByName(entering.select(*vkey))).select("range_id").distinct()
    changed_keys = old_rows.select(*base_key).unionByName(new_rows.select(*base_key))
    stored = view.read(ranges=[r[0] for r in held.collect()]).join(changed_keys, base_key, "left_semi").select(*cols)
    # How many more of each row enter than are stored; rows that stay as they are cancel out.
    both = stored.withColumn("_more", F.lit(-1)).unionByName(entering.withColumn("_more", F.lit(1)))
    more = both.groupBy(*cols).agg(F.sum("_more").cast("int").alias("_more")).where("_more != 0")
    change = F.when(F.col("_more") < 0, REMOVED).otherwise(NEW)
    changes = keep(view.route(more.select(*cols, F.explode(F.array_repeat(change, F.abs("_more"))).alias(CHANGE))))
    touched = sorted(r[0] for r in changes.select("range_id").distinct().collect())
    if not touched:
        return view._commit()
    return view.change_ranges(changes, touched)


def lookup_via(view: KeyedTable, base: KeyedTable, values: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Base rows whose view ``by`` columns equal one of ``values``, through the view.

    Only the view ranges the values fall in are read.  Columns the view
    holds come from it; the others are read from the base ranges of the
    found keys, with the base key and those columns only.
    """
    d = view.desc["view"]
    by, base_key = d["by"], d["base_key"]
    columns = list(columns or [f.name for f in base.schema.fields])
    vals = distinct_keys(values, by)
    hits = view.read(ranges=prefix_ranges(view, vals, len(by))).join(vals, by, "left_semi")
    have = [c for c in view.schema.fieldNames()]
    missing = [c for c in columns if c not in have]
    if not missing:
        return hits.select(*columns)
    back = lookup(base, hits.select(*base_key))
    back = back.select(*base_key, *missing)
    return hits.join(back, base_key).select(*columns)
