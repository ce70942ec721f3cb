"""Materialized totals: per value of a column the rows, and the sum and maximum of a number.

The view is a keyed table with one row per value, null included.  A refresh
adds and takes back what the changed base rows contributed.  Only where the
greatest number of a value leaves is the next one looked up in the base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshelf.operators.maintain import _merge
from keyshelf.operators.ranges import choose_splits
from keyshelf.operators.table import KeyedTable, create_table


def _totals(rows: DataFrame, by: str, number: str) -> DataFrame:
    return rows.groupBy(by).agg(F.count("*").alias("n_rows"), F.count(number).alias("n_given"), F.sum(number).alias("total"), F.max(number).alias("greatest"))


def create_totals(base: KeyedTable, root: str, by: str, number: str, name: str = "main") -> KeyedTable:
    """Build the totals of ``number`` per value of ``by``: ``n_rows``, ``n_given``, ``total`` and ``greatest``."""
    rows = _totals(base.read(columns=[by, number]), by, number)
    return create_table(rows, root, [by], choose_splits(rows, [by], None), name=name, check=False, extra={"totals": {"by": by, "number": number}})


def refresh_totals(view: KeyedTable, old_rows: DataFrame, new_rows: DataFrame, base: KeyedTable) -> KeyedTable:
    """Bring totals up to date with changed base rows.

    ``old_rows`` and ``new_rows`` are the rows of every changed key before and
    after the change, ``base`` is the table after it.  Values without a changed
    row keep their view row; a value left without rows disappears.
    """
    by, number = view.desc["totals"]["by"], view.desc["totals"]["number"]
    gone, come = _totals(old_rows, by, number), _totals(new_rows, by, number)
    names = ["n_rows", "n_given", "total", "greatest"]

    def side(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.select(F.col(by), *[F.col(c).alias(f"{prefix}_{c}") if p == prefix else F.lit(None).cast(view.schema[c].dataType).alias(f"{p}_{c}")
                                        for p in ("was", "gone", "come") for c in names])

    # One row per value, whichever of the three sides holds it; a group-by matches nulls, too.
    sides = side(view.read(), "was").unionByName(side(gone, "gone")).unionByName(side(come, "come"))
    now = sides.groupBy(by).agg(*[F.max(c).alias(c) for c in sides.columns if c != by]).where("gone_n_rows is not null or come_n_rows is not null")

    def sum_of(c: str):
        return F.coalesce(f"was_{c}", F.lit(0)) - F.coalesce(f"gone_{c}", F.lit(0)) + F.coalesce(f"come_{c}", F.lit(0))

    left = F.coalesce(F.col("gone_greatest") >= F.col("was_greatest"), F.lit(False)) & ~F.coalesce(F.col("come_greatest") >= F.col("was_greatest"), F.lit(False))
    now = now.select(by, sum_of("n_rows").alias("n_rows"), sum_of("n_given").alias("n_given"), sum_of("total").alias("total"),
                     F.greatest("was_greatest", "come_greatest").alias("greatest"), left.alias("left")).checkpoint()
    searched = now.where("left and n_given > 0").select(F.col(by).alias("searched"))
    rows = base.read(columns=[by, number])
    found = rows.join(searched, rows[by].eqNullSafe(F.col("searched")), "left_semi").groupBy(F.col(by).alias("of")).agg(F.max(number).alias("next"))
    now = now.join(found, F.col(by).eqNullSafe(F.col("of")), "left")
    given = F.col("n_given") > 0
    rows = now.select(
        by, "n_rows", "n_given", F.when(given, F.col("total")).cast(view.schema["total"].dataType).alias("total"),
        F.when(given, F.when(F.col("left"), F.col("next")).otherwise(F.col("greatest"))).alias("greatest"),
        F.when(F.col("n_rows") > 0, "UPSERT").otherwise("DELETE").alias("op"), F.lit(None).cast("bigint").alias("change_seq"))
    return _merge(view, rows, versioned=False)
