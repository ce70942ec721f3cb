"""Change application: order independence, idempotence, upsert, delete and views."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from keyshelf.functions.changes import apply_changes, valid_changes, winner_rows, winners
from keyshelf.operators.maintain import apply_versioned, delete_keys, upsert
from keyshelf.operators.table import create_table
from keyshelf.operators.views import create_view, refresh_view
from keyshelf.operators.lookup import lookup

T = dt.datetime(2026, 1, 1)
ROW = "id bigint, name string, descr string, dept string, salary decimal(12,2), hired date, " \
      "tags array<string>, version bigint, updated_at timestamp"
CHANGE = "change_seq bigint, batch_id bigint, loaded_at timestamp, op string, id bigint, name string, " \
         "descr string, dept string, salary decimal(12,2), hired date, tags array<string>, version bigint, " \
         "changed_at timestamp"


def _base(spark):
    rows = [(i, f"n{i}", f"d{i}", "D01" if i % 2 else "D02", 10 * i, None, ["t"], 5, T) for i in range(1, 9)]
    return spark.createDataFrame([_dec(r, 4) for r in rows], ROW)


def _dec(row, i):
    """The row with its salary field as a Decimal."""
    return tuple(Decimal(v) if j == i and v is not None else v for j, v in enumerate(row))


def _changes(spark):
    # Made-up change log: repeats, stale, same-version ties, deletes, new keys, bad ops.
    c = [
        (1, 1, T, "UPSERT", 1, "n1", "x", "D09", 1, None, None, 6, T),
        (2, 1, T, " upsert ", 2, "n2", "old", "D02", 2, None, None, 4, T),   # stale
        (3, 2, T, "DELETE", 3, "n3", None, None, None, None, None, 5, T),    # equal version: applies
        (4, 1, T, "UPSERT", 4, "n4", "a", "D01", 4, None, None, 7, T),
        (5, 2, T, "UPSERT", 4, "n4", "b", "D03", 4, None, None, 7, T),       # tie: higher seq wins
        (6, 2, T, "UPSERT", 20, "new", "n", None, None, None, None, 1, T),
        (7, 1, T, "MERGE", 5, "n5", "bad", "D01", 1, None, None, 9, T),
        (8, 1, T, "DELETE", 6, "n6", None, None, None, None, None, 6, T),
        (9, 2, T, "UPSERT", 6, "n6", "back", "D01", 1, None, None, 5, T),    # lower than the delete
        (1, 2, T, "UPSERT", 1, "n1", "resent", "D09", 1, None, None, 6, T),  # re-delivery of seq 1
    ]
    return spark.createDataFrame([_dec(r, 8) for r in c], CHANGE)


def _rows(df):
    return sorted(tuple(r) for r in df.select("id", "name", "descr", "dept", "version").collect())


def test_batches_in_any_order_equal_one_run(spark, scratch):
    base, ch = _base(spark), _changes(spark)
    expected = _rows(apply_changes(base, ch))
    assert (1, "n1", "x", "D09", 6) in expected and (4, "n4", "b", "D03", 7) in expected
    assert all(r[0] not in (3, 6) for r in expected) and (20, "new", "n", None, 1) in expected
    t = create_table(base, scratch, ["id", "name"], [[4, ""]],
                     extra={"hidden": [["_seq", "bigint"], ["_deleted", "boolean"]]})
    valid = valid_changes(ch)
    for b in (2, 1):
        t = apply_versioned(t, winner_rows(winners(valid.where(F.col("batch_id") == b))))
    assert _rows(t.read()) == expected
    again = apply_versioned(t, winner_rows(winners(valid)))
    assert _rows(again.read()) == expected


def test_untouched_ranges_keep_their_files(spark, scratch):
    t = create_table(_base(spark), scratch, ["id", "name"], [[4, ""], [7, ""]])
    before = dict(t.ranges)
    rows = spark.createDataFrame([_dec((5, "n5", "new", "D01", 1, None, None, 1, T), 4)], ROW)
    t2 = upsert(t, rows)
    assert t2.ranges[0] == before[0] and t2.ranges[2] == before[2] and t2.ranges[1] != before[1]
    assert _rows(upsert(t2, rows).read()) == _rows(t2.read())


def test_delete_drops_empty_ranges(spark, scratch):
    t = create_table(_base(spark), scratch, ["id", "name"], [[8, ""]])
    keys = spark.createDataFrame([(8, "n8"), (1, None), (99, "x")], "id bigint, name string")
    t2 = delete_keys(t, keys)
    assert 1 not in t2.ranges and t2.read().count() == 7


def test_refreshed_view_equals_rebuilt(spark, scratch):
    base = create_table(_base(spark), scratch, ["id", "name"], [[4, ""]],
                        extra={"hidden": [["_seq", "bigint"], ["_deleted", "boolean"]]})
    view = create_view(base, scratch + "-view", ["dept"], ["salary"], "salary IS NOT NULL", n_splits=2)
    win = winner_rows(winners(valid_changes(_changes(spark))))
    keys = win.select("id", "name")
    old = lookup(base, keys).checkpoint()
    new_base = apply_versioned(base, win)
    refreshed = refresh_view(view, old, lookup(new_base, keys))
    rebuilt = new_base.read().where("salary IS NOT NULL").select("dept", "id", "name", "salary")
    assert sorted(map(tuple, refreshed.read().collect())) == sorted(map(tuple, rebuilt.collect()))
