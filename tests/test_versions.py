"""Writers side by side, joint commits, clean-up, and changes taken back.  All rows are made up for the test."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from keyshelf.functions.changes import merge_winners, valid_changes, winner_rows, winners
from keyshelf.operators.lookup import lookup
from keyshelf.operators.maintain import apply_versioned, delete_keys, upsert
from keyshelf.operators.table import ConflictError, KeyedTable, create_table
from keyshelf.operators.totals import create_totals, refresh_totals
from keyshelf.operators.views import create_view, refresh_view
from keyshelf.plans import history
from keyshelf.plans.history import patch_columns, version_history
from keyshelf.plans.near_keys import folded, suggest_keys
from keyshelf.plans.versions import revert_batch

ROW = "id bigint, name string, descr string, dept string, salary decimal(12,2), hired date, tags array<string>, version bigint, updated_at timestamp"
CHANGE = "change_seq bigint, batch_id bigint, loaded_at timestamp, op string, " + ROW.replace("updated_at", "changed_at")


def _rows(spark, *rows):
    """Rows of (id, name, dept, salary, version)."""
    full = [(i, n, f"text {i}", d, s, None, [n], v, None) for i, n, d, s, v in rows]
    return spark.createDataFrame(full, ROW.replace("salary decimal(12,2)", "salary int")).withColumn("salary", F.col("salary").cast("decimal(12,2)"))


def _changes(spark, *rows):
    """Changes of (change_seq, batch_id, op, id, name, dept, salary, version)."""
    full = [(q, b, None, op, i, n, None, d, s, None, None, v, None) for q, b, op, i, n, d, s, v in rows]
    return spark.createDataFrame(full, CHANGE.replace("salary decimal(12,2)", "salary int")).withColumn("salary", F.col("salary").cast("decimal(12,2)"))


def _winners(changes):
    return winner_rows(winners(valid_changes(changes)))


@pytest.fixture()
def table(spark, scratch):
    rows = _rows(spark, *[(i, f"n{i}", f"D{i % 3}", i, 5 if i % 10 else None) for i in range(80)])
    return create_table(rows, scratch, ["id", "name"], [[20, ""], [40, ""], [60, ""]])


def _ids(table):
    return sorted(r.id for r in table.read().collect())


def test_writers_of_different_ranges_all_survive(spark, table):
    """Four writers race for the same version numbers."""
    def write(part):
        return upsert(table, _rows(spark, (part * 20 + 5, "new", "D0", 1, 1)))

    with ThreadPoolExecutor(4) as pool:
        versions = sorted(t.version for t in pool.map(write, range(4)))
    assert versions == [2, 3, 4, 5]
    now = KeyedTable.open(spark, table.root)
    assert now.read().where("name = 'new'").count() == 4 and now.read().count() == 84


def test_a_clash_is_refused_whole(spark, table):
    first = upsert(table, _rows(spark, (5, "n5", "D9", 1, 1)))
    with pytest.raises(ConflictError):
        delete_keys(table, spark.createDataFrame([(6, "n6"), (70, "n70")], "id bigint, name string"))
    assert KeyedTable.open(spark, table.root).desc == first.desc
    # Writing the values that a row has already alters nothing, so it doesn't clash.
    same = upsert(table, table.read().where("id < 5"))
    assert same.ranges == first.ranges and _ids(same) == list(range(80))


def test_two_writers_emptying_one_range_clash(spark, scratch):
    table = create_table(_rows(spark, (1, "a", "D", 1, 1), (9, "b", "D", 1, 1)), scratch, ["id", "name"], [[5, ""]])
    gone = spark.createDataFrame([(9, "b")], "id bigint, name string")
    delete_keys(table, gone)
    with pytest.raises(ConflictError):
        delete_keys(table, gone)


def test_only_ranges_of_deleted_rows_are_rewritten(spark, table):
    now = delete_keys(table, spark.createDataFrame([(5, "n5"), (25, "absent"), (45, None)], "id bigint, name string"))
    assert {r for r, gen in now.ranges.items() if gen != table.ranges[r]} == {0}
    assert _ids(now) == [i for i in range(80) if i != 5]


def test_stored_rows_without_a_version_stay(spark, table):
    changes = _winners(_changes(spark, (1, 1, "UPSERT", 10, "n10", "new", 1, 99), (2, 1, "DELETE", 20, "n20", None, None, 99), (3, 1, "UPSERT", 11, "n11", "new", 1, 5)))
    now = apply_versioned(table, changes).read()
    assert {r.id for r in now.where("dept = 'new'").collect()} == {11} and now.count() == 80
    assert sorted(map(str, merge_winners(table.read(), changes).collect())) == sorted(map(str, now.collect()))


def test_totals_find_the_next_greatest(spark, scratch):
    base = create_table(_rows(spark, (1, "a", "A", 9, 1), (2, "b", "A", 7, 1), (3, "c", "B", 5, 1), (4, "d", None, None, 1), (5, "e", "C", 1, 1)), scratch, ["id", "name"], [])
    view = create_totals(base, scratch + "-totals", "dept", "salary")
    steps = [
        _changes(spark, (1, 1, "DELETE", 1, "a", None, None, 2), (2, 1, "UPSERT", 4, "d", None, 3, 2)),  # the greatest leaves, a first salary comes
        _changes(spark, (3, 1, "UPSERT", 2, "b", "B", None, 3), (4, 1, "DELETE", 5, "e", None, None, 3)),  # departments end, a salary goes
        _changes(spark, (5, 1, "UPSERT", 3, "c", "B", 5, 4)),  # nothing changes in the totals
    ]
    for changes in steps:
        changes = _winners(changes).checkpoint()
        changed = apply_versioned(base, changes)
        view = refresh_totals(view, lookup(base, changes), lookup(changed, changes), changed)
        base = changed
        anew = create_totals(base, f"{scratch}-{base.version}", "dept", "salary")
        assert sorted(map(str, view.read().collect())) == sorted(map(str, anew.read().collect()))
    assert {r.dept for r in view.read().collect()} == {"B", None}


def test_a_batch_taken_back_leaves_other_ranges_alone(spark, table):
    changes = _changes(
        spark, (1, 1, "UPSERT", 5, "n5", "bad", 1, 9), (2, 1, "DELETE", 6, "n6", None, None, 9), (3, 1, "UPSERT", 7, "only", "bad", 1, 9),
        (4, 1, "UPSERT", 8, "n8", "twice", 1, 9), (4, 2, "UPSERT", 8, "n8", "twice", 1, 9), (5, 2, "UPSERT", 5, "n5", "good", 1, 8), (6, 2, "UPSERT", 45, "n45", "good", 1, 8))
    applied = apply_versioned(table, _winners(changes))
    now = revert_batch(applied, table, changes, 1)
    expected = merge_winners(table.read(), _winners(changes.where("batch_id <> 1")))
    assert sorted(map(str, now.read().collect())) == sorted(map(str, expected.collect()))
    assert {r for r, gen in now.ranges.items() if gen != applied.ranges[r]} == {0}
    assert revert_batch(now, table, changes, 1).ranges == now.ranges
    assert revert_batch(now, table, changes, 77).ranges == now.ranges


def test_patches_run_twice_change_nothing_more(spark, table):
    changes = _changes(spark, (1, 1, "UPSERT", 5, "n5", "new", None, 9), (2, 1, "UPSERT", 5, "n5", None, 77, 8), (3, 1, "UPSERT", 6, "n6", "old", 1, 4), (4, 1, "DELETE", 7, "n7", None, None, 9))
    once = patch_columns(table, changes)
    row = once.read().where("id = 5").first()
    assert (row.dept, row.salary, row.descr, row.version) == ("new", 77, "text 5", 9) and once.read().count() == 80
    assert patch_columns(once, changes).ranges == once.ranges


def test_versions_of_a_key_over_many_stretches(spark, monkeypatch):
    monkeypatch.setattr(history, "STRETCH", 10)
    changes = _changes(spark, *[(i, 1, "UPSERT", 1, "a", "D", i, i * 3) for i in range(2, 40)])
    found = version_history(_rows(spark, (1, "a", "D", 0, 7)), changes).orderBy("version").collect()
    versions = [7, *range(9, 118, 3)]
    assert [(r.version, r.next_version) for r in found] == list(zip(versions, [*versions[1:], None]))


def test_names_are_folded_step_by_step(spark, scratch):
    assert folded(" École​ ") == folded("éCOLE") == "ecole"
    assert folded("Straße") == "strasse" and folded("ø") != "o" and folded("a  b") == "a  b"
    stored = _rows(spark, (1, "Éva", "D", 1, 1), (1, "eva ", "D", 1, 1), (2, "eva", "D", 1, 1), (3, "x", "D", 1, 1))
    asked = spark.createDataFrame([(1, "EVA"), (1, "EVA"), (2, "eva"), (3, "y"), (3, None), (None, "x")], "id bigint, name string")
    found = suggest_keys(create_table(stored, scratch, ["id", "name"], []), asked)
    assert sorted(map(tuple, found.collect())) == [(1, "EVA", "eva ", 2), (1, "EVA", "Éva", 2)]


def test_view_ranges_without_an_altered_row_keep_their_files(spark, table, scratch):
    view = create_view(table, scratch + "/by_dept", ["dept"], ["salary"], "salary IS NOT NULL", n_splits=6)
    old = table.read().where("id in (3, 4, 5)")
    new = old.withColumn("descr", F.lit("other text")).withColumn("salary", F.when(F.col("id") == 4, F.lit(None)).otherwise(F.col("salary")))
    after = refresh_view(view, old, new)
    moved = {r for r in view.ranges if after.ranges.get(r) != view.ranges[r]}
    assert moved == {r.range_id for r in view.read(with_range_id=True).where("id = 4").collect()}
    assert sorted(r.id for r in after.read().collect()) == sorted(r.id for r in view.read().where("id != 4").collect())
