"""Keyed tables: the two end-to-end lookup scenarios, by value, and the rules
of lookups, range scans, layout and pruning."""

from pyspark.sql import functions as F

from keyshelf.operators.lookup import lookup, lookup_prefix, lookup_text_prefix, multi_get
from keyshelf.operators.table import KeyError_, KeyedTable, create_table


def _people(spark):
    # 100 ids with 10 made-up names each, deterministic.
    rows = [(i, f"n{i:03d}-{j}", f"text {i}/{j}") for i in range(100) for j in range(10)]
    return spark.createDataFrame(rows, "id bigint, name string, descr string"), rows


def test_lookup_seventeen_keys_by_value(spark, scratch):
    df, rows = _people(spark)
    t = create_table(df, scratch, ["id", "name"], [[33, ""], [66, ""]])
    picked = rows[::59][:17]
    keys = spark.createDataFrame([(r[1], r[0]) for r in picked] * 2, "name string, id bigint")
    got = sorted(tuple(r) for r in lookup(t, keys).collect())
    assert got == sorted(picked)
    assert lookup(t, keys).columns == ["id", "name", "descr"]


def test_border_keys_found_once(spark, scratch):
    df = spark.createDataFrame([(3, "ha", "a"), (7, "qf", "b"), (5, "x", "c")], "id bigint, name string, d string")
    t = create_table(df, scratch, ["id", "name"], [[3, "ha"], [7, "qf"]])
    keys = spark.createDataFrame([(3, "ha"), (7, "qf")], "id bigint, name string")
    assert sorted(tuple(r) for r in lookup(t, keys).collect()) == [(3, "ha", "a"), (7, "qf", "b")]
    assert t.ranges.keys() == {1, 2}


def test_missing_null_and_repeated_keys(spark, scratch):
    df, rows = _people(spark)
    t = create_table(df, scratch, ["id", "name"], [[50, ""]])
    keys = spark.createDataFrame([(1, "n001-1"), (1, "n001-1"), (1, None), (None, "n001-1"), (1, "N001-1")],
                                 "id bigint, name string")
    assert [tuple(r) for r in lookup(t, keys).collect()] == [(1, "n001-1", "text 1/1")]
    empty = spark.createDataFrame([], "id bigint, name string")
    out = lookup(t, empty)
    assert out.count() == 0 and out.schema == t.read().schema


def test_prefix_spans_ranges(spark, scratch):
    df = spark.createDataFrame([(3, "a", 1), (3, "ha", 2), (3, "z", 3), (4, "a", 4)], "id bigint, name string, v int")
    t = create_table(df, scratch, ["id", "name"], [[3, "ha"], [3, "m"]])
    got = lookup_prefix(t, spark.createDataFrame([(3,)], "id bigint"), ["id"])
    assert sorted(r["v"] for r in got.collect()) == [1, 2, 3]
    pre = spark.createDataFrame([(3, "h"), (3, "ha"), (3, ""), (4, "b")], "id bigint, name string")
    assert sorted(r["v"] for r in lookup_text_prefix(t, pre).collect()) == [1, 2, 3]


def test_multi_get_matches_whole_tuples(spark, scratch):
    df, _ = _people(spark)
    t = create_table(df, scratch, ["id", "name"], [[50, ""]])
    got = multi_get(t, [(1, "n001-2"), (2, "n001-2"), (1, "n001-2"), (3, None)])
    assert [tuple(r)[:2] for r in got.collect()] == [(1, "n001-2")]


def test_scan_reads_only_overlapping_ranges(spark, scratch):
    df, rows = _people(spark)
    t = create_table(df, scratch, ["id", "name"], [[20, ""], [40, ""], [60, ""]])
    scan = t.scan([25, "n025-5"], [41, ""])
    exp = [r for r in rows if (25, "n025-5") <= (r[0], r[1]) < (41, "")]
    assert sorted(tuple(r) for r in scan.collect()) == sorted(exp)
    files = {r[0] for r in scan.select(F.input_file_name()).distinct().collect()}
    assert all("range_id=1/" in f or "range_id=2/" in f for f in files)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "GreaterThan" in plan


def test_create_rejects_bad_keys(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (1, "a")], "id bigint, name string")
    try:
        create_table(df, scratch, ["id", "name"], [])
        raise AssertionError("repeated key accepted")
    except KeyError_:
        pass
    nulls = spark.createDataFrame([(1, None)], "id bigint, name string")
    try:
        create_table(nulls, scratch + "-n", ["id", "name"], [])
        raise AssertionError("null key accepted")
    except KeyError_:
        pass


def test_descriptor_stores_schema_and_splits(spark, scratch):
    df, _ = _people(spark)
    t = create_table(df, scratch, ["id", "name"], [[50, ""]])
    again = KeyedTable.open(spark, scratch)
    assert again.splits == [[50, ""]] and again.key == ["id", "name"]
    assert again.schema == df.schema
    # Replacing the table commits a new version; an older version stays readable.
    t2 = create_table(df.where("id < 10"), scratch, ["id", "name"], [[5, ""]])
    assert t2.version > t.version
    assert KeyedTable.open(spark, scratch).read().count() == 100
    assert KeyedTable.open(spark, scratch, version=t.version).read().count() == 1000


def test_projection_reads_only_requested_columns(spark):
    import os

    from helpers import data_dir
    from keyshelf.plans.reads import emp_projection

    df = emp_projection(spark, os.path.join(data_dir(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,name:string,dept:string>" in plan


def test_two_writers_on_one_version(spark, scratch):
    import pytest

    from keyshelf.operators.maintain import upsert
    from keyshelf.operators.table import ConflictError, KeyedTable, create_table

    rows = lambda *r: spark.createDataFrame(list(r), "id bigint, version bigint")
    table = create_table(rows((1, 1), (9, 1)), f"{scratch}/w", ["id"], [[5]])
    one, two, late = (KeyedTable.open(spark, table.root) for _ in range(3))
    upsert(one, rows((1, 2)))
    upsert(two, rows((9, 2)))
    assert sorted(tuple(r) for r in KeyedTable.open(spark, table.root).read().collect()) == [(1, 2), (9, 2)]
    with pytest.raises(ConflictError):
        upsert(late, rows((9, 3)))
