"""Key order expressions agree with tuple order, nulls first, by brute force."""

import itertools

from pyspark.sql import functions as F

from keyshelf.functions.keys import in_range, key_ge, key_lt, route, sort_key

IDS = [None, 2, 3, 4]
# Names include empty text, case and non-ASCII variants (made up for the test).
NAMES = [None, "", "A", "ha", "hb", "é", "zz"]


def _frame(spark):
    rows = [(i, n) for i, n in itertools.product(IDS, NAMES)]
    return spark.createDataFrame(rows, "id bigint, name string"), rows


def test_bounds_match_python_order(spark):
    df, rows = _frame(spark)
    for bound in [(3, "ha"), (3, None), (None, "ha"), (3,), (2, "")]:
        got_ge = {tuple(r[:2]) for r in df.where(key_ge(["id", "name"], bound)).collect()}
        got_lt = {tuple(r[:2]) for r in df.where(key_lt(["id", "name"], bound)).collect()}
        b = sort_key(list(bound))
        exp_ge = {r for r in rows if sort_key(r[: len(bound)]) >= b}
        exp_lt = {r for r in rows if sort_key(r[: len(bound)]) < b}
        assert got_ge == exp_ge, bound
        assert got_lt == exp_lt, bound
        assert got_ge | got_lt == set(rows) and not (got_ge & got_lt)


def test_half_open_range(spark):
    df, rows = _frame(spark)
    got = {tuple(r) for r in df.where(in_range(["id", "name"], (3, "ha"), (4, ""))).collect()}
    exp = {r for r in rows if sort_key((3, "ha")) <= sort_key(r) < sort_key((4, ""))}
    assert got == exp
    assert (3, "ha") in got and (4, "") not in got
    assert df.where(in_range(["id", "name"], (None, None), None)).count() == len(rows)


def test_route_counts_split_points(spark):
    df, rows = _frame(spark)
    splits = [[2, "A"], [3, "ha"], [3, "hb"], [4, None]]
    got = {(r["id"], r["name"]): r["r"] for r in
           df.select("id", "name", route(["id", "name"], splits, ["bigint", "string"]).alias("r")).collect()}
    for r in rows:
        assert got[r] == sum(1 for s in splits if sort_key(s) <= sort_key(r)), r
    # A key equal to a split point lies in the range that starts there.
    assert got[(3, "ha")] == 2


def test_route_many_splits_is_one_expression(spark):
    splits = [[i, ""] for i in range(0, 5000, 7)]
    df = spark.range(0, 5000).select(F.col("id"), F.lit("x").alias("name"))
    out = df.select("id", route(["id", "name"], splits, ["bigint", "string"]).alias("r"))
    bad = out.where(F.col("r") != F.floor(F.col("id") / 7) + 1).count()
    assert bad == 0


def test_route_by_split_points_with_null_fields(spark):
    df, rows = _frame(spark)
    splits = [[2, "A"], [3, None], [3, "ha"], [3, "hb"], [4, None], [4, "é"]]
    casts = ["bigint", "string"]
    out = df.select("id", "name", route(["id", "name"], splits, casts).alias("r")).collect()
    for r in out:
        exp = sum(1 for s in splits if sort_key(s) <= sort_key((r["id"], r["name"])))
        assert r["r"] == exp, r
