"""Bulk-load line parsing: RFC 4180 quoting, line ends and the first broken rule."""

from keyshelf.plans.loads import loadable_lines, parse_lines, rejected_lines, winning_lines

# Made-up CSV lines for the test, one per rule.
LINES = [
    ("a.csv", 1, "ID,NAME,DESCR,DEPT,SALARY,HIRED\r"),
    ("a.csv", 2, '1,ann,"said ""hi"", left",D01,12.50,2020-01-31\r'),
    ("a.csv", 3, "\r"),
    ("a.csv", 4, "2,bob,,,,"),
    ("a.csv", 5, '3,"cut,D01,1,2020-01-01'),
    ("a.csv", 6, "4,dan,x,D01,1"),
    ("a.csv", 7, "12a,eve,x,D01,1,2020-01-01"),
    ("a.csv", 8, "5,,x,D01,1,2020-01-01"),
    ("a.csv", 9, "6,fay,x,D01,1.234,2020-01-01"),
    ("a.csv", 10, "7,gus,x,D01,NULL,2020-01-01"),
    ("a.csv", 11, "8,hal,x,D01,1,2019-02-30"),
    ("a.csv", 12, "99999999999999999999,ivy,x,D01,1,2020-01-01"),
    ("a.csv", 13, "2,bob,later,D02,3,2021-05-05\r\r"),
    ("b.csv", 1, "﻿id,name,descr,dept,salary,hired"),
    ("b.csv", 2, "2,bob,last,D02,3,2021-05-05"),
    ("b.csv", 3, "-9,neg,x,D01,-12345678.9,2020-02-29"),
    ("b.csv", 4, "10," + "x" * 20000 + ",long,D01,,"),
]


def test_reasons(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in rejected_lines(df).collect()}
    assert got == {
        ("a.csv", 5): "malformed", ("a.csv", 6): "malformed", ("a.csv", 7): "bad_id",
        ("a.csv", 8): "empty_name", ("a.csv", 9): "bad_salary", ("a.csv", 10): "bad_salary",
        ("a.csv", 11): "bad_hired", ("a.csv", 12): "bad_id", ("a.csv", 13): "bad_hired",
    }


def test_values_and_winner(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")
    ok = {(r["id"], r["name"]): r for r in loadable_lines(df).collect() if r["file_name"] == "a.csv"}
    assert ok[(1, "ann")]["descr"] == 'said "hi", left' and str(ok[(1, "ann")]["salary"]) == "12.50"
    assert ok[(2, "bob")]["descr"] is None and ok[(2, "bob")]["hired"] is None
    win = {(r["id"], r["name"]): r for r in winning_lines(loadable_lines(df)).collect()}
    assert win[(2, "bob")]["descr"] == "last"
    assert win[(-9, "neg")]["hired"].isoformat() == "2020-02-29"
    assert len(win[(10, "x" * 20000)]["descr"]) == 4
    assert parse_lines(df).where("line_no = 1").count() == 0
