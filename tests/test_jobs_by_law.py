"""Jobs whose output depends on the layout or is an estimate, checked against the
laws their results must obey, computed by brute force over the same tables."""

import math
import os

import duckdb
import pytest

from helpers import data_dir
from keyshelf.functions.keys import sort_key
from keyshelf.plans import files, ranges

START, END = (3, "ha"), (7, "qf")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.01")


def _duck(folder, sql):
    con = duckdb.connect()
    for t in ("emp", "emp_changes", "region_splits", "typed_values"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _emp_keys(folder):
    return [tuple(r) for r in _duck(folder, "SELECT id, name FROM emp")]


def test_file_manifest_laws(spark, folder):
    man = sorted(files.emp_file_manifest(spark, folder).collect(), key=lambda r: sort_key((r["lo_id"], r["lo_name"])))
    keys = _emp_keys(folder)
    assert sum(r["n_rows"] for r in man) == len(keys)
    for a, b in zip(man, man[1:]):
        assert sort_key((a["hi_id"], a["hi_name"])) < sort_key((b["lo_id"], b["lo_name"]))
    for r in man[:3]:
        got = [tuple(x) for x in spark.read.parquet(r["file_path"]).select("id", "name").collect()]
        assert min(got, key=sort_key) == (r["lo_id"], r["lo_name"])
        assert max(got, key=sort_key) == (r["hi_id"], r["hi_name"]) and len(got) == r["n_rows"]


def test_prune_files_lists_overlapping_files_only(spark, folder):
    listed = files.emp_files_for_range(spark, folder).collect()
    assert listed
    for r in listed:
        assert sort_key((r["hi_id"], r["hi_name"])) >= sort_key(START)
        assert sort_key((r["lo_id"], r["lo_name"])) < sort_key(END)
    in_files = [tuple(x) for x in spark.read.parquet(*[r["file_path"] for r in listed]).select("id", "name").collect()]
    want = [k for k in _emp_keys(folder) if sort_key(START) <= sort_key(k) < sort_key(END)]
    assert set(want) <= set(in_files)


def test_sized_files_keep_the_cap(spark, folder):
    out = files.emp_file_sizes(spark, folder).collect()
    n = len(_emp_keys(folder))
    cap = math.ceil(n ** 0.67)
    assert all(1 <= r["n_rows"] <= cap and r["rows_per_file"] == cap and r["within_cap"] for r in out)
    assert sum(r["n_rows"] for r in out) == n


def test_chosen_splits_balance_ranges(spark, folder):
    pts = sorted(ranges.balanced_split_points(spark, folder).collect(), key=lambda r: r["split_no"])
    assert [r["split_no"] for r in pts] == list(range(1, 16))
    keys = [sort_key((r["split_id"], r["split_name"])) for r in pts]
    assert keys == sorted(keys) and len(set(keys)) == 15
    emp = sorted(sort_key(k) for k in _emp_keys(folder))
    n = len(emp)
    counts = [0] * 16
    for k in emp:
        counts[sum(1 for s in keys if s <= k)] += 1
    assert all(0.5 * n / 16 <= c <= 1.5 * n / 16 for c in counts), counts


def test_distinct_keys_per_range_estimate(spark, folder):
    got = {r["range_id"]: r["approx_keys"] for r in ranges.distinct_keys_per_range(spark, folder).collect()}
    splits = [sort_key(tuple(r)) for r in _duck(folder, "SELECT split_id, split_name FROM region_splits ORDER BY split_no")]
    exact = {}
    for k in set(tuple(r) for r in _duck(folder, "SELECT id, name FROM emp_changes WHERE id IS NOT NULL AND name IS NOT NULL")):
        rid = sum(1 for s in splits if s <= sort_key(k))
        exact[rid] = exact.get(rid, 0) + 1
    assert got.keys() == exact.keys()
    for rid, e in exact.items():
        assert abs(got[rid] - e) <= max(5, 0.05 * e), (rid, got[rid], e)


def test_hot_ids(spark, folder):
    got = {r["id"]: r["approx_rows"] for r in ranges.hot_ids(spark, folder).collect()}
    counts = dict(_duck(folder, "SELECT id, count(*) FROM emp_changes WHERE id IS NOT NULL GROUP BY id"))
    n = sum(counts.values())
    for i, c in counts.items():
        if c >= 0.01 * n:
            assert i in got and abs(got[i] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert i not in got


def test_rebalanced_splits_match_brute_force(spark, folder):
    got = sorted(ranges.rebalanced_split_points(spark, folder).collect(), key=lambda r: r["split_no"])
    emp = sorted(_emp_keys(folder), key=sort_key)
    n = len(emp)
    cap = math.ceil(n / 50)
    splits = [tuple(r) for r in _duck(folder, "SELECT split_id, split_name FROM region_splits ORDER BY split_no")]
    added = set()
    while True:
        bounds = sorted(splits, key=sort_key)
        groups = {}
        for k in emp:
            groups.setdefault(sum(1 for s in bounds if sort_key(s) <= sort_key(k)), []).append(k)
        big = [g for g in groups.values() if len(g) > cap]
        if not big:
            break
        for g in big:
            m = g[len(g) // 2]
            splits.append(m)
            added.add(m)
    bounds = sorted(set(splits), key=sort_key)
    assert [(r["split_id"], r["split_name"]) for r in got] == bounds
    assert {(r["split_id"], r["split_name"]) for r in got if r["added"]} == added
    counts = {i: len(groups.get(i + 1, [])) for i in range(len(bounds))}
    assert [r["n_rows"] for r in got] == [counts[i] for i in range(len(bounds))]
