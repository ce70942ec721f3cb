"""Sorted key files: order, file cap, manifest laws, pruning and replacement."""

import math

from pyspark.sql import functions as F

from keyshelf.functions.keys import sort_key
from keyshelf.operators.layout import (
    files_for_range, layout_size, read_manifest, read_sorted, rows_per_file, target_files, write_sorted,
)


def _keys(spark):
    # Repeated keys, nulls and non-ASCII names, made up for the test.
    rows = [(i % 37 if i % 11 else None, f"k{(i * 7) % 53}" if i % 13 else None) for i in range(2000)]
    rows += [(5, "é"), (5, "é"), (5, "")]
    return spark.createDataFrame(rows, "id bigint, name string"), rows


def test_layout_numbers():
    assert rows_per_file(1_000_000) == 10472 and target_files(1_000_000) == 96
    assert rows_per_file(0) == 1 and target_files(0) == 1


def test_layout_size_job(spark):
    r = layout_size(spark.range(12345)).first()
    assert (r["n_rows"], r["rows_per_file"], r["n_files"]) == (12345, math.ceil(12345 ** 0.67),
                                                               math.ceil(12345 / math.ceil(12345 ** 0.67)))


def test_sorted_write_round_trip_and_laws(spark, scratch):
    df, rows = _keys(spark)
    p = write_sorted(df, scratch)
    back = read_sorted(spark, scratch)
    assert sorted(map(tuple, back.collect()), key=sort_key) == sorted(rows, key=sort_key)
    man = sorted(read_manifest(spark, scratch).collect(), key=lambda r: sort_key((r["lo_id"], r["lo_name"])))
    assert sum(r["n_rows"] for r in man) == len(rows)
    assert all(1 <= r["n_rows"] <= p["rows_per_file"] for r in man)
    for a, b in zip(man, man[1:]):
        assert sort_key((a["hi_id"], a["hi_name"])) <= sort_key((b["lo_id"], b["lo_name"]))
    # Within each file, rows are in key order.
    per_file = back.withColumn("f", F.input_file_name()).collect()
    by_file = {}
    for r in per_file:
        by_file.setdefault(r["f"], []).append((r["id"], r["name"]))
    for ks in by_file.values():
        assert ks == sorted(ks, key=sort_key)


def test_second_write_replaces_and_empty_write_reads(spark, scratch):
    df, _ = _keys(spark)
    write_sorted(df, scratch)
    small = spark.createDataFrame([(1, "a")], "id bigint, name string")
    write_sorted(small, scratch)
    assert [tuple(r) for r in read_sorted(spark, scratch).collect()] == [(1, "a")]
    write_sorted(small.where("false"), scratch)
    out = read_sorted(spark, scratch)
    assert out.count() == 0 and out.columns == ["id", "name"]


def test_range_read_opens_only_overlapping_files(spark, scratch):
    df, rows = _keys(spark)
    write_sorted(df, scratch)
    start, end = (3, "k1"), (7, "k2")
    got = read_sorted(spark, scratch, start=start, end=end)
    exp = [r for r in rows if sort_key(start) <= sort_key(r) < sort_key(end)]
    assert sorted(map(tuple, got.collect()), key=sort_key) == sorted(exp, key=sort_key)
    listed = files_for_range(read_manifest(spark, scratch), ["id", "name"], start, end).collect()
    all_files = read_manifest(spark, scratch).count()
    assert 0 < len(listed) < all_files
    opened = {r[0].rsplit("/", 1)[-1] for r in got.select(F.input_file_name()).distinct().collect()}
    assert opened <= {r["file_path"].rsplit("/", 1)[-1] for r in listed}
