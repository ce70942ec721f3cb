"""Changes merge into the stored rows of the ranges they fall in."""

from keyshelf.operators.table import create_table


def test_merged_rows_replace_stored_ones_by_key(spark, scratch):
    table = create_table(spark.createDataFrame([(i, f"v{i}") for i in range(6)], "id bigint, v string"), f"{scratch}/t", ["id"], [[3]])
    changes = table.route(spark.createDataFrame([(1, "", 1), (2, "", 1), (2, "new", 2), (9, "more", 2)], "id bigint, v string, _change int"))
    merged = table.change_ranges(changes, [0, 1])
    assert sorted(map(tuple, merged.read().collect())) == [(0, "v0"), (2, "new"), (3, "v3"), (4, "v4"), (5, "v5"), (9, "more")]
