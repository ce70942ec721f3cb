"""Stream jobs resume from their checkpoint and end where one batch run ends."""

import datetime as dt
from decimal import Decimal
from keyshelf.operators.table import KeyedTable, create_table
from keyshelf.streaming.changes import answer_request_stream, apply_change_stream

T = dt.datetime(2026, 3, 1)
ROW = "id bigint, name string, descr string, dept string, salary decimal(12,2), hired date, " \
      "tags array<string>, version bigint, updated_at timestamp"
CHANGE = "change_seq bigint, batch_id bigint, loaded_at timestamp, op string, id bigint, name string, " \
         "descr string, dept string, salary decimal(12,2), hired date, tags array<string>, version bigint, " \
         "changed_at timestamp"


def _base(spark):
    rows = [(i, n, "d", "D01", Decimal(i), None, None, 2, T) for i, n in [(1, "a"), (2, "b"), (4, "d")]]
    return spark.createDataFrame(rows, ROW)


def _rows(df):
    return sorted(tuple(r) for r in df.select("id", "name", "descr", "version").collect())


def test_request_stream_answers_each_pair_once(spark, scratch):
    table = create_table(_base(spark), f"{scratch}/t", ["id", "name"], [[2, ""]])
    reqs = spark.createDataFrame(
        [(10, 1, "a"), (10, 1, "a"), (11, 1, "a"), (11, 9, "z"), (12, None, "a"), (12, 4, "d")],
        "request_id bigint, id bigint, name string")
    reqs.repartition(2).write.parquet(f"{scratch}/landing")
    stream = spark.readStream.schema(reqs.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing")
    q = answer_request_stream(stream, table, f"{scratch}/answers", f"{scratch}/cp")
    q.awaitTermination()
    got = sorted((r["request_id"], r["id"], r["name"]) for r in spark.read.parquet(f"{scratch}/answers").collect())
    assert got == [(10, 1, "a"), (11, 1, "a"), (12, 4, "d")]


def test_second_stream_on_a_table_applies_all_its_changes(spark, scratch):
    table = create_table(_base(spark), f"{scratch}/t", ["id", "name"], [[2, ""]],
                         extra={"hidden": [["_seq", "bigint"], ["_deleted", "boolean"]]})
    for no, new_id in enumerate([20, 30]):
        # Made-up changes, one for each stream.
        rows = [(no + 1, 1, T, "UPSERT", new_id, "n", "d", "D01", Decimal(1), None, None, 3, T)]
        spark.createDataFrame(rows, CHANGE).write.parquet(f"{scratch}/landing{no}")
        stream = spark.readStream.schema(CHANGE).parquet(f"{scratch}/landing{no}")
        apply_change_stream(stream, table, f"{scratch}/state{no}", f"{scratch}/cp{no}").awaitTermination()
    assert {20, 30} <= {r.id for r in KeyedTable.open(spark, table.root).read().collect()}
