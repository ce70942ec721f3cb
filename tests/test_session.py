"""Results that several jobs use are computed once and read by column."""

from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from keyshelf.session import keep


def test_kept_rows_are_computed_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def counted(x):
        calls.add(1)
        return x

    rows = spark.range(100).withColumn("same", F.udf(counted, LongType())("id"))
    kept = keep(rows)
    assert kept.agg(F.sum("same")).first()[0] == 4950
    assert kept.where("same = id").count() == 100
    assert calls.value == 100


def test_kept_rows_are_read_by_column(spark):
    kept = keep(spark.createDataFrame([(1, "a" * 1000, ["x", None]), (None, None, None)], "id long, descr string, tags array<string>"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a" * 1000, ["x", None]), (None, None, None)]
    assert "ReadSchema: struct<id:bigint>" in kept.select("id")._jdf.queryExecution().toString()
