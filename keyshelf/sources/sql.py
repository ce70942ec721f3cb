"""DataFrames from SQL: over registered tables in Spark, or inside an external database.

``run_sql`` registers DataFrames as temporary views under the given names and
runs a statement through Spark SQL, so Catalyst optimizes it together with
the tables' scans (filters and column pruning reach Parquet).

``external_query`` sends a statement to an external database through Spark's
JDBC source (``query`` option): the statement runs in the database and only
its result rows come back.  ``partition_column`` with bounds splits the read
over several connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run ``text`` with each keyword DataFrame visible as a view of that name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def external_query(spark: SparkSession, url: str, text: str, properties: dict | None = None,
                   partition_column: str | None = None, lower: int | None = None,
                   upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """The result of ``text`` run inside the database at ``url``."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        # Spark wraps the statement as a subquery and adds range predicates.
        reader = (reader.option("dbtable", f"({text}) q")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions or 8))
    else:
        reader = reader.option("query", text)
    return reader.load()
