"""keyshelf: keyed, range-partitioned tables on Spark.

A keyed table is a Parquet data set with a (possibly composite) primary key,
divided into key ranges at fixed split points and sorted by key inside each
range.  The library looks rows up by DataFrames of keys or key prefixes,
scans key ranges while reading only the ranges and files that can match,
bulk-loads and upserts tables from change logs, and keeps materialized views
that stand in for secondary indexes.  Everything is expressed with the public
DataFrame API so that Catalyst plans the work and the cluster runs it.
"""

from keyshelf.session import workspace, tune_session

__all__ = ["workspace", "tune_session"]
