"""Steps of jobs that write more to disk than one step should leave behind."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyshelf import fs
from keyshelf.session import fresh_path


def in_sample(column: str, share: float | Column) -> Column:
    """Whether a row is in a sample of about ``share`` of all, however small, by the hash of a column."""
    return F.xxhash64(column).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52)) < share


def settled(frame: DataFrame) -> DataFrame:
    """``frame`` as a table written to the shared folder, with the shuffle files behind it given free.

    Spark deletes the shuffle files of a finished step when the driver's
    garbage collector finds the step gone.  Left alone, a driver with little
    to do may not collect for half an hour, while the disks of all executors
    fill up.
    """
    spark = frame.sparkSession
    path = fresh_path(spark, "steps")
    frame.write.parquet(path)
    fs.mark_created(fs.qualify(spark, path))
    del frame
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.parquet(path)


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``settled`` wrote, when everything made from it is written, too."""
    for folder in {path.rsplit("/", 1)[0] for path in table.inputFiles()}:
        fs.remove_own(table.sparkSession, folder)
