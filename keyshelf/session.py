"""Session settings and the shared work folder.

Jobs that must cut lineage or keep intermediate tables write them under the
folder named by ``spark.checkpoint.dir``, which on a cluster is a shared file
system that survives the loss of executors.  Only when the setting is absent
and Spark runs in local mode (tests, a laptop) is a private folder created.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[int, str] = {}

# Settings the keyed-table jobs rely on: adaptive execution for skew and
# partition coalescing, and Parquet timestamps with usable min/max statistics.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.writeLegacyFormat": "false",
    "spark.sql.session.timeZone": "UTC",
}


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) before running keyed-table jobs on a cluster"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="keyshelf-")
        spark.sparkContext.setCheckpointDir(_LOCAL_DIRS[key])
    return _LOCAL_DIRS[key]


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, e.g. ``workspace(spark, 'tables', 'emp')``."""
    return "/".join([checkpoint_root(spark), "keyshelf", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the work folder."""
    return workspace(spark, *parts, uuid.uuid4().hex[:12])


def keep(df):
    """``df`` written to the shared folder as a table of its own, its lineage cut.

    Used where one result feeds several jobs (range pruning and a join, a
    quarantine and a merge), so it is computed once and every consumer sees
    the same rows, and a lost executor does not force recomputation.  It is
    compressed, and each consumer reads only the columns it uses.
    """
    path = fresh_path(df.sparkSession, "kept")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
