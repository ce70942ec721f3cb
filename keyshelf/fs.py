"""Small file-system helpers over Hadoop's FileSystem API.

Keyed tables keep a few small metadata files (descriptor versions, progress
records) next to their Parquet data.  These helpers read and write them
through the same Hadoop file system Spark uses, so the same code works on a
local disk, HDFS or an object store.  Deletion is restricted to paths created
by this process: the library never removes data it did not write itself.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_CREATED: set[str] = set()


def _jpath(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualify(spark: SparkSession, path: str) -> str:
    p, fs = _jpath(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jpath(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path``; empty when it does not exist."""
    p, fs = _jpath(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def glob_partition_values(spark: SparkSession, pattern: str, column: str) -> list[int]:
    """Integer values of partition folder ``column=<v>`` among paths matching a glob."""
    p, fs = _jpath(spark, pattern)
    found = fs.globStatus(p) or []
    out = []
    for st in found:
        q = st.getPath()
        while q is not None and not q.getName().startswith(column + "="):
            q = q.getParent()
        if q is not None:
            out.append(int(q.getName().split("=", 1)[1]))
    return sorted(set(out))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Qualified path, size and modification time of a file or folder's files."""
    p, fs = _jpath(spark, path)
    st = fs.getFileStatus(p)
    if st.isDirectory():
        it = fs.listFiles(p, True)
        size, mtime = 0, 0
        while it.hasNext():
            f = it.next()
            size += f.getLen()
            mtime = max(mtime, f.getModificationTime())
    else:
        size, mtime = st.getLen(), st.getModificationTime()
    return f"{fs.makeQualified(p).toString()}|{size}|{mtime}"


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Create a small text file.  Without ``overwrite`` an existing file is an error,
    which makes the create an atomic commit point for versioned metadata."""
    p, fs = _jpath(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    mark_created(qualify(spark, path))


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file whole, or return False where ``path`` exists already.

    The text is written beside it and then renamed, so nobody reads a part of
    it, and of several writers of one path a single one succeeds.
    """
    part = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, part, text)
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(qualify(spark, part)), jvm.org.apache.hadoop.fs.Path(qualify(spark, path))
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(source, target, options)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        remove_own(spark, part)
        return False
    mark_created(qualify(spark, path))
    return True


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _jpath(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def mark_created(path: str) -> None:
    _CREATED.add(path.rstrip("/"))


def created_here(spark: SparkSession, path: str) -> bool:
    return qualify(spark, path).rstrip("/") in _CREATED


def remove_own(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` recursively, but only if this process created it."""
    q = qualify(spark, path).rstrip("/")
    if q not in _CREATED:
        return False
    p, fs = _jpath(spark, path)
    fs.delete(p, True)
    _CREATED.discard(q)
    return True
