"""Keyed lookups in an external SQL database, in batched parameterized statements.

The key DataFrame is reduced to distinct, fully non-null keys, range
partitioned and sorted by key, so each task holds a contiguous slice of the
key space.  Each task opens one connection (``connect`` is a zero-argument
callable run on the executor, e.g. a DB-API ``connect`` with its settings
bound), walks its keys in order in batches of at most ``batch_size``, and
sends one statement per batch: identifiers quoted, key values bound as
parameters, never spliced into the text.  Result rows stream back as Arrow
batches under the declared schema.

Repeated keys are removed before batching, so a key is asked for once
however it is spread over batches and tasks, and each matching row comes
back once.  The number of partitions sets the number of connections.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PLACEHOLDERS = {"qmark": "?", "format": "%s"}


def quote(identifier: str) -> str:
    """An SQL identifier in double quotes, inner quotes doubled."""
    return '"' + identifier.replace('"', '""') + '"'


def batch_statement(table: str, columns: Sequence[str], key: Sequence[str], n_keys: int,
                    paramstyle: str = "qmark") -> str:
    """SELECT of ``columns`` for ``n_keys`` keys, as an OR of per-key conjunctions
    (accepted by databases without tuple ``IN``)."""
    mark = PLACEHOLDERS[paramstyle]
    one = "(" + " AND ".join(f"{quote(k)} = {mark}" for k in key) + ")"
    return (f"SELECT {', '.join(quote(c) for c in columns)} FROM {quote(table)} "
            f"WHERE {' OR '.join([one] * n_keys)}")


def lookup_external(keys: DataFrame, connect: Callable[[], object], table: str, schema: StructType,
                    key: Sequence[str], batch_size: int = 1000, partitions: int | None = None,
                    paramstyle: str = "qmark") -> DataFrame:
    """Rows of the database table ``table`` whose key equals one of ``keys``.

    ``schema`` gives the result columns in order (and their Spark types);
    ``key`` names the key columns, matched by name in ``keys``.
    """
    key = list(key)
    columns = schema.fieldNames()
    ks = keys.select(*key).where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])).distinct()
    n = partitions or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ks.repartitionByRange(max(1, n), *key).sortWithinPartitions(*key)

    def fetch(batches: Iterator) -> Iterator:
        import pyarrow as pa

        arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema.fields])
        conn = None
        pending: list[tuple] = []

        def run(chunk):
            nonlocal conn
            if conn is None:
                conn = connect()
            cur = conn.cursor()
            try:
                params = [v for k in chunk for v in k]
                cur.execute(batch_statement(table, columns, key, len(chunk), paramstyle), params)
                rows = cur.fetchall()
            finally:
                cur.close()
            cols = list(zip(*rows)) if rows else [[] for _ in columns]
            return pa.RecordBatch.from_arrays(
                [pa.array(list(c), type=arrow_schema.field(i).type) for i, c in enumerate(cols)],
                schema=arrow_schema)

        try:
            for rb in batches:
                for k in zip(*[rb.column(i).to_pylist() for i in range(len(key))]):
                    pending.append(k)
                    if len(pending) == batch_size:
                        yield run(pending)
                        pending = []
            if pending:
                yield run(pending)
        finally:
            if conn is not None:
                conn.close()

    return ordered.mapInArrow(fetch, schema)


def _arrow_type(dt):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dt)
