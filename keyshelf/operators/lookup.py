"""Keyed lookups: the rows of a table whose key (or key prefix) is in a key set.

Every lookup is a left semi equi-join, so a key repeated in the key set
returns its row once, a key with a null field matches nothing, and the result
carries only the table's columns in the table's order.

On a keyed table the key set is first routed to ranges; only the distinct
range ids travel to the driver (at most one per range) and the table is read
from those range folders alone.  The same pass measures the key set's size
in bytes; a key set proven below ``spark.sql.autoBroadcastJoinThreshold`` is
broadcast, so the table side is never shuffled.  A larger key set joins by
sort-merge, with adaptive execution splitting skewed keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyshelf.functions.keys import route
from keyshelf.operators.table import KeyedTable, _route_value
from keyshelf.session import keep


def _not_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def distinct_keys(keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key set reduced to distinct, fully non-null keys, matched by column name."""
    missing = [k for k in key if k not in keys.columns]
    if missing:
        raise ValueError(f"key set lacks key columns {missing}; it has {keys.columns}")
    return keys.select(*key).where(_not_null(key)).distinct()


def key_bytes(cols: Sequence[str]) -> Column:
    """Bytes of one key row: 8 per fixed-width field, the UTF-8 length of text fields."""
    return reduce(lambda a, b: a + b, [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8
                                       for c in cols])


def ranges_of(table: KeyedTable, keys: DataFrame) -> list[int]:
    """Distinct range ids of a key set (full keys), present in the table's layout."""
    return routed_stats(table, keys)[0]


def routed_stats(table: KeyedTable, keys: DataFrame) -> tuple[list[int], int]:
    """Range ids of a key set in the table's layout, and the key set's size in bytes.

    One aggregation: a row per range reaches the driver."""
    per = table.route(keys).groupBy("range_id").agg(F.sum(key_bytes(table.key)).alias("b")).collect()
    return sorted(set(r[0] for r in per) & set(table.ranges)), int(sum(r[1] or 0 for r in per))


def sized_for_broadcast(df: DataFrame, size: int) -> DataFrame:
    """``df`` marked for broadcast when its measured ``size`` is within the join threshold."""
    limit = byte_size(df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    return F.broadcast(df) if 0 <= size <= limit else df


def byte_size(text: str) -> int:
    """Bytes of a Spark size setting such as ``10485760b``, ``10m`` or ``-1``."""
    t = str(text).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for u in sorted(units, key=len, reverse=True):
        if t.endswith(u) and t[: -len(u)].lstrip("-").isdigit():
            return int(t[: -len(u)]) * units[u]
    return int(t)


def lookup(table: KeyedTable | DataFrame, keys: DataFrame, key: Sequence[str] | None = None,
           prune: bool = True) -> DataFrame:
    """Rows whose full key is in ``keys``.

    ``table`` is a keyed table, or a plain DataFrame together with ``key``
    (then no range pruning happens).  Key columns of ``keys`` are matched by
    name, in any order; other columns of ``keys`` are ignored.
    """
    if isinstance(table, KeyedTable):
        key = table.key
        # Checkpointed, so range pruning and the join see the same keys and
        # the key source is read once.
        ks = keep(distinct_keys(keys, key))
        ranges, size = routed_stats(table, ks)
        rows = table.read(ranges=ranges if prune else None)
        ks = sized_for_broadcast(ks, size)
        cols = [f.name for f in table.schema.fields]
    else:
        if not key:
            raise ValueError("a plain DataFrame needs its key columns")
        key = list(key)
        ks = distinct_keys(keys, key)
        rows, cols = table, table.columns
    return rows.join(ks, key, "left_semi").select(*cols)


def prefix_ranges(table: KeyedTable, prefixes: DataFrame, n: int) -> list[int]:
    """Range ids overlapped by keys whose first ``n`` columns equal a prefix.

    A prefix spans from the range holding ``(prefix, null, ...)`` (nulls sort
    first) through the range starting at the last split whose leading ``n``
    fields are ``<=`` the prefix; every range between is included.
    """
    key, casts = table.key, table.key_casts
    lead = key[:n]
    padded = prefixes.select(*lead, *[F.lit(None).cast(casts[i]).alias(key[i]) for i in range(n, len(key))])
    first = route(key, table.splits, casts)
    last = route(lead, [s[:n] for s in table.splits], casts[:n])
    bounds = padded.select(first.alias("lo"), last.alias("hi")).distinct()
    ids = bounds.select(F.explode(F.sequence("lo", "hi")).alias("r")).distinct().collect()
    return sorted(set(r[0] for r in ids) & set(table.ranges))


def lookup_prefix(table: KeyedTable, prefixes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose leading key columns equal a prefix, across every range it spans."""
    columns = list(columns)
    if columns != table.key[: len(columns)]:
        raise ValueError(f"{columns} is not a leading part of the key {table.key}")
    ks = keep(distinct_keys(prefixes, columns))
    rows = table.read(ranges=prefix_ranges(table, ks, len(columns)))
    ks = sized_for_broadcast(ks, ks.agg(F.sum(key_bytes(columns))).first()[0] or 0)
    return rows.join(ks, columns, "left_semi").select(*[f.name for f in table.schema.fields])


def lookup_text_prefix(table: KeyedTable | DataFrame, prefixes: DataFrame,
                       key: Sequence[str] | None = None) -> DataFrame:
    """Rows whose leading key columns match and whose last key column starts with a text prefix.

    ``prefixes`` holds the key columns; its last key column holds the text
    prefix, compared by code points, case-sensitive, untrimmed.  The prefix
    test becomes an equi-join: each candidate row contributes one truncation
    of its text per distinct prefix length, joined on (leading keys,
    truncation).  Only the distinct prefix lengths reach the driver.
    """
    if isinstance(table, KeyedTable):
        key, rows = table.key, None
    else:
        key, rows = list(key), table
    lead, text = key[:-1], key[-1]
    ps = keep(distinct_keys(prefixes, key).withColumn("_len", F.length(text)))
    per_len = ps.groupBy("_len").agg(F.sum(key_bytes(key)).alias("b")).collect()
    lengths = sorted(r[0] for r in per_len)
    ps = sized_for_broadcast(ps, int(sum(r[1] or 0 for r in per_len)))
    if rows is None:
        rows = table.read(ranges=prefix_ranges(table, ps.select(*lead), len(lead)) if lead else None)
    cols = [c for c in rows.columns if c != "range_id"]
    if not lengths:
        return rows.where(F.lit(False)).select(*cols)
    cand = rows.join(ps.select(*lead).distinct(), lead, "left_semi") if lead else rows
    cut = (
        cand.select(*key, F.explode(F.array(*[F.lit(n) for n in lengths])).alias("_len"))
        .where(F.col("_len") <= F.length(text))
        .withColumn("_cut", F.expr(f"substring(`{text}`, 1, _len)"))
    )
    hit = cut.join(ps.withColumnRenamed(text, "_cut"), [*lead, "_len", "_cut"], "left_semi")
    return rows.join(hit.select(*key).distinct(), key, "left_semi").select(*cols)


def multi_get(table: KeyedTable, keys: Iterable[Sequence]) -> DataFrame:
    """Rows for a short in-memory list of full keys.

    The list is routed on the driver (it is already there); each column gets
    an ``isin`` filter that reaches the Parquet reader, and the exact tuple
    match is an OR of per-key conjunctions.  Tuples holding a null match
    nothing; a repeated tuple returns its row once.
    """
    key = table.key
    wanted = {tuple(k) for k in keys if all(v is not None for v in k)}
    if not wanted:
        return table.read(ranges=[])
    rs = {_route_value(table.splits, list(k)) for k in wanted}
    casts = table.key_casts
    exact = reduce(lambda a, b: a | b, [
        reduce(lambda x, y: x & y, [F.col(c) == F.lit(v).cast(t) for c, v, t in zip(key, k, casts)])
        for k in sorted(wanted, key=repr)
    ])
    per_col = reduce(lambda a, b: a & b, [
        F.col(c).isin(sorted({k[i] for k in wanted}, key=repr)) for i, c in enumerate(key)
    ])
    return table.read(ranges=rs).where(per_col & exact)

