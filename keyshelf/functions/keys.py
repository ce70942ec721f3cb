"""Key order as Spark column expressions.

Keys are tuples compared left to right, each field ascending with nulls
first, strings by Unicode code point (Spark's binary UTF-8 order).  Tuple
comparisons are expanded field by field (``a > x OR (a = x AND b >= y)``)
instead of comparing structs, because the expanded form is pushed down to
the Parquet reader as row-group and page filters while a struct comparison
is not.  Null fields get explicit ``IS NULL`` terms so the expansions agree
with struct order; a comparison that evaluates to null always means false.

A bound is a tuple of Python values, one per leading key column (a bound may
be shorter than the key).  A bound whose fields are all None is open.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(v, cast: str | None) -> Column:
    lit = F.lit(v)
    return lit.cast(cast) if cast else lit


def is_open(bound) -> bool:
    return bound is None or all(v is None for v in bound)


def _eq(c: Column, v, cast) -> Column:
    return c.isNull() if v is None else c == _lit(v, cast)


def _gt(c: Column, v, cast) -> Column:
    return c.isNotNull() if v is None else c > _lit(v, cast)


def _lt(c: Column, v, cast) -> Column:
    return F.lit(False) if v is None else (c.isNull() | (c < _lit(v, cast)))


def key_ge(cols: Sequence, bound: Sequence, casts: Sequence | None = None) -> Column:
    """``key >= bound`` in tuple order with nulls first; ``bound`` may be shorter."""
    cols = [_col(c) for c in cols][: len(bound)]
    casts = list(casts or [None] * len(cols))
    c, v, t = cols[-1], bound[len(cols) - 1], casts[len(cols) - 1]
    expr = F.lit(True) if v is None else (c >= _lit(v, t))
    for c, v, t in reversed(list(zip(cols[:-1], bound, casts))):
        expr = _gt(c, v, t) | (_eq(c, v, t) & expr)
    return expr


def key_lt(cols: Sequence, bound: Sequence, casts: Sequence | None = None) -> Column:
    """``key < bound`` in tuple order with nulls first; ``bound`` may be shorter."""
    cols = [_col(c) for c in cols][: len(bound)]
    casts = list(casts or [None] * len(cols))
    expr = _lt(cols[-1], bound[len(cols) - 1], casts[len(cols) - 1])
    for c, v, t in reversed(list(zip(cols[:-1], bound, casts))):
        expr = _lt(c, v, t) | (_eq(c, v, t) & expr)
    return expr


def in_range(cols: Sequence, start=None, end=None, casts=None) -> Column:
    """``start <= key < end``; an open (all-null or None) bound is unbounded."""
    terms = []
    if not is_open(start):
        terms.append(key_ge(cols, start, casts))
    if not is_open(end):
        terms.append(key_lt(cols, end, casts))
    return reduce(lambda a, b: a & b, terms) if terms else F.lit(True)


def route(cols: Sequence, splits: Sequence[Sequence], casts=None) -> Column:
    """The range id of a key: the number of split points ``<=`` the key.

    ``splits`` must be in ascending key order; ``k`` split points give
    ranges ``0..k``.  They travel as one constant array that each row searches
    by halving steps, whatever their number, with no join or shuffle.
    """
    if not splits:
        return F.lit(0)
    casts = list(casts or [None] * len(cols))
    names = [f"k{i}" for i in range(len(cols))]
    types = [t or _type_of(split[i] for split in splits) for i, t in enumerate(casts)]
    # One text, cast as a whole: thousands of literals would take seconds to plan, each time anew.
    text = json.dumps([{n: None if v is None else str(v) for n, v in zip(names, split)} for split in splits])
    points = F.from_json(F.lit(text), _array_type(names, ["string"] * len(names))).cast(_array_type(names, types))
    key = F.struct(*[(c.cast(t) if t else c).alias(n) for c, t, n in zip(map(_col, cols), casts, names)])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(splits).bit_length()))])

    def further(at: Column, step: Column) -> Column:
        return F.when((at + step <= len(splits)) & (key >= F.element_at(points, at + step)), at + step).otherwise(at)

    return F.aggregate(steps, F.lit(0), further).cast("int")


def _array_type(names: Sequence[str], types: Sequence[str]) -> str:
    return "array<struct<" + ",".join(f"{n}:{t}" for n, t in zip(names, types)) + ">>"


def _type_of(values: Iterable) -> str:
    """The Spark type of Python key values; what is no number or boolean compares as text."""
    first = next((v for v in values if v is not None), None)
    return {bool: "boolean", int: "bigint", float: "double"}.get(type(first), "string")


def range_bounds(splits: Sequence[Sequence], range_id: int):
    """(start, end) bounds of a range; None marks an open end."""
    start = splits[range_id - 1] if range_id > 0 else None
    end = splits[range_id] if range_id < len(splits) else None
    return start, end


def sort_key(v):
    """Python sort key matching the tuple order above (nulls first, code points)."""
    return tuple((x is not None, x) for x in v)
