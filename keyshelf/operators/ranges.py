"""Key ranges: their bounds and contents, split-point choice and rebalancing,
and per-range statistics of key sets.

Split points are table metadata (one key per range boundary) and are the
only thing these operators bring to the driver, together with per-range or
per-partition counts; rows and key sets stay on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshelf.functions.keys import route, sort_key
from keyshelf.operators.layout import global_positions


def range_bounds_frame(splits: DataFrame) -> DataFrame:
    """One row per range of a split frame (split_no, id, name): range_id and
    its start and end keys; the open ends of the first and last range are null."""
    s = splits.select(F.col("split_no").cast("int").alias("split_no"), "id", "name")
    starts = s.select(F.col("split_no").alias("range_id"),
                      F.col("id").alias("start_id"), F.col("name").alias("start_name"))
    ends = s.select((F.col("split_no") - 1).alias("range_id"),
                    F.col("id").alias("end_id"), F.col("name").alias("end_name"))
    ids = starts.select("range_id").unionByName(s.sparkSession.range(1).select(F.lit(0).alias("range_id")))
    return ids.join(starts, "range_id", "left").join(ends, "range_id", "left")


def range_contents(rows: DataFrame, key: Sequence[str], bounds: DataFrame) -> DataFrame:
    """Per range of ``bounds``: first and last key present and the row count
    (null, null, 0 for an empty range).  ``rows`` carry ``range_id``."""
    k = F.struct(*key)
    stats = rows.groupBy("range_id").agg(
        F.min(k).alias("_first"), F.max(k).alias("_last"), F.count(F.lit(1)).alias("n_rows"))
    out = bounds.join(stats, "range_id", "left")
    return out.select(
        F.col("range_id").cast("int").alias("range_id"), "start_id", "start_name", "end_id", "end_name",
        *[F.col("_first." + c).alias("first_" + c) for c in key],
        *[F.col("_last." + c).alias("last_" + c) for c in key],
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )


ROWS_PER_RANGE = 4_000_000
FEWEST_SPLITS = 15
MOST_SPLITS = 2048


def choose_splits(df: DataFrame, key: Sequence[str], k: int | None = None, per_range: int = 400,
                  seed: int = 17) -> list[list]:
    """``k`` split points that cut ``df`` into ``k + 1`` ranges of about equal size.

    Without ``k`` the count follows the size: one range per ``ROWS_PER_RANGE``
    rows, at least ``FEWEST_SPLITS`` and at most ``MOST_SPLITS`` split points.

    A Bernoulli sample of about ``per_range * (k + 1)`` keys (a bounded
    number, whatever the table size) is brought to the driver, sorted, and
    cut at its quantiles: each range's expected share is exact and its
    standard error about ``1/sqrt(per_range)``.  Repeated sampled keys are
    dropped, so the points are strictly ascending.
    """
    key = list(key)
    n = df.count()
    if k is None:
        k = min(MOST_SPLITS, max(FEWEST_SPLITS, math.ceil(n / ROWS_PER_RANGE) - 1))
    if n == 0 or k <= 0:
        return []
    want = per_range * (k + 1)
    frac = min(1.0, want / n)
    sample = df.select(*key).where(F.col(key[0]).isNotNull())
    if frac < 1.0:
        sample = sample.sample(False, frac, seed)
    pts = sorted({tuple(r) for r in sample.collect()}, key=sort_key)
    if not pts:
        return []
    chosen = []
    for i in range(1, k + 1):
        p = pts[min(len(pts) - 1, (i * len(pts)) // (k + 1))]
        if not chosen or sort_key(p) > sort_key(chosen[-1]):
            chosen.append(p)
    return [list(p) for p in chosen]


def rebalance(df: DataFrame, key: Sequence[str], splits: list[list], cap: int) -> list[dict]:
    """Split every range holding more than ``cap`` rows at its median key,
    repeatedly, until none does.

    Works on positions in the global key order: one routing pass counts each
    range (so each split point's position is known), the halving runs on
    those numbers alone, and one positional pass fetches the keys at the new
    boundary positions.  Returns the final split points in key order with
    ``added`` and the row count of the range each one starts.
    """
    key = list(key)
    counts = {r[0]: r[1] for r in df.select(route(key, splits).alias("r")).groupBy("r").count().collect()}
    k = len(splits)
    pos = []  # start position (0-based) of each range 0..k
    acc = 0
    for r in range(k + 1):
        pos.append(acc)
        acc += counts.get(r, 0)
    n = acc
    bounds = [(pos[r], splits[r - 1] if r > 0 else None) for r in range(k + 1)]  # (position, split or None)
    marks = {p for p, _ in bounds}
    changed = True
    added: set[int] = set()
    edges = sorted(marks)
    while changed:
        changed = False
        nxt = []
        for i, p in enumerate(edges):
            end = edges[i + 1] if i + 1 < len(edges) else n
            nxt.append(p)
            c = end - p
            if c > cap:
                mid = p + c // 2
                nxt.append(mid)
                added.add(mid)
                changed = True
        edges = sorted(set(nxt))
    new_pos = sorted(added - marks)
    found = {}
    if new_pos:
        ranked = global_positions(df.select(*key), key)
        wanted = [p + 1 for p in new_pos]
        for r in ranked.where(F.col("pos").isin(wanted)).collect():
            found[int(r["pos"]) - 1] = [r[c] for c in key]
    points = [(p, s, False) for p, s in bounds if s is not None] + [(p, found[p], True) for p in new_pos]
    points.sort(key=lambda t: (t[0], sort_key(t[1])))
    out = []
    for i, (p, s, is_new) in enumerate(points):
        end = points[i + 1][0] if i + 1 < len(points) else n
        out.append({"split": s, "added": is_new, "n_rows": end - p})
    return out


def cap_for(n: int, parts: int = 50) -> int:
    return max(1, math.ceil(n / parts))
