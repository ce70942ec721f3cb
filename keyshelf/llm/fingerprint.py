"""Context-triggered piecewise fingerprints: similar texts get similar short strings.

A rolling hash over the last seven bytes decides where a piece ends, so an
edit changes only the pieces around it.  Each piece becomes one character.
The block size, a power of two, is the smallest that gives at most 64 piece
ends; the signature is kept for it and for twice it, so texts whose block
sizes differ by one step can still be compared.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyshelf.session import keep

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_WINDOW = 7
_MOST_ENDS = 64
_RUN = 4


def _rolling(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each byte and the six before it."""
    mixed = np.zeros(len(data), dtype=np.uint32)
    wide = data.astype(np.uint32) + np.uint32(1)
    for back in range(min(_WINDOW, len(data))):
        mixed[back:] += wide[: len(data) - back] * np.uint32(pow(0x9E3779B1, back + 1, 1 << 32))
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x85EBCA6B)
    mixed ^= mixed >> np.uint32(13)
    return mixed


def _signature(raw: memoryview, ends: np.ndarray) -> str:
    marks, start = [], 0
    for end in [*ends.tolist(), len(raw)]:
        if end > start:
            marks.append(_ALPHABET[zlib.crc32(raw[start:end]) & 63])
        start = end
    return "".join(marks)


def fingerprint(text: str | None) -> str:
    """``block:signature:signature at twice the block``; an empty or null text gives ``1::``."""
    raw = (text or "").encode()
    hashes = _rolling(np.frombuffer(raw, dtype=np.uint8))
    ends, step = np.arange(len(raw)), 0
    while len(ends) > _MOST_ENDS:
        step += 1
        ends = ends[hashes[ends] < (1 << 32 >> step)]
    wider = ends[hashes[ends] < (1 << 32 >> (step + 1))]
    view = memoryview(raw)
    return f"{1 << step}:{_signature(view, ends + 1)}:{_signature(view, wider + 1)}"


def _common_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, a bit vector per row of the table."""
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for c in b:
        hit = row & where.get(c, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def _alike(a: str, b: str) -> float:
    """One minus the edit distance (insertions and deletions) over the joint length; 0 without a common run."""
    if a == b:
        return 1.0
    run = min(_RUN, len(a), len(b))
    if not run or {a[i:i + run] for i in range(len(a) - run + 1)}.isdisjoint(b[i:i + run] for i in range(len(b) - run + 1)):
        return 0.0
    return 2 * _common_length(a, b) / (len(a) + len(b))


def likeness(one: str, other: str) -> float:
    """How alike two fingerprints are, 0 to 1; 0 when their block sizes are more than one step apart."""
    if one == other:
        return 1.0
    (x, a1, a2), (y, b1, b2) = one.split(":"), other.split(":")
    x, y = int(x), int(y)
    if x == y:
        return max(_alike(a1, b1), _alike(a2, b2) if min(len(a2), len(b2)) >= 16 else 0.0)
    if x == 2 * y:
        return _alike(a1, b2)
    return _alike(a2, b1) if y == 2 * x else 0.0


_ROWS = """seam int, doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string,
 near_edited double, near_next double, text string"""


def _compared(doc_id, text: str, mark: str, next_text: str, next_mark: str) -> tuple:
    changed = len(text) // 3
    edited = text[: len(text) - changed] + next_text[:changed]
    edited_mark = fingerprint(edited)
    return (None, doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), mark, edited_mark,
            likeness(mark, edited_mark), likeness(mark, next_mark), None)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["seam", "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                        "near_edited", "near_next", "text"])
    return frame.astype({"seam": "Int32", "doc_id": "Int64", "n_chars": "Int64", "near_edited": "float64", "near_next": "float64"})


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited form, and their likeness to it and to the next text.

    ``docs`` holds ``doc_id`` and ``text``; the next row is the one with the
    next smaller id, and the first row follows the last.  Null ids come last,
    rows of equal id in an order their texts fix.  The edited form ends in the
    begin of the next text instead of the text's own last third.  A single row
    is its own neighbour; a null text counts as empty.

    Rows are dealt out by range, so neighbours meet in one task.  Only each
    range's first and last row, whose neighbour lies elsewhere, are joined up
    afterwards.
    """

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                now = (doc_id, text, fingerprint(text))
                if before is None:  # the range's first row, for the range before
                    rows.append((0, doc_id, None, None, now[2], None, None, None, text))
                else:
                    rows.append(_compared(*before, *now[1:]))
                before = now
            yield _frame(rows)
        if before is not None:
            yield _frame([(1, before[0], None, None, before[2], None, None, None, before[1])])

    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    rows = keep(
        docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(within, _ROWS)
        .withColumn("range_no", F.spark_partition_id()))

    @F.pandas_udf(_ROWS)
    def joined(doc_id: pd.Series, text: pd.Series, mark: pd.Series, next_text: pd.Series, next_mark: pd.Series) -> pd.DataFrame:
        return _frame([_compared(*x) for x in zip(doc_id, text, mark, next_text, next_mark)])

    # Two rows for each range, however many rows the table has.
    ends = rows.where(F.col("seam").isNotNull())
    by_range = Window.orderBy("range_no", "seam")
    following = lambda c: F.coalesce(F.lead(c).over(by_range), F.first(c).over(by_range))
    last = (
        ends.withColumns({"next_text": following("text"), "next_mark": following("fingerprint")}).where("seam = 1")
        .select(joined("doc_id", "text", "fingerprint", "next_text", "next_mark").alias("r")).select("r.*"))
    return rows.where(F.col("seam").isNull()).drop("range_no").unionByName(last).drop("seam", "text")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, compared with an edited form and with the next document."""
    return compare_neighbours(spark.read.parquet(f"{folder}/documents.parquet"))
