"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel chunks.

A text longer than one chunk is cut into overlapping chunks that different
tasks pre-tokenise at the same time.  Where a chunk's scan and the scan of the
chunk before it reach the same pre-token boundary, they agree from there on,
so the text is divided at that point and each piece is encoded by itself.
Where no such point lies in the overlap, the neighbouring pieces stay
together.  Decoding joins the raw bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from keyshelf.session import keep

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 32_768
OVERLAP = 1_024
SLICE = 128  # texts that a task holds with their ids at a time


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 token and id per line)."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f) if token}


@lru_cache(maxsize=2)
def _encoder(path: str):
    import tiktoken

    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def _tokens(path: str) -> list[bytes]:
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _boundaries(text: str, start: int) -> set[int]:
    import regex

    return {m.end() for m in regex.finditer(PATTERN, text, pos=start)}


def seam(window: str, start: int, overlap: int) -> int | None:
    """Where the scan of ``window`` from its begin and the one from ``start`` agree, within ``overlap``.

    Only a boundary between a character that is no white space and white space
    counts: no pre-token crosses it, whatever stands further left or right.
    """
    both = _boundaries(window, 0) & _boundaries(window, start)
    fit = [p for p in both if start <= p < min(start + overlap, len(window)) and not window[p - 1].isspace() and window[p].isspace()]
    return min(fit, default=None)


def _in_slices(frame: DataFrame, made: dict[str, tuple[pa.DataType, Callable]], schema: StructType) -> DataFrame:
    """``frame`` with columns made from its last one, which goes.

    Each function takes what the one before it made.  All run in one Python
    process per task, on a few rows at a time, and other columns pass through.
    """
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                columns, values = part.columns[:-1], part.columns[-1].to_pylist()
                for kind, function in made.values():
                    values = [function(v) for v in values]
                    columns.append(pa.array(values, kind))
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names[:-1], *made])

    return frame.mapInArrow(added, schema)


def encode(docs: DataFrame, ranks: str, text: str = "text", out: str = "ids", decoded: str | None = None,
           chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with the token ids of each text, without special tokens, in column ``out``.

    With ``decoded`` the same pass also decodes them, into a column of that
    name.  A column of either name in ``docs`` is replaced.  ``ranks`` is the
    path of a rank file that every executor can read.  A null text encodes
    like an empty one, to no ids.  Repeated rows stay repeated; an empty table
    gives an empty one.
    """
    def ids(value: str) -> np.ndarray:
        return _encoder(ranks).encode_to_numpy(value, disallowed_special=()).astype("int32")

    @F.pandas_udf("array<int>")
    def piece_ids(pieces: pd.Series) -> pd.Series:
        return pieces.map(ids)

    @F.pandas_udf("array<int>")
    def seams(windows: pd.Series) -> pd.Series:
        return pd.Series([[seam(w, overlap, overlap) for w in row] for row in windows])

    body = F.coalesce(F.col(text), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (out, decoded)]
    fields = [docs.schema[c] for c in docs.columns if c not in (out, decoded)]
    made = {out: (pa.list_(pa.int32()), ids)}
    schema = StructType([*fields, StructField(out, ArrayType(IntegerType()))])
    if decoded:
        made[decoded] = pa.binary(), lambda row: _joined(ranks, row)
        schema = schema.add(decoded, BinaryType())
    short = _in_slices(docs.where(F.length(body) <= chunk).select(*kept, body.alias("text to encode")), made, schema)

    # Row numbers tell repeated rows apart; the checkpoint fixes them for later retries.
    long = keep(docs.where(F.length(body) > chunk).select(
        F.monotonically_increasing_id().alias("row_no"), F.struct(*kept).alias("row"), body.alias("body")))
    cuts = F.sequence(F.lit(chunk), F.length("body") - 1, F.lit(chunk))
    windows = F.transform(cuts, lambda c: F.substr("body", c - overlap + 1, F.lit(2 * overlap)))
    ends = F.filter(F.zip_with(cuts, "seams", lambda c, s: c - overlap + s), lambda p: p.isNotNull())
    pieces = (
        long.withColumn("seams", seams(windows))
        .select("row_no", "body", ends.alias("ends"))
        .select("row_no", "body", F.posexplode(F.arrays_zip(
            F.concat(F.array(F.lit(0)), "ends").alias("start"),
            F.concat("ends", F.array(F.length("body"))).alias("end"))).alias("piece_no", "piece"))
        .select("row_no", "piece_no", F.substr("body", F.col("piece.start") + 1, F.col("piece.end") - F.col("piece.start")).alias("piece"))
        .repartition("row_no", "piece_no")
    )
    joined = pieces.select("row_no", F.struct("piece_no", piece_ids("piece").alias("ids")).alias("part")).groupBy("row_no").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["ids"])).alias("joined"))
    whole = long.select("row_no", "row").join(joined, "row_no").select("row.*", F.col("joined").alias(out))
    return short.unionByName(decode(whole, ranks, out, decoded) if decoded else whole)


def _joined(ranks: str, ids: Iterable[int] | None) -> bytes:
    return b"" if ids is None else b"".join(map(_tokens(ranks).__getitem__, ids))


def decode(frame: DataFrame, ranks: str, ids: str = "ids", out: str = "bytes") -> DataFrame:
    """``frame`` with the joined raw bytes of the token ids in column ``out``; null ids give no bytes."""
    kept = [c for c in frame.columns if c != out]
    schema = StructType([*[frame.schema[c] for c in kept], StructField(out, BinaryType())])
    given = frame.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{ids}`").alias("ids to decode"))
    return _in_slices(given, {out: (pa.binary(), lambda row: _joined(ranks, row))}, schema)


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    tokens = encode(docs, ranks, decoded="bytes")
    return tokens.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
