"""Near copies: sets of word n-grams joined by Jaccard similarity, without all pairs of a group.

Texts with equal sets count as one.  Each set is indexed under its rarest
n-grams, as many as any similar set must share one of (prefix filter).  A few
sets under one n-gram are compared with each other, more of them with a
leader, the most copied one.  Two sets that both resemble the leader are
linked through it.  If one of them does not, the two can only be similar when
they differ from the leader in common n-grams, so those differences are
indexed in turn, again by prefix, and length, position and suffix filters
leave few pairs to verify.  A large group of near copies thus costs about as
many comparisons as it has members, and no link is lost.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf.llm.components import components
from keyshelf.llm.steps import discard, settled
from keyshelf.llm.words import FOLDED, run_numbers, word_numbers

# N-gram frequencies are kept by hash, in a counter for about this many bytes of
# text, but in no more than MOST_COUNTERS (32 MB).  They only set the order in
# which n-grams are indexed, so their precision is no matter of correctness.
BYTES_PER_COUNTER = 128
MOST_COUNTERS = 1 << 24
_BLOCK = 1 << 16  # counters sent in one row
# Sets that share an n-gram are compared with a leader if they are more than this, else with each other.
SMALL = 8
_PARTS = 4


def _all_grams(text: str | None, n_words: int) -> np.ndarray:
    words = word_numbers((text or "").encode(), FOLDED)
    return run_numbers(words, min(n_words, len(words))) if len(words) else words


def _grams(text: str | None, n_words: int) -> np.ndarray:
    """The distinct n-grams of a text as sorted numbers; a shorter text is one n-gram, an empty one has none."""
    return np.unique(_all_grams(text, n_words))


# Many texts are compared with the same leader one after the other.
@lru_cache(maxsize=32)
def _grams_again(text: str, n_words: int) -> np.ndarray:
    return _grams(text, n_words)


def gram_frequencies(docs: DataFrame, n_words: int) -> np.ndarray:
    """How often n-grams of each counter occur in all texts, up to 65,535 times."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counters = min(MOST_COUNTERS, max(_BLOCK, 1 << (n_bytes // BYTES_PER_COUNTER).bit_length()))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(counters, dtype=np.uint32)
        for batch in batches:
            for text in batch["text"]:
                slots, n = np.unique(_all_grams(text, n_words) % counters, return_counts=True)
                total[slots] += n.astype(np.uint32)
        for no, block in enumerate(total.reshape(-1, _BLOCK)):
            if block.any():
                yield pd.DataFrame({"block": [no], "counts": [zlib.compress(block.tobytes(), 1)]})

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for no, counts in zip(batch["block"], batch["counts"]):
                block = np.frombuffer(zlib.decompress(counts), dtype=np.uint32)
                totals[no] = totals.get(no, 0) + block.astype(np.int64)
        for no, total in totals.items():
            yield pd.DataFrame({"block": [no], "counts": [zlib.compress(np.minimum(total, 65535).astype(np.uint16).tobytes(), 1)]})

    row = "block int, counts binary"
    frequencies = np.zeros((counters // _BLOCK, _BLOCK), dtype=np.uint16)
    for no, counts in docs.select("text").mapInPandas(counted, row).repartition("block").mapInPandas(added, row).collect():
        frequencies[no] = np.frombuffer(zlib.decompress(counts), dtype=np.uint16)
    return frequencies.ravel()


def _indexed(docs: DataFrame, n_words: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """Of each text the size of its set, a key of the set, the n-grams it is indexed under, rarest first,
    and how many of all n-grams fall in each of 32 parts of the number range."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                grams = _grams(text, n_words)
                n = len(grams)
                rare_first = grams[np.argsort(frequencies[grams % len(frequencies)], kind="stable")]
                prefix = rare_first[: n - -(-n * percent // 100) + 1]
                parts = np.bincount((grams >> np.uint64(59)).astype(np.int64), minlength=32)
                found.append((n, hashlib.blake2b(grams.tobytes(), digest_size=16).digest(), prefix.view(np.int64), parts))
            made = pd.DataFrame(found, columns=["n", "set_key", "prefix", "parts"])
            yield pd.concat([batch[["doc_id", "text_hash"]].reset_index(drop=True), made], axis=1)

    return docs.mapInPandas(rows, "doc_id bigint, text_hash bigint, n int, set_key binary, prefix array<bigint>, parts array<int>")


def _suffix_parts(edits: np.ndarray, upto: int) -> list[list[int]]:
    """For each of the first ``upto`` elements, how many it and those after it have in each part of the number range."""
    part = np.eye(_PARTS, dtype=np.int32)[(edits >> np.uint64(62)).astype(np.int64)]
    return part[::-1].cumsum(axis=0)[::-1][:upto].tolist()


def compare_with_leader(own: np.ndarray, leader: np.ndarray, percent: int) -> tuple:
    """Size of the first set, whether it resembles the second, and the differences under which it is to be indexed.

    Let a and b count the n-grams that a set lacks and adds against the leader.
    For a set x that is not similar to the leader, ``gap = percent * (|leader| + b) - 100 * (|leader| - a)``
    is positive, and a set y is similar to x only if they share at least
    ``(gap of x + cost of y) / (100 + percent)`` differences, with ``cost = percent * b + 100 * a``.
    """
    added = np.setdiff1d(own, leader, assume_unique=True)
    lacking = np.setdiff1d(leader, own, assume_unique=True)
    a, b, n = len(lacking), len(added), len(leader)
    gap = percent * (n + b) - 100 * (n - a)
    cost = percent * b + 100 * a
    edits = np.concatenate([added, lacking])  # what few sets share comes first
    # A similar set differs from this one in at most `spare` n-grams, so it differs from the leader in `other` or more.
    spare = (100 - percent) * len(own) // percent
    other = max(0, len(edits) - spare)
    as_base = -(-(max(1, percent * other - (100 - percent) * n) + cost) // (100 + percent))
    base = max(0, len(edits) - as_base + 1)
    probe = 0
    if gap > 0:
        as_probe = -(-(gap + percent * other) // (100 + percent))
        probe = max(0, len(edits) - as_probe + 1)
    upto = max(base, probe)
    return len(own), gap <= 0, gap, cost, base, probe, edits[:upto].view(np.int64), _suffix_parts(edits, upto)


_COMPARED = "a bigint, b bigint, n int, linked boolean, gap bigint, cost bigint, base int, probe int, edits array<bigint>, rest array<array<int>>"


def similar_texts(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``, and whether it is the first of its component.

    Two texts are linked when the Jaccard similarity of their sets of
    ``n_words``-grams is at least ``percent`` of 100, the case of A to Z aside.
    ``component_id`` is the smallest ``doc_id`` that links lead to.  A text of
    fewer words is one n-gram; an empty or null one has none, is linked with
    nothing and is its own component.  Repeated rows and ids stay.  Null ids
    never become a component's id, unless it has no other.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    rows = settled(_indexed(docs, n_words, percent, gram_frequencies(docs, n_words)).withColumn("row_no", F.monotonically_increasing_id()))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "row_no"))
    sets = settled(rows.where("n > 0").groupBy("set_key").agg(F.count("*").alias("copies"), first.alias("row")).withColumn("set_no", F.col("row.row_no")))

    # Only sets of similar size can be similar, so each is entered in the band of its size and in the next one.
    band = F.floor(F.log("n") / (1.001 * math.log(100 / percent))).cast("int")
    bases = settled(rows.select(F.col("row_no").alias("set_no"), "n", "prefix").join(sets.select("set_no", "copies"), "set_no"))
    grams = bases.select("set_no", "copies", "n", F.explode("prefix").alias("gram"))
    often = settled(grams.groupBy("gram").count().where("count > 1").select("gram"))
    shared = settled(grams.join(often, "gram", "left_semi").select("set_no", "copies", "gram", F.explode(F.array(band, band + 1)).alias("band")))
    discard(bases)
    buckets = shared.groupBy("gram", "band").agg(F.count("*").alias("size"), F.max(F.struct("copies", "set_no")).alias("top")).where("size > 1")
    members = settled(shared.join(buckets.select("gram", "band", "size", F.col("top.set_no").alias("top")), ["gram", "band"]))
    pairs = settled(members.where((F.col("size") > SMALL) & (F.col("set_no") != F.col("top"))).select(F.col("set_no").alias("a"), F.col("top").alias("b")).distinct())
    discard(shared)

    # The few sets of a small bucket are paired with each other; sizes of sets and of their parts rule most pairs out.
    both = F.flatten(F.transform("m", lambda x: F.transform(F.filter("m", lambda y: y < x), lambda y: F.struct(y.alias("a"), x.alias("b")))))
    direct = members.where(F.col("size") <= SMALL).groupBy("gram", "band").agg(F.collect_list("set_no").alias("m")).select(
        F.explode(both).alias("p")).select("p.*").distinct()
    for side in ("a", "b"):
        direct = direct.join(rows.select(F.col("row_no").alias(side), F.col("n").alias(f"{side}_n"), F.col("parts").alias(f"{side}_parts")), side)
    shareable = F.aggregate(F.zip_with("a_parts", "b_parts", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    direct = settled(direct.where(shareable * (100 + percent) >= (F.col("a_n") + F.col("b_n")) * percent).select("a", "b"))
    discard(members)

    # The texts of compared sets, one for each set.
    wanted = pairs.unionByName(direct).select(F.explode(F.array("a", "b")).alias("set_no")).distinct()
    wanted = sets.select("set_no", F.xxhash64("row.doc_id").alias("id_hash"), F.col("row.text_hash").alias("text_hash")).join(wanted, "set_no")
    hashes = ["text_hash", "id_hash"]
    texts = settled(docs.withColumn("id_hash", F.xxhash64("doc_id")).join(wanted, hashes).dropDuplicates(hashes).select("set_no", "text"))

    def with_texts(some: DataFrame) -> DataFrame:
        return some.join(texts.select(F.col("set_no").alias("a"), F.col("text").alias("one")), "a").join(
            texts.select(F.col("set_no").alias("b"), F.col("text").alias("other")), "b")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [compare_with_leader(_grams(x, n_words), _grams_again(y, n_words), percent) for x, y in zip(batch["one"], batch["other"])]
            made = pd.DataFrame(found, columns=["n", "linked", "gap", "cost", "base", "probe", "edits", "rest"])
            yield pd.concat([batch[["a", "b"]].reset_index(drop=True), made], axis=1)

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = [(len(np.intersect1d(x := _grams(s, n_words), y := _grams_again(t, n_words), assume_unique=True)), len(x) + len(y))
                     for s, t in zip(batch["one"], batch["other"])]
            yield batch.loc[[100 * both >= percent * (total - both) for both, total in sizes], ["a", "b"]]

    against = settled(with_texts(pairs).mapInPandas(compared, _COMPARED))
    edits = against.select("a", "b", "n", "gap", "cost", "base", "probe", F.posexplode(F.arrays_zip("edits", "rest")).alias("at", "e"))
    edits = edits.select("a", "b", "n", "gap", "cost", "base", "probe", "at", F.col("e.edits").alias("edit"), F.col("e.rest").alias("rest"))
    probe = edits.where("at < probe").select(F.col("a").alias("x"), "b", F.col("n").alias("x_n"), "gap", "edit", F.col("rest").alias("x_rest"))
    base = edits.where("at < base").select("a", "b", "n", "cost", "edit", "rest")
    could_share = F.aggregate(F.zip_with("rest", "x_rest", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    candidates = (
        probe.join(base, ["b", "edit"]).where("x != a")
        .where((F.col("n") * 100 >= F.col("x_n") * percent) & (F.col("x_n") * 100 >= F.col("n") * percent))
        .where(could_share * (100 + percent) >= F.col("gap") + F.col("cost"))
        .select(F.least("a", "x").alias("a"), F.greatest("a", "x").alias("b")).unionByName(direct).distinct())
    links = against.where("linked").select("a", "b").unionByName(with_texts(candidates).mapInPandas(verified, "a bigint, b bigint"))

    rooted = sets.select("set_no", "set_key", "row").join(components(links).withColumnRenamed("node", "set_no"), "set_no", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "set_no"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("row").alias("first")), "root").select("set_key", "first")
    alone = F.col("n") == 0
    return rows.join(named, "set_key", "left").select(
        "doc_id", F.col("n").cast("bigint").alias("n_shingles"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        "text_hash", (alone | (F.col("first.row_no") == F.col("row_no"))).alias("is_first"))


def without_near_copies(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar texts, that of the smallest ``doc_id``; texts without words all stay."""
    first = similar_texts(docs, n_words, percent).where("is_first").select(F.col("doc_id").alias("first_id"), F.col("text_hash").alias("first_hash"))
    hashed = docs.withColumn("first_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    kept = hashed.join(first.distinct(), (hashed["first_hash"] == first["first_hash"]) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    return kept.dropDuplicates(["doc_id", "first_hash"]).drop("first_hash")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word shingles."""
    return similar_texts(spark.read.parquet(f"{folder}/documents.parquet"), n_words=3, percent=90).select("doc_id", "n_shingles", "component_id")
