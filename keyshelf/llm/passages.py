"""Passages that occur more than once, found by super-k-mers and removed.

A window is a fixed number of consecutive words.  Its minimiser is the
smallest of the hashed word runs inside it, so equal windows have equal
minimisers, and neighbouring windows mostly share one.  Windows in a row with
the same minimiser travel as one packed string to the bucket of that
minimiser, equal strings as one, and sorting the windows there counts them
exactly.  A minimiser that occurs once cannot belong to a repeated window; its
strings stay at home.  The buckets of minimisers with very many different
strings are spread by window instead, and counted by a distributed aggregation.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf.llm.words import run_numbers, word_bounds, word_numbers
from keyshelf.llm.steps import discard, settled

# Words in the runs that minimisers are chosen from, at most.
RUN = 12
# A minimiser with more different strings than this is counted window by window.
BUCKET = 2_000


def super_kmers(raw: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser of every stretch of windows with the same one."""
    run = min(RUN, window)
    numbers = run_numbers(word_numbers(raw), run)
    left = window - run + 1  # runs in a window
    if len(numbers) < left:
        return (np.zeros(0, dtype=np.int64),) * 3
    # The leftmost of equal runs counts, so a window that occurs twice in a text has two minimisers there.
    half = np.uint64(32)
    low = numbers >> half << half | np.arange(len(numbers), dtype=np.uint64)
    span = 1
    while span < left:
        step = min(span, left - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    places = (low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return starts, np.diff(np.append(starts, len(low))), numbers[places].view(np.int64)


def _windows(packed: bytes, window: int) -> list[bytes]:
    """The windows of a packed string, which has one space between words."""
    starts, ends = word_bounds(packed)
    return [packed[s:e] for s, e in zip(starts.tolist(), ends[window - 1:].tolist())]


def _repeated(strings: list[tuple[bytes, bytes, int]], window: int) -> Iterator[tuple[bytes, list[int]]]:
    """Of one bucket's strings (key, words, uses), the places of the windows that stand in them more than once."""
    windows = sorted((words, uses, key, place) for key, packed, uses in strings for place, words in enumerate(_windows(packed, window)))
    places = defaultdict(list)
    for _, same in groupby(windows, key=lambda w: w[0]):
        same = list(same)
        if len(same) > 1 or same[0][1] > 1:
            for _, _, key, place in same:
                places[key].append(place)
    yield from places.items()


def _uses(kmers: DataFrame) -> DataFrame:
    """The uses of minimisers that have more than one.

    A minimiser with a thousandth of all uses is hot.  There are at most a
    thousand of those, so they are sent to all tasks, and their uses stay where
    they are.
    """
    counted = settled(kmers.groupBy("minimiser").agg(F.count("*").alias("n")).where("n > 1").select("minimiser", "n"))
    total = kmers.count()
    hot = F.broadcast(counted.where(F.col("n") * 1000 > total).select("minimiser"))
    rest = counted.where(F.col("n") * 1000 <= total).select("minimiser")
    return kmers.join(hot, "minimiser", "left_semi").unionByName(kmers.join(hot, "minimiser", "left_anti").join(rest, "minimiser", "left_semi"))


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``text_hash``, ``n_chars`` and ``starts`` (word numbers of windows that occur again) of texts that have any.

    ``docs`` holds ``doc_id``, ``text``, ``text_hash`` and ``n_chars``.
    """

    def minimisers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["minimisers"] = [super_kmers(t.encode(), window)[2] for t in batch.pop("text")]
            yield batch

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row for each packed string."""
        for batch in batches:
            found = []
            for text, text_hash, n_chars, copies, picked in zip(*[batch[c] for c in ("text", "text_hash", "n_chars", "copies", "picked")]):
                raw = text.encode()
                first, last = word_bounds(raw)
                starts, counts, keys = super_kmers(raw, window)
                for i in picked:
                    start, end = int(starts[i]), int(starts[i] + counts[i]) + window - 1
                    words = b" ".join(raw[a:b] for a, b in zip(first[start:end].tolist(), last[start:end].tolist()))
                    found.append((int(keys[i]), words, copies, text_hash, n_chars, start))
            yield pd.DataFrame(found, columns=["minimiser", "words", "copies", "text_hash", "n_chars", "start"])

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Counts bucket after bucket; the rows come sorted by minimiser."""
        rows, found = (row for batch in batches for row in batch.itertuples(index=False, name=None)), []
        for _, bucket in groupby(rows, key=lambda row: row[0]):
            found += _repeated([row[1:] for row in bucket], window)
            if len(found) > 5_000:
                yield pd.DataFrame(found, columns=["string", "places"])
                found = []
        yield pd.DataFrame(found, columns=["string", "places"])

    def apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row for each window."""
        for batch in batches:
            found = [(hashlib.md5(words).digest(), string, place, uses) for string, packed, uses in zip(batch["string"], batch["words"], batch["uses"])
                     for place, words in enumerate(_windows(packed, window))]
            yield pd.DataFrame(found, columns=["window", "string", "place", "uses"])

    text = ["text_hash", "n_chars"]
    kmers = docs.select(*text, "text").mapInPandas(minimisers, "text_hash bigint, n_chars int, minimisers array<bigint>")
    kmers = settled(kmers.select(*text, F.posexplode("minimisers").alias("no", "minimiser")))
    picked = _uses(kmers).groupBy(*text).agg(F.collect_set("no").alias("picked"))

    # Of equal texts one is packed, and stands for all.
    copies = docs.groupBy(*text).agg(F.count("*").alias("copies"), F.min("doc_id").alias("one_id"))
    one = docs.join(picked.join(copies, text), text).where(F.col("doc_id").eqNullSafe(F.col("one_id")))
    pack = "minimiser bigint, words binary, copies bigint, text_hash bigint, n_chars int, start int"
    found = settled(one.select("text", *text, "copies", "picked").mapInPandas(packed, pack).withColumn("string", F.unhex(F.md5("words"))))
    discard(kmers)

    # A passage that many texts share is packed into the same strings in all of them; each is counted once, with its uses.
    strings = settled(found.groupBy("minimiser", "string").agg(F.any_value("words").alias("words"), F.sum("copies").alias("uses")))
    uses = settled(found.select("string", *text, "start"))
    discard(found)
    large = strings.groupBy("minimiser").count().where(F.col("count") > BUCKET).select("minimiser")
    columns = ["string", "words", "uses"]
    small = (
        strings.join(large, "minimiser", "left_anti").select("minimiser", *columns).repartition("minimiser").sortWithinPartitions("minimiser")
        .mapInPandas(counted, "string binary, places array<int>"))
    windows = strings.join(large, "minimiser", "left_semi").select(*columns).mapInPandas(apart, "window binary, string binary, place int, uses bigint")
    often = windows.groupBy("window").agg(F.sum("uses").alias("n")).where("n > 1").select("window")
    spread = windows.join(often, "window", "left_semi").groupBy("string").agg(F.collect_list("place").alias("places"))
    starts = F.transform("places", lambda place: F.col("start") + place)
    return uses.join(small.unionByName(spread), "string").groupBy(*text).agg(F.array_distinct(F.flatten(F.collect_list(starts))).alias("starts"))


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` without the words that a repeated window covers, in columns ``n_words``, ``n_removed`` and ``kept``.

    A window of ``window`` words is repeated when its words also start
    anywhere else, in the same text or another.  All occurrences go, the first
    one too; windows are judged on the input.  ``kept`` is the remaining words
    joined by one space.  A null text has no words; repeated rows are copies of
    each other.  Of ``docs`` only ``doc_id`` and ``text`` are used and returned.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {"text_hash": F.xxhash64("text"), "n_chars": F.length("text")})
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, starts in zip(batch["text"], batch["starts"]):
                raw = text.encode()
                first, last = word_bounds(raw)
                gone = np.zeros(len(first) + 1, dtype=np.int64)
                if starts is not None:
                    starts = np.asarray(starts)
                    gone[starts] += 1
                    gone[starts + window] -= 1
                keep_word = gone.cumsum()[:-1] == 0
                kept = b" ".join(raw[a:b] for a, b in zip(first[keep_word].tolist(), last[keep_word].tolist()))
                found.append((len(first), len(first) - int(keep_word.sum()), kept.decode()))
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), pd.DataFrame(found, columns=["n_words", "n_removed", "kept"])], axis=1)

    marked = docs.join(repeated_windows(docs, window), ["text_hash", "n_chars"], "left").select("doc_id", "text", "starts")
    return marked.mapInPandas(without, f"doc_id {id_type}, n_words bigint, n_removed bigint, kept string")


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of every document without the passages of 35 words or more that occur again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_repeated_passages(docs, window=35).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
