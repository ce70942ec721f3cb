"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or it is an optional system turn and then user
and assistant in turn, ending with the assistant.  A repair keeps, reroles or
deletes turns and inserts empty ones, at the least total cost.

The cheapest repair is a lightest derivation: an item says that so many turns
are read and which role was emitted last, and an edit deduces further items
from it.  Items are popped from an agenda in order of (cost, audit), where the
audit lists the initials of the edits so far.  Every edit adds to both, so an
item is final when it is popped, and the search ends with the goal item.

Spark sorts out the faults on hashes of the texts, however long a
conversation is.  What reaches the agenda is two letters a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby, pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshelf.llm.steps import settled

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1  # costs; the last is that of a turn which stays cut off
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}  # the role that can follow, by the initial before it
STRETCH = 256  # turns that one agenda covers
_SPACES = " \t\n\x0b\x0c\r"
_ORDER = ["turn", "role", "text_key"]


def lightest(turns: str, last: str, whole: bool) -> dict[str, tuple[int, str]]:
    """The least (cost, audit) of repairs that start after ``last``, by the initial emitted last.

    ``turns`` has two letters a turn: its role's initial, and b for blank, d
    for duplicate, t for truncated or a space.  With ``whole`` only repairs
    that end a conversation count, and the first one found is the result.
    """
    agenda, final = [(0, "", 0, last)], {}
    while agenda:
        cost, audit, at, last = heappop(agenda)
        if (at, last) in final:
            continue
        final[at, last] = cost, audit
        if at == len(turns) and whole and last in ("", "a"):
            return {last: (cost, audit)}
        following = NEXT[last][0]
        heappush(agenda, (cost + INSERT, audit + "I", at, following))
        if at < len(turns):
            initial, fault = turns[at:at + 2]
            heappush(agenda, (cost + DELETE, audit + "D", at + 2, last))
            if fault not in "bd":
                stays = cost + CUT_OFF * (fault == "t")
                heappush(agenda, (stays + REROLE, audit + "R", at + 2, following))
                if initial == following or (initial == "s" and not last):
                    heappush(agenda, (stays + KEEP, audit + "K", at + 2, initial))
    return {last: value for (at, last), value in final.items() if at == len(turns)}


@lru_cache(maxsize=10_000)
def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair, the least audit among equals; long conversations go stretch by stretch."""
    best = {"": (0, "")}
    for start in range(0, max(1, len(turns)), 2 * STRETCH):
        end = start + 2 * STRETCH
        found = [(cost + more, audit + further, last) for before, (cost, audit) in best.items()
                 for last, (more, further) in lightest(turns[start:end], before, end >= len(turns)).items()]
        best = {last: (cost, audit) for cost, audit, last in sorted(found, reverse=True)}
    return min(best.values())


def _keyed(turns: DataFrame) -> DataFrame:
    """The turns in plain types, with a key for each text."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("text_key"))


def _faults(turns: DataFrame) -> DataFrame:
    """``letters`` of each distinct turn, two for every time it stands there; see ``lightest``."""
    end = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    fault = F.when(end == "", "b").when(end.isin(".", "!", "?"), " ").otherwise("t")
    counted = settled(_keyed(turns).withColumn("fault", fault).groupBy("conv_id", *_ORDER, "fault").agg(F.count("*").cast("int").alias("n")))
    first = counted.where("fault != 'b'").groupBy("conv_id", "role", "text_key").agg(
        F.min(F.struct("turn")).alias("first"), F.sum("n").alias("times")).where("times > 1")
    first = first.select(F.col("conv_id").alias("of"), F.col("role").alias("by"), F.col("text_key").alias("key"), "first")
    found = counted.join(first, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by")) & (F.col("text_key") == F.col("key")), "left")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    own, again = F.concat(initial, "fault"), F.concat(initial, F.lit("d"))
    new = F.col("first").isNull() | F.col("first.turn").eqNullSafe(F.col("turn"))
    letters = F.when(F.col("fault") == "b", F.repeat(own, F.col("n"))).when(new, F.concat(own, F.repeat(again, F.col("n") - 1)))
    return found.select("conv_id", *_ORDER, letters.otherwise(F.repeat(again, F.col("n"))).alias("letters"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """For each ``conv_id`` its faults and the cheapest repair: ``cost`` and ``audit``, the initials of its edits.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read.  Turns stand in the order of ``turn``, null first, equal ones
    by role and text.  The first fault of a turn counts: ``blank``,
    ``duplicate`` (role and text stood earlier) or ``truncated`` (no ``.``,
    ``!`` or ``?`` at the end).  ``gaps`` counts missing turn numbers, and
    ``illegal`` neighbours whose roles can't follow each other.  A null role or
    text counts as a space, and rows with a null ``conv_id`` are one
    conversation.  An empty table gives no rows.
    """
    faults = settled(_faults(turns))
    # A long conversation is put together from the stretches that lie in one partition each.
    ranged = faults.repartitionByRange("conv_id", *_ORDER).withColumn("part", F.spark_partition_id())
    stretch = F.array_sort(F.collect_list(F.struct(*_ORDER, "letters")))
    stretches = ranged.groupBy("conv_id", "part").agg(stretch.alias("all")).select(
        "conv_id", F.struct(*[F.col("all")[0][c].alias(c) for c in _ORDER], F.array_join("all.letters", "").alias("letters")).alias("stretch"))
    whole = stretches.groupBy("conv_id").agg(F.array_join(F.array_sort(F.collect_list("stretch"))["letters"], "").alias("letters"))

    @F.pandas_udf("blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")
    def planned(conversations: pd.Series) -> pd.DataFrame:
        rows = []
        for turns in conversations:
            initials, faults = turns[::2], turns[1::2]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))
            rows.append((*map(faults.count, "bdt"), illegal, *cheapest_repair(turns)))
        return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    missing = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    gaps = faults.select("conv_id", "turn").distinct().groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).cast("bigint").alias("gaps"))
    gaps = gaps.withColumnRenamed("conv_id", "of")
    plans = whole.select("conv_id", planned("letters").alias("plan"))
    return plans.join(gaps, F.col("conv_id").eqNullSafe(F.col("of"))).select("conv_id", "gaps", "plan.*")


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, Iterable[tuple[str, str]]]]:
    """Each conversation with its turns after the edits; they are to be read before the next one."""
    def turns(rows):
        edits, last = iter(next(rows)[3]), ""
        for _, role, text, _ in rows:
            for edit in edits:
                if edit == "I":
                    yield NEXT[last], ""
                    last = NEXT[last][0]
                    continue
                if edit != "D":
                    role = NEXT[last] if edit == "R" else role
                    yield role, text
                    last = role[0]
                break
        for _ in edits:
            yield NEXT[last], ""
            last = NEXT[last][0]

    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    for conversation, own in groupby(rows, key=lambda row: row[0]):
        yield conversation, turns(own)


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's audit and then its turns in order, in one partition, read as a stream."""
    turns = _keyed(turns).withColumn("audit", F.lit(None).cast("string"))
    both = turns.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER).select(F.col("conv_id").cast("string"), "role", "text", "audit")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` (from 0, without gaps), ``role`` and ``text`` after the edits of ``plans``."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for conversation, edited in _edited(batches):
            made = []
            for turn, (role, text) in enumerate(edited):
                made.append((conversation, turn, role, text))
                if len(made) == 1000:
                    yield pd.DataFrame(made, columns=["conv_id", "turn", "role", "text"])
                    made = []
            yield pd.DataFrame(made, columns=["conv_id", "turn", "role", "text"])

    made = _with_plans(turns, plans).mapInPandas(rows, "conv_id string, turn bigint, role string, text string")
    return made.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repair_report(turns: DataFrame) -> DataFrame:
    """``repair_plans`` with ``repaired_sha256``, a digest of the repaired turns as lines of ``role:text``."""
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for conversation, edited in _edited(batches):
            digest = hashlib.sha256()
            for turn, (role, text) in enumerate(edited):
                digest.update(f"{'\n' if turn else ''}{role}:{text}".encode())
            found.append((conversation, digest.hexdigest()))
            if len(found) == 1000:
                yield pd.DataFrame(found, columns=["of", "repaired_sha256"])
                found = []
        yield pd.DataFrame(found, columns=["of", "repaired_sha256"])

    plans = settled(repair_plans(turns))
    made = _with_plans(turns, plans).mapInPandas(digests, "of string, repaired_sha256 string")
    return plans.join(made, F.col("conv_id").cast("string").eqNullSafe(F.col("of"))).drop("of")
