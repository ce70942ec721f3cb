"""Regular-expression matches with their positions, in built-in Spark functions.

Spark returns the matches of a pattern, but not where they are.  A text split
at a pattern gives the pieces between its matches, so the lengths of pieces
and matches add up to every match's position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:bigint,end:bigint,text:string,score:double>"


def matched_spans(
    text: Column,
    kind: str,
    pattern: str,
    score: Callable[[Column, Column], Column] | None = None,
    keep: Callable[[Column, Column], Column] | None = None,
    needs: Column | None = None,
    context: int = 40,
) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` as an array of spans.

    ``start`` and ``end`` count code points, end exclusive.  ``keep`` and
    ``score`` take the matched text and its surroundings (up to ``context``
    characters on each side, lower case) and say whether the match counts and
    with which score; by default all do, with 1.0.  ``needs`` is a cheap
    condition without which the pattern cannot match, such as a digit.
    """

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["piece"])
        end = start + F.coalesce(F.length(x["found"]), F.lit(0))
        around = F.lower(F.concat_ws(" ", F.right(x["piece"], F.lit(context)), F.left(x["after"], F.lit(context))))
        ok = x["found"].isNotNull()
        if keep is not None:
            ok = ok & keep(x["found"], around)
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), x["found"].alias("text"),
            (score(x["found"], around) if score else F.lit(1.0)).alias("score"))
        return F.struct(end.cast("bigint").alias("at"),
                        F.when(ok, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    def located(cut: Column) -> Column:
        steps = F.arrays_zip(cut["piece"], cut["found"],
                             F.slice(cut["piece"], F.lit(2), F.size(cut["piece"])).alias("after"))
        return F.when(F.size(cut["found"]) > 0, F.aggregate(steps, begin, step, lambda acc: acc["spans"])).otherwise(none)

    none = F.array().cast(f"array<{SPAN}>")
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    # A one-element array makes both cuts named values, each computed once.
    cuts = F.array(F.struct(F.split(text, pattern, -1).alias("piece"),
                            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")))
    spans = F.element_at(F.transform(cuts, located), 1)
    return spans if needs is None else F.when(needs, spans).otherwise(none)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
