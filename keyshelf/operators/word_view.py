"""Word views: for each word, the keys of the rows whose text holds it.

Words are the longest runs of Unicode letters, marks and numbers, compared
after full case folding.  The view is a keyed table under ``word + base key``,
so a search reads only the ranges of its words, and a frequent word spreads
over as many ranges as it fills.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keyshelf.operators.lookup import lookup_prefix
from keyshelf.operators.ranges import choose_splits
from keyshelf.operators.table import CHANGE, NEW, REMOVED, KeyedTable, create_table
from keyshelf.session import keep


@F.pandas_udf(StringType())
def _case_folded(texts: pd.Series) -> pd.Series:
    return texts.map(str.casefold, na_action="ignore")


def distinct_words(text: str) -> Column:
    """The different words of a text column as an array; null for a null text."""
    return F.array_distinct(F.regexp_extract_all(_case_folded(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))


def _entries(rows: DataFrame, key: Sequence[str], column: str) -> DataFrame:
    return rows.select(F.explode(distinct_words(column)).alias("word"), *key)


def create_word_view(base: KeyedTable, root: str, column: str, name: str = "main") -> KeyedTable:
    """Build the word view of a text column of ``base``."""
    entries = keep(_entries(base.read(columns=[*base.key, column]), base.key, column))
    key = ["word", *base.key]
    return create_table(entries, root, key, choose_splits(entries, key), name=name, check=False, extra={"words": column})


def refresh_word_view(view: KeyedTable, old_rows: DataFrame, new_rows: DataFrame) -> KeyedTable:
    """Bring a word view up to date with changed base rows.

    ``old_rows`` and ``new_rows`` are the rows of every changed key before and
    after the change.  Only words that enter or leave a row count, and only
    ranges that hold one of them are rewritten.
    """
    base_key, column = view.key[1:], view.desc["words"]
    old, new = (rows.select(*base_key, distinct_words(column).alias(side))
                for rows, side in ((old_rows, "old"), (new_rows, "new")))
    # Compared row by row, so that words that stay are never spread out.
    none = F.array().cast("array<string>")
    both = old.join(new, base_key, "full").select(*base_key, F.coalesce("old", none).alias("old"), F.coalesce("new", none).alias("new"))
    entry = lambda change: lambda word: F.struct(word.alias("word"), F.lit(change).alias(CHANGE))
    changed = F.concat(F.transform(F.array_except("old", "new"), entry(REMOVED)), F.transform(F.array_except("new", "old"), entry(NEW)))
    entries = keep(view.route(both.select(*base_key, F.inline(changed))))
    touched = [r[0] for r in entries.select("range_id").distinct().collect()]
    return view.change_ranges(entries, touched) if touched else view


def find_by_words(view: KeyedTable, searches: DataFrame, search: str, text: str) -> DataFrame:
    """Per search, the base keys of rows that hold every word of its text, in any order.

    ``search`` names the column that tells searches apart.  A text without
    words finds nothing.
    """
    asked = keep(searches.select(F.col(search), F.explode(distinct_words(text)).alias("word")).distinct())
    needed = asked.groupBy(search).agg(F.count("*").alias("n_words"))
    hits = lookup_prefix(view, asked, ["word"]).join(asked, "word")
    return hits.groupBy(search, *view.key[1:]).agg(F.count("*").alias("n_found")).join(needed, search).where(
        "n_found = n_words").select(search, *view.key[1:])
