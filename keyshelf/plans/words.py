"""Searches of ``emp`` by the words of its descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyshelf.functions.changes import valid_changes, winner_rows, winners
from keyshelf.operators.lookup import lookup
from keyshelf.operators.maintain import apply_versioned
from keyshelf.operators.word_view import create_word_view, find_by_words, refresh_word_view
from keyshelf.plans.changelog import CHANGE_RULES_SQL
from keyshelf.session import fresh_path, keep
from keyshelf.sources.catalog import keyed_table, store_table, working_copy


def _words_sql(column: str) -> str:
    folded = f"replace(replace(lower({column}), 'ß', 'ss'), 'ς', 'σ')"
    return rf"list_distinct(regexp_extract_all({folded}, '[\p{{L}}\p{{M}}\p{{N}}]+'))"


EMP_BY_DEPT_WORDS_SQL = "WITH " + CHANGE_RULES_SQL + f""",
search AS (SELECT dept_code, {_words_sql("dept_name")} AS wanted FROM departments),
described AS (SELECT id, name, {_words_sql("descr")} AS words FROM applied WHERE descr IS NOT NULL)
SELECT dept_code, id, name FROM search JOIN described ON len(wanted) > 0 AND list_has_all(words, wanted)
"""


def emp_by_dept_words(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of ``emp`` rows whose description holds every word of a department's name, after the change log.

    The word view is built from the table as it was and then refreshed with
    the rows that the changes alter.
    """
    table = working_copy(keyed_table(spark, folder), remember=False)
    view = create_word_view(table, fresh_path(spark, "views", "emp_by_word"), "descr")
    changes = keep(winner_rows(winners(valid_changes(store_table(spark, folder, "emp_changes")))))
    changed, keys = apply_versioned(table, changes), changes.select(*table.key)
    view = refresh_word_view(view, lookup(table, keys), lookup(changed, keys))
    return find_by_words(view, store_table(spark, folder, "departments"), "dept_code", "dept_name")
