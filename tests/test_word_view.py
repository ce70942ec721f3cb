"""Word views against a plain search of every row, before and after a change."""

import unicodedata

from keyshelf.operators.table import create_table
from keyshelf.operators.word_view import create_word_view, find_by_words, refresh_word_view

SCHEMA = "id bigint, name string, descr string"


def _words(text):
    kept = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text or "")
    return {w.casefold() for w in kept.split()}


def _brute(rows, searches):
    return sorted((s, i, n) for s, wanted in searches for i, n, text in rows if _words(wanted) and _words(wanted) <= _words(text))


def test_words_found_and_kept_current(spark, scratch):
    texts = ["Große Straße", "GROSSE strasse 12", "ΟΔΟΣ οδός", "river-bank", "bank of the River", None, "", "...", "été", "x" * 5000 + " bank"]
    rows = [(i, n, t) for i, t in enumerate(texts) for n in ("a", "b")]
    searches = [("s1", "STRASSE"), ("s2", "River bank"), ("s3", "οδοσ"), ("s4", "--"), ("s5", None), ("s6", "bank bank"), ("s7", "ÉTÉ")]
    asked = spark.createDataFrame(searches, "code string, words string")
    table = create_table(spark.createDataFrame(rows, SCHEMA), scratch + "/base", ["id", "name"], [[4, "a"]])
    view = create_word_view(table, scratch + "/words", "descr")

    def found(v):
        return sorted(map(tuple, find_by_words(v, asked, "code", "words").collect()))

    assert found(view) == _brute(rows, searches) != []
    old, new = [rows[0], rows[6], rows[9]], [(0, "a", "a bank by the river"), (4, "b", "of the River"), (20, "c", "strasse")]
    changed = refresh_word_view(view, spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA))
    assert found(changed) == _brute([r for r in rows if r not in old and r[:2] != (4, "b")] + new, searches)
    assert refresh_word_view(changed, spark.createDataFrame(new, SCHEMA), spark.createDataFrame(new, SCHEMA)).version == changed.version
