"""RFC 4180 parsing and checking of bulk-load lines as column expressions.

A line is split into a declared number of fields by one anchored regular
expression (a field is either a quoted run in which a doubled quote stands
for a quote, or an unquoted run without quotes or commas), so a line with
broken quoting or the wrong field count simply does not match.  Everything
runs in the JVM as built-in string functions; no Python touches the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: "quoted, with "" for a quote" or an unquoted run without " and ,
# Possessive quantifiers keep the JVM's regex engine from recursing once per
# character, so fields of many kilobytes cannot overflow the task's stack.
FIELD = r'("(?:[^"]++|"")*+"|[^",]*+)'


def line_pattern(n_fields: int) -> str:
    """Anchored pattern of a line with exactly ``n_fields`` fields (``\\z``: the very end)."""
    return "^" + ",".join([FIELD] * n_fields) + r"\z"


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def unquote(field: Column) -> Column:
    """The value of a matched field: outer quotes removed and doubled quotes undone."""
    body = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.regexp_replace(body, '""', '"')).otherwise(field)


def fields(line: Column, names: Sequence[str]) -> list[Column]:
    """The unquoted fields of a line (empty strings when the line does not match)."""
    pat = line_pattern(len(names))
    return [unquote(F.regexp_extract(line, pat, i + 1)).alias(n) for i, n in enumerate(names)]


def well_formed(line: Column, n_fields: int) -> Column:
    return line.rlike(line_pattern(n_fields))


INTEGER_TEXT = r"^-?[0-9]+\z"
AMOUNT_TEXT = r"^-?[0-9]{1,10}(\.[0-9]{1,2})?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def as_long(text: Column) -> Column:
    """The 64-bit integer a text of optional minus and digits denotes, or null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def as_amount(text: Column) -> Column:
    return F.when(text.rlike(AMOUNT_TEXT), text.try_cast("decimal(12,2)"))


def as_date(text: Column) -> Column:
    """The calendar date of a ``yyyy-mm-dd`` text, or null when there is no such day."""
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def empty_as_null(text: Column) -> Column:
    return F.when(text != "", text)
