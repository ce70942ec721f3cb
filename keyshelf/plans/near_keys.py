"""Suggestions for requested keys of ``emp`` that have no row."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keyshelf.operators.lookup import lookup_prefix
from keyshelf.operators.table import KeyedTable
from keyshelf.plans.reads import requested
from keyshelf.session import keep
from keyshelf.sources.catalog import keyed_table


def folded(name: str) -> str:
    """``name`` without accents, invisible characters, case and outer white space; inner white space stays."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) not in ("Mn", "Cf"))
    return plain.casefold().strip()


@F.pandas_udf(StringType())
def _folded(names: pd.Series) -> pd.Series:
    return names.map(folded, na_action="ignore")


def suggest_keys(table: KeyedTable, requests: DataFrame) -> DataFrame:
    """Stored keys whose name differs from a requested one without a row only by spelling.

    ``requests`` holds ``id`` and ``name``, repeats included.  Names are folded
    only for ids with a missing key; a hot id's names are dealt out by their
    folded text.
    """
    asked = requests.where("id is not null and name is not null").groupBy("id", "name").agg(F.count("*").alias("n_requests"))
    asked = keep(asked)
    ids = asked.select("id").distinct()
    stored = lookup_prefix(table, ids, ["id"]).select("id", "name")
    missing = keep(asked.join(stored, ["id", "name"], "left_anti"))
    near = stored.join(missing.select("id").distinct(), "id", "left_semi").select("id", F.col("name").alias("stored_name"), _folded("name").alias("folded"))
    return missing.withColumn("folded", _folded("name")).join(near, ["id", "folded"]).select("id", "name", "stored_name", "n_requests")


def near_requested_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored names that requested keys without a row may have meant."""
    return suggest_keys(keyed_table(spark, folder), requested(spark, folder))
