"""Recurring lines of text, found by their templates and dropped.

A tree of fixed depth sorts the lines: first by their number of tokens, then
by their first tokens.  In a leaf, fields that vary are generalised to ``*``;
what most of its lines have in common is the leaf's template.  Templates that
recur in documents of different origin are boilerplate, and their lines go.
All work is DataFrame operations; the leaves are small groups of counted
lines, never lists of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf.llm.steps import settled

DEPTH = 3  # leading tokens that lead to a leaf
ALIKE = 0.7  # share of the tokens after the leading ones that a line has in common with its leaf's template
EDGE = 32  # characters at the begin and the end of a line that tell it from others


def _origins(docs: DataFrame) -> DataFrame:
    """``text_hash`` and ``origin``, which is equal for copies of a text and for nearly all near copies.

    The line that the fewest texts share stands for a text, so boilerplate never does while there is a line of
    the text's own.  A line is known by its begin or its end, whichever more texts hold, so a changed word does
    not make it a new line.  Counts are compared by their magnitude, as near copies lack a line here and there.
    """
    lines = docs.select("text_hash", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")).where(F.trim("line") != "")
    edges = F.array_distinct(F.array(F.xxhash64(F.left("line", F.lit(EDGE))), F.xxhash64(F.right("line", F.lit(EDGE)))))
    lines = settled(lines.select("text_hash", F.xxhash64("line").alias("line"), edges.alias("edges")).distinct())
    edges = lines.select("text_hash", "line", F.explode("edges").alias("edge"))
    shared = edges.select("text_hash", "edge").distinct().groupBy("edge").agg(F.count("*").alias("n")).where("n > 1")
    known = edges.join(shared, "edge", "left").groupBy("text_hash", "line").agg(
        F.max(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "edge")).alias("by"))
    rarest = F.min(F.struct(F.floor(F.log2("by.n")).alias("magnitude"), "by.edge"))
    return known.groupBy("text_hash").agg(rarest["edge"].alias("origin"))


def _lines(docs: DataFrame) -> DataFrame:
    lines = F.split("text", "\n")
    lines = docs.select("text_hash", "n_chars", F.posexplode(lines).alias("line_no", "line"))
    masked = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace("line", r"[^ 0-9]*+[0-9][^ ]*+", "*")).otherwise(F.col("line"))
    tokens = F.split("form", " ")
    return lines.where(F.trim("line") != "").withColumn("form", masked).withColumn(
        "leaf", F.xxhash64(F.size(tokens), F.slice(tokens, 1, DEPTH)))


def recurring_lines(docs: DataFrame, least: int) -> DataFrame:
    """``text_hash``, ``n_chars`` and ``lines``, the numbers of the lines of each text that recur."""
    lines = _lines(docs)
    # Written first, so Spark knows how few they are before it reads the lines again.
    leaves = settled(lines.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("leaf"))
    held = lines.select("leaf", "form", "text_hash").join(leaves, "leaf", "left_semi").distinct()
    forms = settled(held.join(_origins(docs), "text_hash").select("leaf", "form", "origin").distinct())

    tokens = forms.groupBy("leaf", "form").agg(F.count("*").alias("n")).select("leaf", "n", F.posexplode(F.split("form", " ")).alias("place", "token"))
    tokens = tokens.groupBy("leaf", "place", "token").agg(F.sum("n").alias("n"))
    common = tokens.groupBy("leaf", "place").agg(F.max(F.struct("n", "token")).alias("top"), F.sum("n").alias("all"))
    common = common.withColumn("token", F.when(F.col("top.n") * 2 > F.col("all"), F.col("top.token")))
    template = common.groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct("place", "token"))).alias("template"))

    same = F.filter(F.zip_with(F.split("form", " "), "template", lambda x, t: (t["place"] >= DEPTH) & (x == t["token"])), lambda x: x)
    belongs = F.size(same) >= ALIKE * F.greatest(F.size("template") - DEPTH, F.lit(0))
    sorted_out = forms.join(template, "leaf").select(
        "leaf", "form", "origin", F.when(belongs, F.lit("")).otherwise(F.col("form")).alias("template"))
    recurring = sorted_out.select("leaf", "template", "origin").distinct().groupBy("leaf", "template").agg(
        F.count("*").alias("origins")).where(F.col("origins") >= least)
    dropped = settled(sorted_out.join(recurring, ["leaf", "template"], "left_semi").select("leaf", F.xxhash64("form").alias("form_hash")).distinct())
    return lines.select("text_hash", "n_chars", "line_no", "leaf", F.xxhash64("form").alias("form_hash")).join(
        dropped, ["leaf", "form_hash"], "left_semi").groupBy(
        "text_hash", "n_chars").agg(F.collect_set("line_no").alias("lines"))


def drop_recurring_lines(docs: DataFrame, least: int = 20) -> DataFrame:
    """``docs`` without the lines whose template recurs, and with ``n_dropped``, the number of lines dropped.

    A template recurs when documents of at least ``least`` origins hold it,
    however often each does, so lines that only copies of one document have in
    common stay.  Empty lines stay; a text of recurring
    lines alone becomes empty; a null text stays null.  Repeated rows stay.
    Input columns called ``text_hash``, ``n_chars`` and ``lines`` are safe.
    """
    hashes = {"text_hash": F.xxhash64("text"), "n_chars": F.length("text")}
    found = recurring_lines(docs.select("text").withColumns(hashes), least)
    found = found.select(*[F.col(c).alias(f"found_{c}") for c in found.columns])
    joined = docs.join(found, (F.xxhash64(docs["text"]) == F.col("found_text_hash")) & (F.length(docs["text"]) == F.col("found_n_chars")), "left")
    left = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda x, i: ~F.array_contains("found_lines", i)), "\n")
    text = F.when(F.col("found_lines").isNull(), docs["text"]).otherwise(left).alias("text")
    return joined.select(*[text if c == "text" else docs[c] for c in docs.columns],
                         F.coalesce(F.size("found_lines"), F.lit(0)).alias("n_dropped"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(docs).select("doc_id", "n_dropped", F.length("text").cast("bigint").alias("n_chars"), "text")
