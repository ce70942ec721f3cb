"""From raw documents to token ids: language, recurring lines, near copies, benchmark questions, encoding.

Every stage takes what the one before it kept, as a written table, so a failed
run can resume from the last stage that finished.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf.llm import bpe, decontaminate, language, line_templates, near_copies
from keyshelf.session import fresh_path


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the labelled languages, also in several at once; texts without words, or with words of no known language, go."""
    model = language.train(docs)
    if not model.languages and not docs.isEmpty():
        raise ValueError("no document has both a text and a language to learn from")
    labelled = language.label_texts(docs.select(F.struct("*").alias("row"), "text"), model)
    return labelled.where("lang_pred != 'und' and certainty >= 0.5").select("row.*")


def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, less the lines that recur across documents."""
    return line_templates.drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_copies.without_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no question of the benchmark."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = bpe.encode(docs, ranks, decoded="bytes")
    return tokens.withColumn("text", F.col("bytes").cast("string")).drop("bytes").withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", with_known_language),
    ("recurring lines", without_recurring_lines),
    ("near copies", without_near_copies),
    ("benchmark questions", without_benchmark),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = fresh_path(spark, "pipeline")
    for no, (_, stage) in enumerate(STAGES):
        path = f"{root}/{no}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
