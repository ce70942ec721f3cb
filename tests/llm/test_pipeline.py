"""Every stage keeps the columns of documents, and its decisions take effect."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    junk = docs.limit(1).select(F.lit(-1).cast("bigint").alias("doc_id"), F.lit("123 ... 456").alias("text"), *docs.columns[2:])
    left = docs.unionByName(junk)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.columns == docs.columns
    kept = {r.doc_id: r.text for r in left.collect()}
    assert -1 not in kept and 0.5 * docs.count() < len(kept) <= docs.count()
    done = corpus_pipeline.run(spark, folder)
    assert {r.doc_id: r.text for r in done.collect()} == {i: t for i, t in kept.items() if i != -1}
    assert done.where("n_tokens > 0").count() > 0
