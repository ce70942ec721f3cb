"""Held-out accuracy, code-switched texts and odd rows."""

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from keyshelf.llm.language import document_languages, fit, forward_backward, label_texts, train
from keyshelf.llm.steps import in_sample

# Invented sentences.
SAMPLES = {"en": "the house by the river was old and the people who lived there were happy with their garden",
           "de": "das alte haus am fluss war schön und die leute die dort wohnten waren mit ihrem garten zufrieden",
           "fr": "la vieille maison près de la rivière était belle et les gens qui y vivaient aimaient leur jardin"}


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(1)
    scores, step = rng.normal(size=(2, 4, 3)), rng.normal(size=(3, 3))
    lengths = np.array([4, 2])
    likely, expected = forward_backward(scores, lengths, step)
    moves = np.zeros((3, 3))
    for c, n in enumerate(lengths):
        mass, at = np.zeros((n, 3)), np.zeros((3, 3))
        for path in itertools.product(range(3), repeat=int(n)):
            p = np.exp(sum(scores[c, t, k] for t, k in enumerate(path)) + sum(step[a, b] for a, b in zip(path, path[1:])))
            for t, k in enumerate(path):
                mass[t, k] += p
            for a, b in zip(path, path[1:]):
                at[a, b] += p
        assert np.allclose(likely[c, :n], mass / mass.sum(axis=1, keepdims=True))
        moves += at / mass[0].sum()
    assert np.allclose(expected, moves)


def test_switched_and_odd_texts(spark):
    model = fit(list(SAMPLES.values()) * 5, list(SAMPLES) * 5)
    texts = [*SAMPLES.values(), SAMPLES["en"] + ". " + SAMPLES["fr"] + " et la rivière", None, "", "12 34 !", "x" * 100_000]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, score int").withColumnRenamed("score", "found")
    got = sorted(label_texts(docs, model).collect(), key=lambda r: r.found)
    assert [r.lang_pred for r in got[:7]] == ["en", "de", "fr", "fr", "und", "und", "und"]
    assert got[3].n_switches == 1 and 0.4 < got[3].score < 0.7 < got[0].score <= 1 and got[3].certainty > 0.8
    nothing = train(docs.select("text", F.lit(None).cast("string").alias("lang")))
    assert {r.lang_pred for r in label_texts(docs, nothing).collect()} == {"und"}


def test_samples_of_huge_tables_and_of_rare_languages(spark):
    share = 2_000 / 10_000_000_000
    assert spark.range(50_000_000).where(in_sample("id", share * 100)).count() in range(300, 1_800)
    rows = spark.range(3_000).selectExpr("concat('word ', id) text", "if(id % 300 = 0, 'rare', 'common') lang")
    assert train(rows, size=40).languages == ["common", "rare"]


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    right = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    got = document_languages(spark, folder).where("held_out").join(right, "doc_id").where("lang_pred != 'und'")
    assert got.where("lang_pred = lang").count() > 0.97 * got.count()
