"""What is removed equals a brute-force count of all windows."""

import random
from collections import Counter

import pytest

from keyshelf.llm import passages


def _brute(texts, window):
    split = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    for w in split:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        yield len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)


@pytest.mark.parametrize("window,bucket", [(20, 2000), (20, 3), (5, 2000), (5, 8)])
def test_repeated_windows_go(spark, monkeypatch, window, bucket):
    monkeypatch.setattr(passages, "BUCKET", bucket)
    rng = random.Random(window)
    # Invented texts that share passages around the length of a window.
    words = lambda n: [rng.choice("abcdefghij") + rng.choice("klmno") for _ in range(n)]
    shared = [words(n) for n in (window - 1, window, window + 1, 3 * window)]
    texts = [None, "", " \n", "one", " ".join(["la"] * 4 * window), "\t".join(shared[1])]
    for _ in range(60):
        texts.append(" ".join(words(rng.randrange(2 * window)) + rng.choice(shared) + words(rng.randrange(30))))
    texts += [texts[9]] * 3
    docs = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, n_words int").repartition(3)
    got = sorted(tuple(r) for r in passages.drop_repeated_passages(docs, window).collect())
    assert got == sorted((i // 2, *r) for i, r in enumerate(_brute(texts, window)))


def test_no_rows(spark):
    assert passages.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
