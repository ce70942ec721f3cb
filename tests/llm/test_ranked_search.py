"""Ranks and scores equal those of scoring every document for every item."""

import math
import random
import re

from keyshelf.llm import ranked_search
from keyshelf.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(docs, items, top):
    held = [(i, _terms(t)) for i, t in docs]
    n_docs, length = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    by_item = {}
    for item, text in items:
        by_item.setdefault(item, set()).update(_terms(text))
    for item, terms in by_item.items():
        scored = []
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in x for _, x in held) + 1))) for t in terms}
        for doc_id, own in held:
            m = 50 + 50 * len(own) * n_docs // length
            score = sum(weight[t] * (10 ** 9 * own.count(t) // (1000 * own.count(t) + 20 * m)) for t in terms if t in own)
            if score:
                scored.append((-score, doc_id is not None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scored)[:top], 1):
            yield item, rank, doc_id, -score


def test_ranks_equal_those_of_all_documents(spark, monkeypatch):
    rng = random.Random(5)
    # Invented words, some much more frequent than others; É and 漢 count as letters and keep their case.
    words = ["".join(rng.choices("aeExyzÉ漢9", k=3)) for _ in range(300)]
    texts = [" ".join(words[int(rng.paretovariate(0.6)) % 300] for _ in range(rng.randrange(1, 60))) for _ in range(700)]
    texts += [None, "", "?! \n", "a" * 5000, texts[3], texts[3], texts[5].upper(), "word," * 2000]
    docs = list(enumerate(texts)) + [(None, texts[9]), (11, texts[11])]
    items = [(i, " ".join(rng.choices(words, k=12)) + "; " + texts[i * 7]) for i in range(12)] + [(3, "word"), (20, None), (21, "-"), (22, "unheard")]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, terms string, score int").repartition(5)
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id int, text string, rank int")
    expected = sorted(_brute(docs, items, 9), key=str)
    assert sorted((tuple(r) for r in search(rows, asked, top=9).collect()), key=str) == expected
    monkeypatch.setattr(ranked_search, "PASS", 700)  # several passes, and texts counted piece by piece
    monkeypatch.setattr(ranked_search, "CELLS", 10_000)
    assert sorted((tuple(r) for r in search(rows, asked, top=9).collect()), key=str) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == 0 == search(docs, items.limit(0)).count()
    assert [tuple(r)[:3] for r in search(docs, items).collect()] == [(1, 1, 1)]
