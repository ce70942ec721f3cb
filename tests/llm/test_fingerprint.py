"""Fingerprints follow edits, and every document meets its true neighbour."""

import hashlib
import random

from keyshelf.llm.fingerprint import compare_neighbours, fingerprint, likeness


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n))


def test_likeness():
    rng = random.Random(5)
    for n in (20, 300, 5000):
        text = _words(rng, n)
        near = text.replace(text[n:n + 3], "zzz", 1)
        assert fingerprint(text) == fingerprint(str(text))
        assert likeness(fingerprint(text), fingerprint(near)) > 0.75
        assert likeness(fingerprint(text), fingerprint(_words(rng, n))) < 0.3
    assert fingerprint(None) == fingerprint("") == "1::"
    assert likeness(fingerprint("a" * 100_000), fingerprint("b" * 50)) == 0.0


def test_neighbours(spark):
    rng = random.Random(6)
    # Invented texts; one id is missing and one text is null.
    texts = {i * 3: _words(rng, rng.choice([0, 1, 40, 400])) for i in range(60)} | {7: None, None: "last of all", 10: "é" * 50}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, fingerprint int").repartition(5)
    got = {r.doc_id: r for r in compare_neighbours(docs).collect()}
    order = sorted((i for i in texts if i is not None), reverse=True) + [None]
    assert set(got) == set(texts)
    for i, following in zip(order, order[1:] + order[:1]):
        text, after = texts[i] or "", texts[following] or ""
        k = len(text) // 3
        edited = text[:len(text) - k] + after[:k]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i].n_chars, got[i].fingerprint, got[i].edited_fingerprint) == (len(text), fingerprint(text), fingerprint(edited))
        assert got[i].near_next == likeness(fingerprint(text), fingerprint(after))


def test_one_row_and_none(spark):
    one = compare_neighbours(spark.createDataFrame([(1, "abcdef")], "doc_id long, text string")).collect()
    assert [r.edited_sha256 for r in one] == [hashlib.sha256(b"abcdab").hexdigest()]
    assert compare_neighbours(spark.createDataFrame([], "doc_id long, text string")).count() == 0
