"""Components equal those of a brute-force comparison of all pairs."""

import random

import pytest

from keyshelf.llm.near_copies import similar_texts, without_near_copies


def _brute(texts, n_words, percent):
    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + n_words]) for i in range(max(1, len(words) - n_words + 1))} if words else set()

    sets = [(i, grams(t)) for i, t in texts]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, x) in enumerate(sets):
        for j in range(i):
            y = sets[j][1]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                root[find(i)] = find(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(sets):
        lowest.setdefault(find(i), []).append(doc_id)
    return sorted((d, len(s), min(lowest[find(i)])) for i, (d, s) in enumerate(sets))


@pytest.mark.parametrize("n_words,percent,length", [(3, 90, 120), (5, 80, 150), (2, 50, 20)])
def test_groups_of_edited_copies(spark, n_words, percent, length):
    rng = random.Random(percent)
    # Invented texts: groups of copies, each with some words replaced, some edits shared.
    vocabulary = ["".join(rng.choices("abcdefg", k=4)) for _ in range(400)]
    texts = [None, "", " \n", "One", "one", "two words", "Two  words", "x " * 500]
    for size in (1, 2, 5, 60, 90):
        source = rng.choices(vocabulary, k=length)
        for _ in range(size):
            words = (rng.choice(texts[-4:]) or "a").split() if rng.random() < 0.3 and size > 5 and len(texts) > 40 else list(source)
            for _ in range(rng.choice([0, 1, 2, 3, 4, 6])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = list(zip(ids, texts))
    rows += rows[20:25] + [(rows[30][0], rows[90][1])]  # repeated rows, and an id with a second text
    docs = spark.createDataFrame([(i, t, "n", 1) for i, t in rows], "doc_id int, text string, set_key string, n int").repartition(4)
    got = sorted(tuple(r)[:3] for r in similar_texts(docs, n_words, percent).collect())
    assert got == _brute(rows, n_words, percent)


def test_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (None, "")], "doc_id long, text string")
    assert sorted(map(str, similar_texts(docs).select("doc_id", "n_shingles", "component_id").collect())) == sorted([
        "Row(doc_id=None, n_shingles=1, component_id=4)", "Row(doc_id=4, n_shingles=1, component_id=4)",
        "Row(doc_id=None, n_shingles=0, component_id=None)"])
    assert similar_texts(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    texts = ["a b c d e f g", "a b c d e f g", "A b c d e f g", "h i j k l m", "", None, "", "a b c d e f g"]
    docs = spark.createDataFrame([(i % 7, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, is_first int")
    left = without_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 3, 4, 5, 6]
