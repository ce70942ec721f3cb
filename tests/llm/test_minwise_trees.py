"""Groups equal those of a comparison of all pairs."""

import random

from keyshelf.llm.minwise_trees import TOKENS, grown_nodes, near_duplicates


def _grams(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _brute(rows, n, percent):
    sets = [(i, _grams(t, n)) for i, t in rows]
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


def test_groups_of_edited_copies(spark):
    rng = random.Random(8)
    # Invented texts: groups of copies, each with some words replaced.
    vocabulary = ["".join(rng.choices("abcdefg", k=4)) for _ in range(500)]
    texts = [None, "", " \n", "One", "one", "two words", "Two  words", "x " * 500]
    for size in (1, 2, 2, 3, 5, 150, 200):
        source = rng.choices(vocabulary, k=130)
        for _ in range(size):
            words = list(source)
            for _ in range(rng.choice([0, 1, 2, 3, 4, 6, 20])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    ids = rng.sample(range(1000), len(texts))
    rows = list(zip(ids, texts))
    rows += rows[20:25] + [(rows[30][0], rows[90][1])]  # repeated rows, and an id with a second text
    docs = spark.createDataFrame([(i, t, "n", 1) for i, t in rows], "doc_id int, text string, set_no string, n int").repartition(4)
    assert sorted(map(tuple, near_duplicates(docs, n_words=2).collect())) == _brute(rows, 2, 80)


def test_links_in_a_large_group_of_texts_just_below_the_bound(spark):
    """All texts share 100 words, which is too few to link them; every tenth shares more with the one before it."""
    texts = {}
    for i in range(800):
        own = [f"own{i}x{k}" for k in range(14)]
        if i % 10 == 5:  # shares half of its own words with the text before
            own[:8] = [f"own{i - 1}x{k}" for k in range(8)]
        texts[i] = " ".join([f"common{k}" for k in range(100)] + own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, n_words=1, trees=6).collect()}
    assert found == {i: i - 1 if i % 10 == 5 else i for i in texts}


def test_a_large_component_is_not_repeated_in_every_node(spark):
    """Each set shares most tokens with all others; 80 of 800 are outside the large component."""
    rng = random.Random(5)
    rows = [(i, 0 if i < 720 else i, [0 if rng.random() < 0.9 else rng.randrange(1, 1 << 30) for _ in range(TOKENS)]) for i in range(800)]
    sets = spark.createDataFrame(rows, "set_no long, component long, tokens array<int>")
    nodes = {}
    for part in grown_nodes(sets, range(20)):
        for r in part.collect():
            nodes.setdefault(r.path, set()).add(r.set_no)
    assert sum(map(len, nodes.values())) < 3 * len(rows)
    met = {frozenset((a, b)) for node in nodes.values() for a in node if a >= 720 for b in node if a != b}
    assert len(met) == 80 * 720 + 80 * 79 // 2


def test_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (None, "")], "doc_id long, text string")
    assert sorted(map(str, map(tuple, near_duplicates(docs).collect()))) == ["(4, 1, 4)", "(None, 0, None)", "(None, 1, 4)"]
    assert near_duplicates(docs.limit(0)).count() == 0
