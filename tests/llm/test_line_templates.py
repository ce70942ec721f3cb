"""Boilerplate goes, also with varying fields; lines of copied documents stay."""

import random

from keyshelf.llm.line_templates import drop_recurring_lines

LICENSE = "All rights reserved by the house of letters"


def invented_lines(rng: random.Random, n: int) -> list[str]:
    return [" ".join("".join(rng.choices("abcdefghijkl", k=5)) for _ in range(12)) for _ in range(n)]


def texts_left(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r.text for r in drop_recurring_lines(docs).orderBy("doc_id").collect()]


def test_recurring_lines(spark):
    rng = random.Random(3)
    # Invented texts around two recurring lines.
    words = lambda n: " ".join("".join(rng.choices("abcdefghijkl", k=5)) for _ in range(n))
    texts, clean = [], []
    for i in range(40):
        own = [words(8) for _ in range(5)]
        clean.append("\n".join(own))
        own.insert(rng.randrange(6), "All rights reserved by the house of letters")
        own.insert(rng.randrange(7), f"Posted on day {i} by {words(1)} in the open forum here")
        texts.append("\n".join(own))
    copied = "\n".join(words(8) for _ in range(10))
    others = [None, "", "\n\n", copied] + [copied.replace("a", "b", k % 3) for k in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts + others)], "doc_id int, text string, n_chars int")
    left = drop_recurring_lines(docs)
    assert left.columns == [*docs.columns, "n_dropped"]
    got = {r.doc_id: r for r in left.collect()}
    assert [got[i].text for i in range(len(got))] == clean + others
    assert {got[i].n_dropped for i in range(40)} == {2}
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_a_much_copied_text_or_repeats_do_not_save_a_recurring_line(spark):
    rng = random.Random(4)
    own = ["\n".join(invented_lines(rng, 4)) for _ in range(30)]
    own += [own[0]] * 400
    assert texts_left(spark, [f"{LICENSE}\n{text}\n{LICENSE}" for text in own]) == own


def test_texts_made_mostly_of_recurring_lines_are_not_copies(spark):
    rng = random.Random(5)
    common, own = invented_lines(rng, 20), invented_lines(rng, 60)
    assert texts_left(spark, ["\n".join([*common, line]) for line in own]) == own


def test_near_copies_keep_their_lines(spark):
    rng = random.Random(6)
    lines, copies = invented_lines(rng, 10), []
    for _ in range(300):
        words = [line.split(" ") for line in lines]
        rng.choice(words)[rng.randrange(12)] = "changed" + rng.choice("abcdefghijkl")
        copies.append("\n".join(" ".join(line) for line in words))
    assert texts_left(spark, copies) == copies


def test_short_lines_that_differ_after_the_leading_words_stay(spark):
    rng = random.Random(7)
    own = [f"It was a {line.split(' ')[0]}\n{line}" for line in invented_lines(rng, 40)]
    assert texts_left(spark, own) == own
