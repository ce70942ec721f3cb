"""Questions are found as they are and with new parameters; other texts are left alone."""

from keyshelf.llm.decontaminate import benchmark_passages, without_benchmark

# Invented questions and texts.
QUESTION = "Anna Bell has 12 apples and buys 3 more for 4.50 dollars each. How much does Anna Bell spend on the 3 apples she buys?"
RENAMED = QUESTION.replace("Anna Bell", "Omar").replace("12", "70").replace(" 3 ", " 9 ").replace("4.50 dollars", "11 euros")
MIXED = QUESTION.replace("buys 3 more", "buys 8 more")  # the second 3 stays, so the numbers do not fit together
FILLER = "The river was low that summer and nobody on the farm remembered a year with so little rain before the harvest. "


def test_questions_in_texts(spark):
    texts = {1: FILLER + QUESTION + " " + FILLER, 2: FILLER * 3 + RENAMED, 3: FILLER * 5, 4: None, 5: "", 6: QUESTION.lower().upper(),
             7: FILLER + MIXED, 8: "12 13 14 " * 50, 9: QUESTION[:40], None: QUESTION}
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in texts.items()] + [(1, texts[1], 5, "x")], "doc_id int, text string, item_id int, window string")
    items = spark.createDataFrame([(7, QUESTION, 0), (8, None, 0), (9, "Too short", 0), (7, QUESTION, 1)], "item_id int, text string, doc_id int")
    got = {r.doc_id: r for r in benchmark_passages(docs, items).collect()}
    assert {i for i in got if i != 6} == {None, 1, 2}
    assert (got[1].share, got[1].n_changed) == (1.0, 0)
    assert got[2].share > 0.7 and got[2].n_changed >= 4
    left = without_benchmark(docs, items)
    assert {3, 4, 5, 7, 8, 9} <= {r.doc_id for r in left.collect()} and left.columns == docs.columns
    assert benchmark_passages(docs, items.limit(0)).count() == benchmark_passages(docs.limit(0), items).count() == 0


def test_questions_with_a_word_more_or_less_and_short_questions(spark):
    words = QUESTION.split(" ")
    more, less = " ".join([*words[:13], "really", *words[13:]]), " ".join(words[:12] + words[13:])
    short = "What is 12 times 7 plus 5?"
    texts = [FILLER + more, FILLER + less, FILLER + short, "What is 3 times 8 plus 9?", "What is 12 times 12 plus", FILLER, "Is 3 + the 4 - or 5 / by 6 * 7?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(1, QUESTION), (2, short), (3, "12?"), (4, "Is 3 + the 4 - or 5 / by 6 * 7?")], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.n_changed for r in benchmark_passages(docs, items).collect()}
    assert got == {(0, 1): 0, (1, 1): 0, (2, 2): 0, (3, 2): 3, (6, 4): 0}


def test_a_word_long_question_stands_alone(spark):
    texts = ["Nobody knew why the river was low.", "It was low. Why? Nobody knew.", "Low\nWhy\nDry", "Why", "Why not?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(1, "Why?")], "item_id int, text string")
    assert sorted(r.doc_id for r in without_benchmark(docs, items).collect()) == [0, 4]
