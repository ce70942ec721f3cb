"""Main text of made-up pages of many shapes."""

import random
import time

import pytest

from keyshelf.llm.main_text import extract_main_text, main_text

LONG = "The river rose in the night and the people of the village went up to the hill, where they had to wait for the boats to come."
ITALIAN = ("Durante la notte il fiume è salito e gli abitanti del paese sono andati sulla collina, dove hanno aspettato le barche "
           "che dovevano arrivare dalla città vicina prima dell'alba.")
FINNISH = ("Joki nousi yöllä ja kylän asukkaat kiipesivät mäelle, missä he odottivat veneitä, joiden piti saapua läheisestä "
           "kaupungista ennen aamunkoittoa. Kaikki pelastuivat.")
MENU = '<nav><a href="/">Home</a> <a href="/news">News</a></nav>'
FOOT = '<footer>All rights reserved</footer>'


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), (MENU + FOOT, ""),
    (f"{MENU}<article><div class='entry-header'><h1>Flood</h1></div><p>{LONG}</p></article>{FOOT}", f"Flood {LONG}"),
    (f"{MENU}<article><p>{LONG}</p><p><a href='/r'>See the full report</a></p></article>{FOOT}", f"{LONG} See the full report"),
    (f"{MENU}<div><p>{ITALIAN}</p></div>{FOOT}", ITALIAN),
    (f"{MENU}<div><p>{FINNISH}</p></div>{FOOT}", FINNISH),
    (f"<article><p title=it's>{LONG}</p><p>It's over.</p></article>", f"{LONG} It's over."),
    (f"<html><head><title>T</title><body><article><p>{LONG}</p><svg/><p>2 &lt; 3 &amp; 3 < 4</p></article>", f"{LONG} 2 < 3 & 3 < 4"),
    (f"<article><p>{LONG}<!-- <p>no</p> --><script>if (a<b) '</p>'</script></p><div class=comments><p>{LONG}</p></div></article>", LONG),
    (f"<article><p title='a > b'>{LONG}</p><p>one\n\t two<br>three</p><a href=", f"{LONG} one two three"),
])
def test_page_shapes(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("piece", ["<a b=", "<a b=\"", "<div>", "</p><div>", "<!--", "<", "<script>", "<p title='", "<a c=<", "&amp"])
def test_a_megabyte_of_broken_tags_is_read_once(piece):
    begin = time.process_time()
    main_text(piece * (1_000_000 // len(piece)) + "b=\">\"")
    assert time.process_time() - begin < 10


def test_every_paragraph_of_an_article_stays():
    rng = random.Random(5)
    for _ in range(200):
        words = [["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(rng.randint(1, 40))] for _ in range(rng.randint(1, 6))]
        body = "".join(f"<{t}>{rng.choice([' ', chr(10), '  '])}{'  '.join(w)}</{t}>" for w in words for t in [rng.choice(["p", "h2", "blockquote", "div"])])
        assert main_text(f"{MENU}<main>{body}</main>{FOOT}") == " ".join(" ".join(w) for w in words)


def test_rows_and_other_columns_stay(spark):
    rows = [(1, "<p>", "x"), (1, "<p>", "x"), (2, None, None)]
    pages = spark.createDataFrame(rows, "links int, html string, name string")
    assert sorted(map(tuple, extract_main_text(pages).collect()), key=str) == [(1, "<p>", "x", ""), (1, "<p>", "x", ""), (2, None, None, "")]
    assert extract_main_text(pages.limit(0)).count() == 0
