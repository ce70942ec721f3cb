"""Main text of web pages: block rules in two passes.

A page is cut into blocks of text.  The first pass looks at each block alone:
where it stands (a menu, a footer, an article), how much of it is link text,
how many of its words are common function words, and how long it is.  Clear
cases are decided there.  Short, ambiguous blocks then take the label of the
nearest decided neighbours.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Common function words of English, German, French, Spanish and Italian.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they this to was
were which who will with you
aber als am auch auf aus bei das dem den der des die ein eine einer es für im ist mit nicht noch oder sich sie sind und von
war wie wird zu zum zur
au aux avec ce ces dans de du elle en est et il je la le les leur mais ne nous ou par pas plus pour qui que se son sur un une
al como con del el ella era los las lo más no para pero por se sin su sus una y
alla anche che chi come da dal dalla degli dei del della delle di gli ha hanno i il le lo ma nel nella non o per più sono sulla tra un uno è
""".split())
# A long text of another language is told from a list of names by the end of a sentence.
_SENTENCE_END = re.compile(r"""[^\W\d_]{2}[.!?…]["'»”’)]*(?:\s|$)|[。！？।؟]""")

# Elements whose text is never shown as text.
_HIDDEN = frozenset("script style noscript template svg iframe object textarea select head title math canvas".split())
_HIDDEN_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>" + ("|(?=<body[\\s>])" if name == "head" else ""), re.I) for name in _HIDDEN}
_TAG_NAME = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
# Quotes count only where a value begins, and only if they are closed.
_TAG_REST = re.compile(r"""((?:[^>"'=]+|=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*)?|["'])*+)>""")

_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp
small span strike strong sub sup time tt u var wbr""".split())
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote figcaption".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())

# Elements and class or id words that mark what surrounds an article.
_AROUND = frozenset("nav footer aside form button dialog menu".split())
_AROUND_WORDS = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored banner promo breadcrumb breadcrumbs
comment comments disqus cookie cookies consent notice gdpr footer header masthead menu nav navbar navigation newsletter pagination
pager popup modal related recommended share sharing sidebar social subscribe toolbar widget login signup respond replies""".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Block:
    text: str
    links: int  # characters of link text
    inside: bool  # in an article or main element
    prose: bool  # a paragraph, heading or quotation
    around: bool  # in a menu, footer, advert or the like


def _surrounds(name: str, attributes: str, in_article: bool) -> bool:
    if name in _AROUND or name == "header" and not in_article:
        return True
    if name in ("html", "body", "article", "main", "h1") or not attributes:
        return False
    words = {w for m in _NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
    if in_article or not words.isdisjoint(("entry", "post", "article", "story")):
        words -= {"header", "masthead"}  # the head of the article, not of the page
    return not words.isdisjoint(_AROUND_WORDS)


def _tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Begin and end of every tag, whether it closes an element, its name and its attributes.

    Comments and elements that are never shown come as one tag without a name.
    The page is read forward once, whatever is left open in it; a tag without
    an end takes the rest of the page, as in browsers.
    """
    at = page.find("<")
    while at >= 0:
        name, attributes, closes = "", "", False
        if page.startswith("<!--", at):
            end = page.find("-->", at + 2)
            end = end + 3 if end >= 0 else len(page)
        elif page.startswith(("<!", "<?"), at):
            end = page.find(">", at) + 1 or len(page)
        elif tag := _TAG_NAME.match(page, at + 1):
            closes, name = bool(tag[1]), tag[2].lower()
            rest = _TAG_REST.match(page, tag.end())
            if not rest:
                yield at, len(page), False, "", ""
                return
            end, attributes = rest.end(), rest[1]
            if name in _HIDDEN:
                if not closes and not (name in ("svg", "math") and attributes.endswith("/")):
                    hidden = _HIDDEN_END[name].search(page, end)
                    end = hidden.end() if hidden else end if name == "head" else len(page)
                name = ""
        else:
            at = page.find("<", at + 1)
            continue
        yield at, end, closes, name, attributes
        at = page.find("<", end)


def blocks(page: str) -> list[Block]:
    """The blocks of text of a page, in order, with character references decoded and white space collapsed."""
    found: list[Block] = []
    parts: list[str] = []
    links: list[str] = []
    open_elements: list[tuple[str, bool, bool]] = [("", False, False)]  # name, inside, around
    n_open: Counter[str] = Counter()
    in_link = False

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            name, inside, around = open_elements[-1]
            found.append(Block(text, len(" ".join(html.unescape(" ".join(links)).split())), inside, name in _PROSE, around))
        parts.clear()
        links.clear()

    at = 0
    for start, end, closes, name, attributes in _tags(page):
        if start > at:
            parts.append(page[at:start])
            if in_link:
                links.append(parts[-1])
        at = end
        if name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not closes
        if not name or name in _INLINE or name in _VOID and name != "hr":
            continue
        end_block()
        in_link = False
        if closes:
            while n_open[name]:
                n_open[last := open_elements.pop()[0]] -= 1
                if last == name:
                    break
        elif name not in _VOID and not attributes.endswith("/"):
            if name in _CLOSED_BY_NEXT and open_elements[-1][0] == name:
                open_elements.pop()
                n_open[name] -= 1
            _, inside, around = open_elements[-1]
            inside = inside or name in ("article", "main")
            open_elements.append((name, inside, around or _surrounds(name, attributes, inside)))
            n_open[name] += 1
    parts.append(page[at:])
    end_block()
    return found


def decide(block: Block, long: int = 140, short: int = 70, stop_share: float = 0.2, link_share: float = 0.4) -> bool | None:
    """Whether a block is main text; None where it alone does not tell."""
    if block.around:
        return False
    if block.inside and block.prose:
        return True
    if block.links > link_share * len(block.text):
        return False
    if block.inside:
        return True
    words = block.text.lower().split()
    common = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)
    if len(block.text) >= short and common >= stop_share:
        return True
    return bool(_SENTENCE_END.search(block.text)) if len(block.text) >= long else None


def main_text(page: str | None) -> str:
    """The main text of a page, its blocks joined by one space; empty for a null page or one without any."""
    found = blocks(page or "")
    labels = [decide(b) for b in found]
    before, last = [], None
    for label in labels:
        last = label if label is not None else last
        before.append(last)
    after, last = [], None
    for label in reversed(labels):
        last = label if label is not None else last
        after.append(last)
    # Between two different neighbours a short block is left out; at an end, or alone, the one side counts.
    kept = [b.text for b, x, y in zip(found, before, reversed(after))
            if (x if x is not None else True) and (y if y is not None else True)]
    return " ".join(kept)


def extract_main_text(pages: DataFrame, html_column: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in column ``out``; other columns stay.

    A null or empty page has an empty text.  Repeated rows stay, and a table
    without rows gives one without rows.
    """

    @F.pandas_udf("string")
    def extracted(batch: pd.Series) -> pd.Series:
        return batch.map(main_text, na_action=None)

    return pages.withColumn(out, extracted(F.col(html_column)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
