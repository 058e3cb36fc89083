"""Main text of web pages by two passes of rules over their blocks.

A page is cut into blocks at the tags that break lines. The first pass decides
the clear cases: blocks inside menus, notices, comments and the like, and
blocks made of links, are boilerplate; blocks inside an article, and long ones
with the share of stop words that prose has, are text. The second pass gives
each short block still undecided the label of its nearest decided neighbours.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paddock.llm import texts

LONG_WORDS, STOP_SHARE, MOST_LINKED = 15, 0.12, 0.5

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he his i in is it not of on or she that the their they this to was were which with you
au avec ce dans des du elle en est et il je la le les mais ne nous ou par pas pour que qui se sur un une vous
als auch auf aus bei das dass dem den der die ein eine er es ich im ist mit nicht sich sie sind und von war wie wir zu
al con de del el ella esta lo los las más mi no para pero por se sin son su sus una y yo
""".split())

BREAKING = frozenset("""
address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead title tr ul
""".split())
HOLDING = BREAKING - {"p", "hr", "li", "dd", "dt", "td", "th", "tr", "option"}
BOILERPLATE = frozenset("aside button dialog fieldset footer form head menu nav select".split())
ARTICLE = frozenset(("article", "main"))

# Words in class, id and role attributes that name what is not part of an article.
BOILERPLATE_NAME = re.compile(r"""(?<![a-z])(?:
    ad|ads|advert\w*|adslot|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|
    side-?bar|menu|nav|navbar|navigation|breadcrumbs?|comments?|replies|respond|disqus|discussion|share|sharing|social|related|recommended|
    footer|masthead|site-?header|page-?header|top-?bar|subscribe|newsletter|sign-?up|log-?in|search|pagination|pager|copyright|legal|disclaimer|widget
    )(?![a-z])""", re.X)
ARTICLE_NAME = re.compile(r"(?<![a-z])(?:article|post|entry|story)-?(?:body|content|text)(?![a-z])|(?<![a-z])main(?:-?content)?(?![a-z])")

TAG = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|iframe|svg|textarea)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |</?[a-z!?][^>]*>""", re.X | re.I | re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|aria-hidden|style)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|(?<=\s)(hidden)(?=[\s/>]|\Z)""", re.I)


class Block(NamedTuple):
    """``place``: -1 inside boilerplate, 1 inside an article, else 0. ``linked``: characters in ``links`` links."""

    text: str
    place: int
    linked: int
    links: int


def _place(name: str, attributes: str, outer: int) -> int:
    """Where the text of an element is, given where the element is."""
    if outer < 0 or name in BOILERPLATE or (name == "header" and outer < 1):
        return -1
    if attributes:
        for kind, *values, hidden in ATTRIBUTE.findall(attributes):
            value = "".join(values).lower()
            if hidden or (kind.lower() == "aria-hidden" and value == "true"):
                return -1
            if kind.lower() == "style":
                if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                    return -1
            elif name not in ("html", "body"):
                if BOILERPLATE_NAME.search(value):
                    return -1
                if ARTICLE_NAME.search(value):
                    outer = 1
    return 1 if name in ARTICLE else outer


def blocks(html: str) -> list[Block]:
    """The blocks of a page that have text, in page order; unclosed and stray tags are put up with."""
    found: list[Block] = []
    parts: list[str] = []
    held: list[tuple[str, int]] = []
    place = linked = links = at = 0
    in_link = False

    def close() -> None:
        nonlocal linked, links
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                found.append(Block(text, place, linked, links))
            parts.clear()
        linked = links = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if in_link:
                linked += len(text)

    for tag in TAG.finditer(html):
        add(html[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            in_link = not tag["close"]
            links += in_link
        elif name == "br":
            parts.append(" ")
        elif name in BREAKING:
            close()
            if name in HOLDING:
                if not tag["close"]:
                    held.append((name, place))
                    place = _place(name, tag["attributes"], place)
                elif any(name == other for other, _ in held):
                    while held:
                        other, place = held.pop()
                        if other == name:
                            break
    add(html[at:])
    close()
    return found


def is_text(page: list[Block]) -> list[bool]:
    """Which blocks belong to the main text."""
    has_article = any(block.place > 0 for block in page)
    known = [_first_pass(block, has_article) for block in page]
    before, after, label = [], [], False
    for decided in known:
        label = label if decided is None else decided
        before.append(label)
    label = False
    for decided in reversed(known):
        label = label if decided is None else decided
        after.append(label)
    return [(a and b) if decided is None else decided for decided, a, b in zip(known, before, reversed(after))]


def _first_pass(block: Block, has_article: bool) -> bool | None:
    if block.place < 0 or (has_article and not block.place):
        return False
    if block.linked > MOST_LINKED * len(block.text) and (block.links > 1 or not block.place):
        return False
    if block.place:
        return True
    words = block.text.split()
    if len(words) < LONG_WORDS:
        return None
    return sum(word.lower().strip(".,;:!?") in STOP_WORDS for word in words) >= STOP_SHARE * len(words)


def main_text(html: str) -> str:
    page = blocks(html)
    return "\n".join(block.text for block, kept in zip(page, is_text(page)) if kept)


def extract(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its characters, to the columns ``keep``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks in page order. A null or empty
    page, and one without main text, has an empty text.
    """
    def run(column: pa.Array) -> list[pa.Array]:
        found = [main_text(page) for page in column.to_pylist()]
        return [pa.array(found, pa.string()), pa.array([len(text) for text in found], pa.int64())]

    return texts.append_text_columns(pages, html, keep, "text string, n_chars long", run)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet"), ["page_id", "url"])
