"""The main text of web pages, by two passes over their text blocks.

First, blocks are decided one by one: where they stand (an article, a menu, a comment), how
much of them is links, how many stop words they have and how long they are. Inside an article,
only blocks made of links can go, unless they read like running text or there is nothing else.
Short blocks and linked headings or table cells may stay open; the second pass gives these the
label of the nearest decided neighbour.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent words of English, German, French and Spanish. Pages in other languages go by their
#: own frequent short words.
STOP_WORDS = frozenset("""
    a an and are as at be by for from has have in is it not of on or that the this to was were will with you
    als auch auf das dem den der des die ein eine er es für ist mit nicht sich sie sind und von wie zu
    au aux avec ce dans du elle en est et il la le les mais ne nous ou par pas pour que qui se sur un une
    al como con del el ella lo los las más muy no para pero por se su sus una y
""".split())

#: Elements without readable text, and those that hold something other than the main text.
_RAW = frozenset("script style textarea iframe title".split())  # without an end tag, they reach to the page's end
_SILENT = _RAW | frozenset("template noscript select svg math object".split())
_ASIDE = frozenset("nav footer aside form dialog menu button".split())
#: Words in a class or id that mark such parts.
_MARKED = frozenset("""
    ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer login menu modal nav navbar navigation newsletter notice notification pagination popup promo
    related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())
#: Of these, what holds articles other than the page's own: teasers and readers' comments.
_OTHERS = frozenset("comment comments disqus related replies".split())
_BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul
""".split())
#: Headings and table cells: their text belongs with what stands next to it.
_ATTACHED = frozenset("h1 h2 h3 h4 h5 h6 td th caption".split())
#: Elements that hold parts of a page rather than a piece of text.
_CONTAINERS = frozenset("div section table td ul ol main".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_TAG = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?][^>]*>""", re.S | re.I)
_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in _SILENT}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Attributes of an <a> that names a place in the page and leads nowhere.
_TARGET = re.compile(r"(?!.*\bhref\b).*\b(?:name|id)\s*=", re.S | re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_TOKEN = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]|[^\W\d_\u3040-\u30ff\u3400-\u9fff]+")
#: Places that are no part of an article and yet may hold the main text.
_OPEN = ("", "form", "marked")

OWN_STOP_WORDS = 30
SHORT, MANY_STOP_WORDS, FEW_STOP_WORDS, MANY_LINKS = 70, 0.3, 0.1, 0.4


class Block(NamedTuple):
    text: str
    linked: int  # characters of the text inside links
    # "article", "aside", "others" (an aside with articles of its own), "form", "marked" (by the
    # name of an element that may as well hold the whole page) or ""
    place: str
    attached: bool  # a heading or table cell


def blocks(page: str) -> Iterator[Block]:
    """The page's pieces of text between block elements, in order."""
    parts: list[str] = []
    linked: list[str] = []
    open_elements, at = [("", "")], 0
    link = 0  # how many elements were open when the current link began
    seen_article = False
    endless: set[str] = set()  # silent elements that have no end tag from here on

    def text_until(end: int) -> None:
        parts.append(page[at:end])
        if link:
            linked.append(page[at:end])

    def block(name: str, place: str) -> Block:
        return Block(_plain(parts), len(_plain(linked)) if linked else 0, place, name in _ATTACHED)

    while tag := _TAG.search(page, at):
        text_until(tag.start())
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3]
        if name in _SILENT and not closing:
            empty = name in ("svg", "math") and attributes.endswith("/")
            if not empty and name not in endless:
                if end := _END[name].search(page, at):
                    at = end.end()
                elif name in _RAW:
                    at = len(page)
                else:
                    endless.add(name)
            parts.append(" ")
            linked.append(" ")
            continue
        if name == "a":
            link = len(open_elements) if not closing and not _TARGET.match(attributes) else 0
        if name == "br":
            parts.append(" ")
            linked.append(" ")
        opens = bool(name) and not closing and name not in _VOID
        element, place = open_elements[-1]
        inside = place
        if opens:
            if element == "p" and name in _BLOCKS:
                open_elements.pop()  # a paragraph ends where the next block starts
            inside = _place(name, attributes, open_elements[-1][1], seen_article)
        if name not in _BLOCKS and inside == place and all(name != n for n, _ in open_elements):
            continue
        ended = block(element, place)
        yield ended
        seen_article = seen_article or place == "article" and ended.text != ""
        parts, linked = [], []
        if closing:
            _close(open_elements, name)
        if len(open_elements) < link:
            link = 0  # a link without an end tag ends with the element around it
        if opens:
            open_elements.append((name, inside))
    text_until(len(page))
    yield block(*open_elements[-1])


def _plain(parts: list[str]) -> str:
    return " ".join(html.unescape("".join(parts)).split())


def _place(name: str, attributes: str, around: str, seen_article: bool) -> str:
    """The place of text inside an element that opens in the place ``around``.

    Pages often wrap their article in a form or in an element named after the sidebar next to
    it, so an article counts there too. Only teasers and comments, which follow the page's
    own article, don't."""
    if name == "main" or name == "article" and around != "others":
        return "article"
    if name in ("html", "body", "article") or around == "others":
        return around
    named = " ".join("".join(m) for m in _NAMES.findall(attributes))
    marks = _MARKED.intersection(w.lower() for w in _WORD.findall(named))
    if name in ("aside", "footer") or seen_article and marks & _OTHERS:
        return "others"
    if name == "form" and not marks and not around:
        return "form"
    if around == "article" and name not in _CONTAINERS:
        marks = marks and _WORD.findall(named)[-1].lower() in marks  # a share button, but not a share price
    elif marks and not around and name in _CONTAINERS:
        return "marked"
    return "aside" if marks or name in _ASIDE or name == "header" and around != "article" else around


def _close(open_elements: list[tuple[str, str]], name: str) -> None:
    """Close the innermost element of that name and all inside it; ignore stray end tags."""
    for i in range(len(open_elements) - 1, 0, -1):
        if open_elements[i][0] == name:
            del open_elements[i:]
            return


def _tokens(text: str) -> list[str]:
    """Words, and single characters of scripts that don't separate words."""
    return _TOKEN.findall(text.lower())


def own_stop_words(found: list[Block]) -> frozenset[str] | None:
    """The page's most frequent short words, if it is in none of the languages listed."""
    words = Counter(w for b in found for w in _tokens(b.text))
    if sum(words[w] for w in STOP_WORDS) >= FEW_STOP_WORDS * words.total():
        return None
    short = sorted((w for w in words if len(w) <= 3), key=lambda w: (-words[w], w))
    return frozenset(short[:OWN_STOP_WORDS])


def decide(block: Block, own: frozenset[str] | None = None) -> bool | None:
    """Whether a block is main text, or None if its neighbours must tell. ``own`` are the stop
    words of a page in another language than those of ``STOP_WORDS``."""
    if block.place not in ("", "article"):
        return False
    article, links = block.place == "article", block.linked > MANY_LINKS * len(block.text)
    if article != links:
        return article
    words = _tokens(block.text) if own else [w.strip(".,;:!?\"'()") for w in block.text.lower().split()]
    share = sum(w in (own or STOP_WORDS) for w in words) / max(1, len(words))
    long = len(block.text) >= SHORT or own and 3 * len(words) >= SHORT  # a character may be a word
    if long and share >= MANY_STOP_WORDS:
        return True
    if article:
        return None if block.attached else False
    return False if long and share < FEW_STOP_WORDS else None


def _has_text(found: list[Block], labels: list[bool | None]) -> bool:
    """Whether any main text was found besides headings and table cells."""
    return any(label and not b.attached for b, label in zip(found, labels))


def main_text(page: str) -> str:
    """The page's main text, its blocks separated by an empty line."""
    found = [b for b in blocks(page) if b.text]
    own = own_stop_words(found) if any(b.place in _OPEN for b in found) else None
    first = [decide(b, own) for b in found]
    if not _has_text(found, first):  # a form or a marked element may hold the whole page, and an article only links
        opened = [decide(b._replace(place=""), own) if b.place in _OPEN else label for b, label in zip(found, first)]
        first = (opened if _has_text(found, opened) else
                 [b.place == "article" or label for b, label in zip(found, first)])
    nearest: list[tuple[float, bool]] = []
    last, distance = False, float("inf")
    for label in first:
        last, distance = (last, distance + 1) if label is None else (label, 0)
        nearest.append((distance, last))
    last, distance = False, float("inf")
    for i in range(len(found) - 1, -1, -1):
        last, distance = (last, distance + 1) if first[i] is None else (first[i], 0)
        # Of two neighbours equally near, main text wins.
        if distance < nearest[i][0] or distance == nearest[i][0] and last:
            nearest[i] = distance, last
    if all(label is None for label in first):
        return "\n\n".join(b.text for b in found)
    return "\n\n".join(b.text for b, (_, good) in zip(found, nearest) if good)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` per row of ``pages`` (``html``): the article without menus,
    notices, forms, comments and other surroundings. Character references are decoded, white
    space in a block is one space, and a null or empty page has an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = [main_text(page or "") for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_pydict({"page_id": part.column("page_id"), "url": part.column("url"),
                                                  "text": pa.array(texts, pa.string())})

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
            .mapInArrow(run, "page_id long, url string, text string"))
