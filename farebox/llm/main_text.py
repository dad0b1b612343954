"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped into lines, one for each block element; parts that are no
article by their element or name (menus, forms, adverts, comments) give none,
unless they hold the article or most of the text.
Text lengths are summed over a sliding window of lines. The text starts where
the sum surges and ends where it dives, and everything between is kept.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import read_table
from farebox.session import ship_package

#: Lines in a window, and the text length at which a window counts as running text.
WINDOW, SURGE = 3, 80

# A tag ends before the next "<" outside quotes, and nothing is tried twice, so unclosed tags cost linear time.
PART = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|select|textarea|button|title)\b[^<>]*+>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^<>]*+>|[^<]+|<", re.I | re.S)
BLOCKS = set("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section "
             "summary table tbody td tfoot th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
ARTICLES = ("article", "main")
#: Elements that the end tag of one outside them does not end, by the tag's name; other blocks have ``CELLS``.
CELLS = ("table", "td", "th", "caption")
WALLS = {"li": ("ul", "ol", "menu", *CELLS)} | dict.fromkeys(
    ("table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"), ("table",)) | dict.fromkeys(("body", "html"), ())
#: Start tags that end an open element: which, and what shields it.
IMPLIED = {"li": (("li",), tuple(BLOCKS - {"address", "div", "p", "li"}))} | dict.fromkeys(
    ("dt", "dd"), (("dt", "dd"), tuple(BLOCKS - {"address", "div", "p", "dt", "dd"}))) | dict.fromkeys(
    ("td", "th"), (("td", "th", "caption"), ("table",))) | {"tr": (("tr", "caption"), ("table",))} | dict.fromkeys(
    ("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot", "caption"), ("table",)))
ASIDES = {"nav", "footer", "aside", "form", "menu", "dialog", "head"}
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|menu|nav|navbar|navigation|breadcrumbs?|cookies?|"
    r"consent|notices?|alert|popup|modal|newsletter|subscribe|share|sharing|social|related|recommend\w*|comments?|"
    r"replies|disqus|footer|contentinfo|complementary|search|toolbar|masthead)(?:$|[\s_-])", re.I)
HEADER_NAME = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)


class Aside:
    """An element that looks like no part of the article, with the running text it holds."""

    def __init__(self, tag: str, parent: Aside | None):
        self.tag, self.parent, self.size, self.kept = tag, parent, 0, False


def is_aside(name: str, attributes: str, in_article: bool, nested: bool) -> bool:
    """``nested``: within an article element, where further ones may be comments."""
    if name in ASIDES or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body", "main") or (name == "article" and not nested):
        return False
    names = " ".join("".join(found) for found in NAMED.findall(attributes))
    return bool(ASIDE_NAME.search(names)) or (not in_article and bool(HEADER_NAME.search(names)))


class OpenElements:
    """The elements open at a place of a page, each with its innermost aside and article."""

    def __init__(self):
        self.stack: list[tuple[str, Aside | None, int]] = [("", None, -1)]
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def start(self, name: str, aside: Aside | None, article: int) -> None:
        self.places[name].append(len(self.stack))
        self.stack.append((name, aside, article))

    def last(self, names: Iterable[str]) -> int:
        return max((self.places[n][-1] for n in names if self.places.get(n)), default=0)

    def end(self, names: Iterable[str], walls: Iterable[str]) -> None:
        """End the last element of ``names`` and all in it, unless one of ``walls`` began since."""
        place = self.last(names)
        if place and self.last(walls) <= place:
            # A stray end tag does not end an article, but the end of an aside does.
            article = self.last(ARTICLES)
            if article > place and self.stack[article][1] is self.stack[place - 1][1]:
                return
            while len(self.stack) > place:
                self.places[self.stack.pop()[0]].pop()


def page_lines(page: str) -> list[tuple[str, bool]]:
    """Text lines of a page without its asides, each with whether it lies in an article element.

    An aside that holds the longest article element or most of the page's
    running text is none.
    """
    lines: list[tuple[list[tuple[str, Aside | None]], int]] = []
    words: list[tuple[str, Aside | None]] = []
    asides: list[Aside] = []
    articles: list[tuple[int, Aside | None]] = []
    elements = OpenElements()

    def end_line() -> None:
        if words:
            lines.append((words.copy(), elements.stack[-1][2]))
            words.clear()

    for part in PART.finditer(page):
        name = part[3]
        _, aside, article = elements.stack[-1]
        if not name:
            if part[0][0] != "<" or part[0] == "<":
                words.append((html.unescape(part[0]), aside))
            continue
        name, closing = name.lower(), bool(part[2])
        if name == "br":
            words.append((" ", aside))
        if name in BLOCKS:
            end_line()
        if closing:
            elements.end((name,), WALLS.get(name, CELLS if name in BLOCKS else ()))
        elif name not in VOID:
            if name in BLOCKS:
                elements.end(("p", "head"), CELLS)
            if name in IMPLIED:
                elements.end(*IMPLIED[name])
            _, aside, article = elements.stack[-1]
            found = is_aside(name, part[4], article >= 0, bool(elements.places.get("article")))
            if found:
                aside = Aside(part[0], aside)
                asides.append(aside)
            if name in ARTICLES:
                article = len(articles)
                articles.append((0, aside))
            if found or name in BLOCKS or elements.places.get(name):
                elements.start(name, aside, article)
    end_line()
    if asides:
        keep_text(lines, asides, articles)
    texts = [(" ".join("".join([w for w, aside in words if aside is None or aside.kept]).split()), article >= 0)
             for words, article in lines]
    return [line for line in texts if line[0]]


def keep_text(lines: list, asides: list[Aside], articles: list[tuple[int, Aside | None]]) -> None:
    """Mark the asides that hold the longest article or most of the running text."""
    total = 0
    for words, article in lines:
        sizes = [len(w.strip()) for w, _ in words]
        # Lines as short as menu entries are no running text.
        if sum(sizes) * WINDOW >= SURGE:
            total += sum(sizes)
            for size, (_, aside) in zip(sizes, words):
                if aside:
                    aside.size += size
        if article >= 0:
            articles[article] = (articles[article][0] + sum(sizes), articles[article][1])
    for aside in reversed(asides):
        if aside.parent:
            aside.parent.size += aside.size
    _, holder = max(articles, key=lambda a: a[0], default=(0, None))
    tags = set()
    while holder:
        tags.add(holder.tag)
        holder = holder.parent
    for aside in asides:
        aside.kept = (aside.parent is None or aside.parent.kept) and (aside.tag in tags or 2 * aside.size > total)


def text_span(lengths: list[int]) -> tuple[int, int]:
    """First and last line of the running text: from the first full window to the last.

    Short lines between are part of the text. Without any full window all lines are kept.
    """
    full = [i for i in range(len(lengths)) if sum(lengths[max(0, i - WINDOW // 2):i + WINDOW // 2 + 1]) >= SURGE]
    return (full[0], full[-1] + 1) if full else (0, len(lengths))


def main_text(page: str | None) -> str:
    """The main text of a page, its blocks joined by line breaks; empty if there is none.

    Lines in an article or main element are known to be text, so all are kept.
    """
    lines = page_lines(page or "")
    inside = [text for text, in_article in lines if in_article]
    if inside:
        return "\n".join(inside)
    first, last = text_span([len(text) for text, _ in lines])
    return "\n".join([text for text, _ in lines[first:last]])


def extract(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` without the markup column, with ``text``. A null or empty page has an empty text."""
    ship_package(pages.sparkSession)
    kept = [c for c in pages.columns if c not in (page, "text")]

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    return pages.select(*[F.col(f"`{c}`") for c in kept], F.pandas_udf(texts, "string")(
        F.coalesce(F.col(page), F.lit(""))).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.length("text").cast("long"))
