"""Main text of web pages by the highest-scoring stretch of their words and tags.

A page is a sequence of words and tags. Words score positive and tags negative, and
one pass finds the stretch with the highest sum. The weights are learnt from
pages that mark their article themselves.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.labelled import sample_texts

#: Attributes as browsers read them: values in quotes, or up to the next space. Nothing is read twice, so unclosed tags cost no more than others.
_ATTRIBUTES = r"""(?:[\s/=]++|[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+))?+)*+"""
_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*+.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)(" + _ATTRIBUTES + r")>?|([^<]+|<)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements that never hold article text, and the names that mark such parts of a page.
LEFT_OUT = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
LEFT_OUT_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                  "cookie", "cookies", "disclaimer", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "pagination",
                  "popup", "promo", "related", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
                  "subscribe", "widget"}
#: A name of such a part, alone or in a usual compound like site-footer or comment-list; has-sidebar names something else.
_LEFT_OUT_NAME = re.compile(
    r"(?:(?:site|page|main|left|right|top|bottom|primary|secondary|global|mobile|post|article)-)*(?:{0})"
    r"(?:-(?:{0}|area|bar|block|box|form|item|items|left|right|links|list|posts|section|slot|text))*".format("|".join(sorted(LEFT_OUT_NAMES))))
ARTICLES = {"article", "main"}
#: Elements that hold whole parts of a page.
PARTS = ARTICLES | {"body", "div", "section", "td"}
#: Elements that do not end a block of text, and elements without an end tag.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr br td th".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())


def read_page(page: str) -> tuple[list[tuple[str, str]], list[bool], list[bool], list[tuple[str, int, int]]]:
    """A page's pieces (tag, text), whether each may be article text, whether the page marks it as such, and all elements that end."""
    pieces, opened, spans, n_open = [], [], [], Counter()
    for found in _PIECE.finditer(page):
        _, end, tag, names, text = found.groups()
        if text is not None:
            pieces.append(("", html.unescape(text)))
        elif tag:
            tag = tag.lower()
            if end:
                while n_open[tag]:  # elements inside that have no end tag end here too
                    inner = opened.pop()
                    n_open[inner[0]] -= 1
                    if inner[0] == tag:
                        spans.append((*inner, len(pieces)))
                        break
            elif tag not in EMPTY:
                words = [w for m in _NAMES.finditer(names or "") for w in "".join(filter(None, m.groups())).lower().split()]
                opened.append((tag, any(_LEFT_OUT_NAME.fullmatch(re.sub("[_-]+", "-", w)) for w in words), len(pieces)))
                n_open[tag] += 1
            pieces.append((("/" if end else "") + tag, " "))
    usable, marked = [True] * len(pieces), [False] * len(pieces)
    articles = [(a, b) for tag, _, a, b in spans if tag in ARTICLES]

    def holds_the_article(a: int, b: int) -> bool:
        """Whether a part holds an article and no other stands beside or around it, as one does for comments and teasers."""
        return any(a < c and d < b for c, d in articles) and not any(
            d < a or c > b or c < a and b < d and pieces[c][0] == "article" for c, d in articles)

    for tag, named, a, b in spans:
        own_header = tag == "header" and not any(c < a and b < d for c, d in articles)
        if tag in LEFT_OUT or own_header or named and tag not in ("html", "body", *ARTICLES) and not holds_the_article(a, b):
            usable[a:b + 1] = [False] * (b + 1 - a)
        elif tag in ARTICLES:
            marked[a:b + 1] = [True] * (b + 1 - a)
    return pieces, usable, marked, [(tag, a, b) for tag, _, a, b in spans]


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """The bounds of the contiguous stretch with the highest sum, the first of these; empty if none is positive."""
    best, bounds, total, first = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, first = 0.0, i
        total += score
        if total > best:
            best, bounds = total, (first, i + 1)
    return bounds


class TagWeights(dict):
    """What each kind of tag costs, in words."""

    def __missing__(self, tag: str) -> float:
        return 1.0

    def scores(self, pieces: list[tuple[str, str]], usable: list[bool]) -> list[float]:
        return [0.0 if not use else -self[tag] if tag else float(len(text.split())) for (tag, text), use in zip(pieces, usable)]

    def learn(self, pages: list[str], rounds: int = 5) -> TagWeights:
        """Raise the cost of tags in stretches that went beyond the marked article, and lower it where they fell short."""
        read = [page for page in map(read_page, pages) if any(page[2])]
        for _ in range(rounds):
            for pieces, usable, marked, _ in read:
                first, last = best_stretch(self.scores(pieces, usable))
                for i, (tag, _) in enumerate(pieces):
                    if tag and usable[i] and (first <= i < last) != marked[i]:
                        self[tag] = max(0.05, self[tag] + (0.2 if first <= i < last else -0.05))
        return self


def around(first: int, last: int, elements: list[tuple[str, int, int]], n_pieces: int) -> tuple[int, int]:
    """The part of a page that a stretch belongs to: the articles it touches, or else the smallest part around it."""
    articles = [(a, b) for tag, a, b in elements if tag in ARTICLES and a < last and b >= first]
    if articles:
        return min(a for a, _ in articles), max(b for _, b in articles) + 1
    parts = [(b - a, a, b + 1) for tag, a, b in elements if tag in PARTS and a <= first and b + 1 >= last]
    return min(parts, default=(0, 0, n_pieces))[1:]


def main_text(page: str | None, weights: TagWeights) -> str:
    """The blocks of the page's main text, two line feeds apart.

    The best stretch tells where the article is. Short blocks at its ends, such as a title, a list or a
    closing quote, may cost more than they score, so the whole part around the stretch is taken.
    """
    pieces, usable, _, elements = read_page(page or "")
    first, last = best_stretch(weights.scores(pieces, usable))
    if first == last:
        return ""
    first, last = around(first, last, elements, len(pieces))
    blocks, block = [], []
    for i in range(first, last):
        tag, text = pieces[i]
        if tag and tag.lstrip("/") not in INLINE:
            blocks.append(block)
            block = []
        elif usable[i] and (not tag or tag.lstrip("/") in ("br", "td", "th")):
            block.append(text)
    return "\n\n".join(filter(None, (" ".join("".join(b).split()) for b in [*blocks, block])))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", learn_from: int = 300) -> DataFrame:
    """Add the main text of every page as ``text``.

    It is the article without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts and comments: character references decoded, white space inside a block
    turned into one space, blocks joined by two line feeds. The weights of tags are
    learnt from at most `learn_from` pages with an article element.

    Returns all rows and columns; an earlier column ``text`` is replaced. A null or
    empty page, and one without words, has an empty text.
    """
    marked = pages.where(F.col(html_col).rlike("(?i)<(article|main)\\b"))
    weights = dict(TagWeights().learn(sample_texts(marked, id_col, html_col, learn_from)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learnt = TagWeights(weights)
        for batch in batches:
            texts = pa.array([main_text(p, learnt) for p in batch.column(html_col).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in others] + [texts], [*others, "text"])

    others = [c for c in pages.columns if c != "text"]
    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in others)
    return pages.mapInArrow(run, f"{schema}, text string")
