"""Main text of web pages from flat text blocks.

A page is cut into blocks at block-level tags. Each block is described by its number of
words and its share of linked words, the same of the blocks before and after it, and where
it stands: in a part of the page that carries navigation or the like, inside the main
element, outside it, or on a page without one. A decision tree, trained on the small
labelled table below, tells article text from the rest.
"""

from __future__ import annotations

import re
from functools import cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSIDE, NO_MAIN, OUTSIDE, CHROME = 3, 2, 1, 0

# Blocks labelled by hand. Columns: place (3 in the main element, 2 page without one,
# 1 outside it, 0 navigation and the like), words and linked share of the previous block,
# the block itself and the next one, and 1 for article text.
LABELLED_BLOCKS = """
0 0 0.0 1 1.0 1 1.0 0
0 1 1.0 1 1.0 12 0.0 0
0 1 1.0 9 0.0 8 0.0 0
0 60 0.0 14 0.1 0 0.0 0
0 40 0.0 120 0.0 30 0.0 0
0 5 0.0 45 0.0 60 0.0 0
0 0 0.0 300 0.0 250 0.0 0
0 250 0.0 2 0.0 3 0.0 0
1 0 0.0 3 0.0 1 1.0 0
1 1 1.0 6 0.0 40 0.0 0
1 80 0.0 10 0.2 0 0.0 0
1 5 0.0 70 0.0 50 0.0 1
1 2 1.0 2 1.0 2 1.0 0
1 90 0.0 25 0.6 4 1.0 0
2 0 0.0 1 1.0 1 1.0 0
2 1 1.0 2 1.0 1 1.0 0
2 1 1.0 3 0.0 1 1.0 0
2 2 1.0 7 0.0 60 0.0 1
2 1 1.0 5 0.0 80 0.0 1
2 7 0.0 60 0.0 45 0.0 1
2 60 0.0 4 0.0 80 0.0 1
2 45 0.0 30 0.1 70 0.0 1
2 70 0.0 25 0.0 3 1.0 1
2 90 0.0 12 0.0 55 0.1 1
2 55 0.0 3 0.0 2 1.0 0
2 60 0.0 8 0.0 3 1.0 1
2 40 0.0 7 0.0 5 0.0 1
2 40 0.0 12 0.0 4 0.3 1
2 3 1.0 5 0.2 0 0.0 0
2 4 0.0 6 0.0 0 0.0 0
2 30 0.8 40 0.7 35 0.9 0
2 4 0.0 12 0.0 2 0.0 1
2 2 0.0 15 0.0 0 0.0 1
2 12 0.0 20 0.0 1 0.0 1
2 3 1.0 18 0.0 2 1.0 1
2 1 1.0 22 0.2 0 0.0 1
2 0 0.0 9 0.0 0 0.0 1
2 10 0.0 3 0.0 0 0.0 0
2 1 0.0 2 0.0 2 0.0 0
2 6 0.0 4 0.0 1 1.0 0
2 0 0.0 200 0.0 0 0.0 1
2 0 0.0 40 0.0 0 0.0 1
3 0 0.0 6 0.0 50 0.0 1
3 1 1.0 9 0.0 1 0.0 1
3 9 0.0 1 0.0 70 0.0 1
3 1 0.0 1 0.0 1 0.0 1
3 60 0.0 2 0.0 0 0.0 1
3 50 0.0 80 0.0 40 0.1 1
3 80 0.0 40 0.3 60 0.0 1
3 40 0.1 500 0.0 12 0.0 1
3 70 0.0 5 0.4 45 0.0 1
3 70 0.0 3 1.0 3 1.0 0
3 3 1.0 4 1.0 2 1.0 0
3 4 1.0 6 0.9 0 0.0 0
3 50 0.0 20 0.9 5 1.0 0
3 0 0.0 1 0.0 0 0.0 1
3 1 1.0 3 0.0 1 1.0 1
3 2 0.0 2 0.0 2 1.0 1
"""

# Elements whose content is not text of the page, and is skipped unread.
UNREAD = frozenset("script style title textarea iframe noembed noframes xmp".split())
# Elements that end a block where they begin or end.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav noscript ol option p pre search section "
    "select summary svg table tbody td template tfoot th thead tr ul".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements, roles and words in class or id that mark parts around the article.
CHROME_ELEMENTS = frozenset(
    "nav header footer aside form menu dialog head noscript template svg select button search fieldset".split()
)
CHROME_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu form".split())
CHROME_WORDS = frozenset(
    "ad ads advert advertisement adverts adsense banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice overlay pagination popup promo "
    "promotion recommended related replies share sharing sidebar signup social sponsor sponsored subscribe subscription "
    "toolbar widget".split()
)
MAIN_ELEMENTS = frozenset(["article", "main"])
# Main elements with less than this share of the unlinked words are teasers, not the article.
MAIN_SHARE = 1 / 3
# A block of so many words is a paragraph, not a heading or a caption.
PARAGRAPH_WORDS = 20
# Words before a part's name in classes that describe the layout, as in "has-sidebar".
LAYOUT_WORDS = frozenset("has with no without".split())
# Elements that stand in a wrapper of the whole page, but not in a part around the article.
PAGE_ELEMENTS = frozenset("h1 main nav".split())

_TAG = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)", re.DOTALL
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Part:
    """An element that looks like navigation or the like: its words, linked ones, and whether it could wrap the page."""

    def __init__(self, name: str):
        self.words, self.linked, self.can_wrap = 0, 0, name == "form"
        self.by_class = name not in CHROME_ELEMENTS


class Block(NamedTuple):
    """One text block: its text, words, linked words, place on the page and the marked parts around it."""

    text: str
    words: int
    linked: int
    place: int
    parts: tuple[Part, ...]


def _is_chrome(name: str, attributes: str) -> bool:
    if name in CHROME_ELEMENTS:
        return True
    if not attributes or name in ("html", "body") or name in MAIN_ELEMENTS:
        return False
    for kind, *values in _ATTRIBUTE.findall(attributes):
        kind, value = kind.lower(), "".join(values)
        if kind == "hidden" or kind == "role" and value.lower() in CHROME_ROLES:
            return True
        if kind in ("class", "id"):
            for given in value.split():
                words = [w.lower() for w in _NAME_PARTS.findall(given)]
                if LAYOUT_WORDS.isdisjoint(words) and not CHROME_WORDS.isdisjoint(words):
                    return True
    return False


def text_blocks(html: str) -> list[Block]:
    """The page's text blocks in order, with white space folded and references decoded.

    A form, or a part with the page's heading or navigation, that holds half of all words
    wraps the page and says nothing about the blocks in it.
    """
    blocks: list[Block] = []
    pieces: list[str] = []
    open_elements: list[tuple[str, Part | None, bool]] = []
    linked, in_link = 0, False

    def close_block() -> None:
        nonlocal linked
        words = "".join(pieces).split()
        if words:
            parts = tuple(part for _, part, _ in open_elements if part)
            linked = min(linked, len(words))
            for part in parts:
                part.words += len(words)
                part.linked += linked
            main = any(is_main for _, _, is_main in open_elements)
            blocks.append(Block(" ".join(words), len(words), linked, INSIDE if main else OUTSIDE, parts))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        text = unescape(text) if "&" in text else text
        pieces.append(text)
        linked += len(text.split()) if in_link else 0

    at = 0
    while match := _TAG.search(html, at):
        add(html[at : match.start()])
        at = match.end()
        closing, name, attributes = match.groups()
        name = (name or "").lower()
        if name in UNREAD and not closing:
            end = re.compile(f"</{name}[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        if not name or name in UNREAD:
            continue
        if name == "a":
            in_link = not closing
        if name == "br":
            pieces.append(" ")
        if name in BLOCKS or _is_chrome(name, attributes):
            close_block()
        if closing:
            names = [element for element, _, _ in open_elements]
            if name in names:
                place = len(names) - 1 - names[::-1].index(name)
                if any(part for _, part, _ in open_elements[place:]):
                    close_block()
                del open_elements[place:]
        elif name not in VOID and not attributes.endswith("/"):
            if name in BLOCKS and open_elements and open_elements[-1][0] == "p":
                open_elements.pop()
            if name == "body":
                open_elements.clear()
            if name in PAGE_ELEMENTS:
                for element, part, _ in open_elements:
                    if part and element not in CHROME_ELEMENTS:
                        part.can_wrap = True
            open_elements.append((name, Part(name) if _is_chrome(name, attributes) else None, name in MAIN_ELEMENTS))
    add(html[at:])
    close_block()
    half = sum(b.words for b in blocks) / 2
    return [b._replace(parts=tuple(p for p in b.parts if not p.can_wrap or p.words < half)) for b in blocks]


def _placed(blocks: list[Block], trusted: Part | None = None) -> list[Block]:
    """The blocks with their final places, with one marked part taken for an ordinary one."""
    marked = [any(part is not trusted for part in b.parts) for b in blocks]
    plain = {INSIDE: 0, OUTSIDE: 0}
    for b, is_marked in zip(blocks, marked):
        plain[b.place] += 0 if is_marked else b.words - b.linked
    has_main = plain[INSIDE] > 0 and plain[INSIDE] >= MAIN_SHARE * sum(plain.values())
    return [b._replace(place=CHROME if m else b.place if has_main else NO_MAIN) for b, m in zip(blocks, marked)]


def _described(blocks: list[Block]) -> np.ndarray:
    """One row per block: place, then words and linked share of previous, own and next block."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks], float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    return np.column_stack([[b.place for b in blocks], around[:-2], own, around[2:]])


def grow_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | float:
    """Decision tree by Gini impurity: ``(column, threshold, below, above)``, or a leaf's mean label."""
    if labels.min() == labels.max():
        return float(labels[0])
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for threshold in (values[:-1] + values[1:]) / 2:
            below = rows[:, column] <= threshold
            impurity = sum(side.sum() * (1 - side.mean()) for side in (labels[below], labels[~below]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, column, threshold, below)
    if best is None:
        return float(labels.mean())
    _, column, threshold, below = best
    return column, threshold, grow_tree(rows[below], labels[below]), grow_tree(rows[~below], labels[~below])


@cache
def block_tree() -> tuple | float:
    """The tree trained on ``LABELLED_BLOCKS``."""
    table = np.array([line.split() for line in LABELLED_BLOCKS.split("\n") if line], float)
    return grow_tree(table[:, :-1], table[:, -1])


def _vote(tree: tuple | float, row: np.ndarray) -> float:
    while isinstance(tree, tuple):
        column, threshold, below, above = tree
        tree = below if row[column] <= threshold else above
    return tree


def _article(blocks: list[Block]) -> list[Block]:
    return [b for b, row in zip(blocks, _described(blocks)) if _vote(block_tree(), row) > 0.5]


def main_text(html: str | None) -> str:
    """The article's text, one line per block; empty for a null page or one without article text.

    Class names can mislead. If no paragraph is found outside the parts that look like
    navigation, comments or notices, the one marked by its class with the most unlinked
    words is read as an ordinary part of the page.
    """
    blocks = text_blocks(html or "")
    found = _article(_placed(blocks))
    if not any(b.words >= PARAGRAPH_WORDS for b in found):
        parts = {part: None for b in blocks if b.words >= PARAGRAPH_WORDS for part in b.parts if part.by_class}
        if parts:
            found = _article(_placed(blocks, max(parts, key=lambda part: part.words - part.linked)))
    return "\n".join(b.text for b in found)


def extract_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in place of its HTML.

    A null or empty page gives an empty text. Pages are read whole, however long, and each
    by itself, so repeated rows give equal texts. A column already named ``into`` is replaced.
    """

    @F.pandas_udf("string")
    def article(pages_html: pd.Series) -> pd.Series:
        return pd.Series([main_text(html) for html in pages_html], dtype=object)

    texts = pages.withColumn(into, article(F.coalesce(F.col(html_col), F.lit(""))))
    return texts if into == html_col else texts.drop(html_col)
