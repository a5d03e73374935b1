"""Main text of web pages.

A page is read as a flat list of text blocks.  Each block is described by its
word count and link density, those of the blocks before and after it, and
whether an enclosing element marks content or page furniture (menus, notices,
adverts, forms, reader comments).  A decision tree, trained on the small table
of labelled blocks below, tells main text from the rest.

Character references are decoded, white space inside a block becomes one
space, and the chosen blocks are joined by line ends.  NULL and empty pages,
and pages without main text, give an empty text.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is part of the surrounding block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without readable text.
HIDDEN = frozenset("script style head title template noscript svg iframe object select button textarea".split())
#: What can stand in a head; any other element ends it, with or without its end tag.
IN_HEAD = frozenset("html head title base basefont bgsound link meta style script noscript template noframes".split())
IN_SELECT = frozenset("option optgroup hr script template".split())
#: HTML elements that end a drawing, as none of them is part of one.
NOT_IN_SVG = frozenset(
    "article aside b big blockquote body br center code dd div dl dt em embed fieldset figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr i img li main menu meta nav ol p pre ruby s section small span strike strong sub sup table tt u ul "
    "var".split())
#: Hidden elements that also end where an element around them ends.
ENDS_WITH_PARENT = frozenset("head select button svg".split())
FURNITURE = frozenset("nav aside footer form menu dialog header".split())
CONTENT = frozenset("article main".split())
#: Words in class, id and role that mark an element as furniture or content.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header menu "
    "modal nav navigation navbar newsletter notice notices popup promo promotion related share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split())
CONTENT_WORDS = frozenset("article body content entry main post story".split())
COMMENT_WORDS = frozenset("comment comments disqus".split())
#: Words that only say what holds or lists a thing: a "comment-list" is about comments, "related-posts" are related.
HOLDER_WORDS = frozenset(
    "area articles bar block box buttons col column container content body inner item items links list news outer panel posts "
    "region row section slot stories text top bottom unit widget widgets wrap wrapper".split())
#: "no-sidebar" and "with-menu" say how a page is laid out, not what an element is.
LAYOUT_WORDS = frozenset("has no with without".split())

#: Blocks of hand-labelled sample pages, in page order: the mark of the
#: enclosing element, words, words inside links, and 1 for main text.
LABELLED_BLOCKS = """
news    furniture 6 6 0 | furniture 9 0 0 | content 8 0 1 | content 60 2 1 | content 1 0 1 | content 45 0 1 | furniture 30 0 0
blog    furniture 1 1 0 | furniture 1 1 0 | content 5 0 1 | content 3 3 1 | content 120 9 1 | furniture 80 0 0 | furniture 8 2 0
short   furniture 2 2 0 | content 4 0 1 | content 1 0 1 | furniture 12 1 0
note    furniture 40 0 0 | content 2 0 1 | content 12 12 1 | content 2 0 1 | furniture 55 4 0 | furniture 3 0 0
poem    furniture 1 1 0 | content 2 0 1 | content 3 0 1 | content 1 0 1 | content 4 0 1 | content 2 0 1 | furniture 5 0 0
stub    furniture 4 4 0 | content 3 0 1 | furniture 6 0 0
quote   content 2 0 1 | content 9 0 1 | content 2 2 1
table   furniture 2 2 0 | content 4 1 1 | content 1 1 1 | content 1 0 1 | content 1 1 1 | content 1 0 1 | furniture 9 3 0
recipe  furniture 7 7 0 | content 3 0 1 | content 5 0 1 | content 4 0 1 | content 6 1 1 | content 24 0 1 | furniture 35 0 0
wiki    plain 3 3 0 | plain 4 4 0 | plain 5 0 1 | plain 90 12 1 | plain 70 8 1 | plain 6 0 1 | plain 55 3 1 | plain 9 8 0 | plain 5 5 0
old     plain 1 1 0 | plain 1 1 0 | plain 2 2 0 | plain 40 0 1 | plain 33 1 1 | plain 4 0 1 | plain 28 0 1 | plain 4 1 0 | plain 3 3 0
shop    plain 2 2 0 | plain 3 3 0 | plain 5 5 0 | plain 4 4 0 | plain 3 0 0 | plain 2 2 0 | plain 4 4 0 | plain 6 5 0
letter  plain 25 0 1 | plain 48 0 1 | plain 3 0 1 | plain 37 0 1
tags    content 6 0 1 | content 70 2 1 | content 2 2 0 | content 1 1 0 | content 3 3 0 | content 2 2 0 | content 1 1 0 | furniture 9 1 0
more    content 55 1 1 | content 40 0 1 | content 8 8 0 | content 9 9 0 | content 7 7 0 | content 11 11 0 | content 6 6 0 | furniture 3 3 0
tail    content 30 0 1 | content 60 1 1 | content 2 2 0 | content 3 3 0 | content 2 2 0 | content 1 1 0
forum   plain 2 2 0 | plain 3 2 0 | plain 65 0 1 | plain 22 1 1 | plain 3 3 0 | plain 2 2 0 | furniture 44 0 0 | furniture 29 0 0
links   plain 18 18 0 | plain 25 24 0 | plain 16 16 0 | plain 30 29 0 | plain 12 12 0
"""


@dataclass
class Block:
    """One run of text between block boundaries."""

    text: str
    words: int
    linked: int
    mark: str
    named: tuple[int, ...] = ()  # the elements around it that are furniture by their names, counted by start tags


def named_for(attrs: list[tuple[str, str | None]]) -> set[str]:
    """What an element's class, id and role call it: of a compound name such
    as "site-footer" or "comment-list" the last word that isn't a mere holder."""
    found = set()
    for name in " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).split():
        words = re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower())
        while len(words) > 1 and words[-1] in HOLDER_WORDS and words[-2] not in CONTENT_WORDS:
            words.pop()
        if words and not LAYOUT_WORDS & set(words[:-1]):
            found.add(words[-1])
    return found


class _BlockReader(HTMLParser):
    def __init__(self, wrapped: bool, wrappers: frozenset[int]):
        super().__init__(convert_charrefs=True)
        self.wrapped = wrapped  # the page's text is inside a form or other furniture
        self.wrappers = wrappers  # elements whose names say furniture though they hold the page
        self.tags = 0
        self.blocks: list[Block] = []
        # Enclosing block elements, their marks, and the elements named as furniture up to there.
        self.open: list[tuple[str, str, tuple[int, ...]]] = []
        self.hidden: list[tuple[str, int]] = []  # open hidden elements with the number of blocks around them
        self.button: tuple[int, int] | None = None  # first block inside a button, and the number of blocks around it
        self.in_link = False
        self.said: list[tuple[str, bool]] = []

    def _enter(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        _, around, outer = self.open[-1] if self.open else ("", "plain", ())
        named = named_for(attrs)
        if named & FURNITURE_WORDS and not named & COMMENT_WORDS and tag not in FURNITURE:
            if self.tags in self.wrappers:
                named -= FURNITURE_WORDS
            else:
                outer = (*outer, self.tags)
        self.open.append((tag, self._mark(tag, named, around), outer))

    def _mark(self, tag: str, named: set[str], around: str) -> str:
        # An element called both, like a "content sidebar-right", is content; comments never are.
        if named & CONTENT_WORDS and not named & COMMENT_WORDS and tag not in FURNITURE:
            named -= FURNITURE_WORDS
        if around == "content":
            named.discard("header")
        if around in ("furniture", "boxed"):
            # Only one element of a page is its main part, but menus and comments can hold articles.
            if tag == "main" or tag == "article" and self.wrapped and not named & FURNITURE_WORDS:
                return "content"
            return "boxed" if tag == "article" and not named & FURNITURE_WORDS else around
        if tag == "form" and not (self.wrapped and around != "content"):
            return "form"
        # The header of an article holds its heading, that of a page does not.
        if tag in FURNITURE and tag != "form" and not (tag == "header" and around == "content") or tag not in CONTENT \
                and tag not in ("body", "html", "form") and named & FURNITURE_WORDS:
            return "furniture"
        if tag in CONTENT:
            return "content"
        return "content" if around != "form" and named & CONTENT_WORDS and tag not in ("body", "html") else around

    def flush(self) -> None:
        words = "".join(t for t, _ in self.said).split()
        if words:
            linked = min(len(words), sum(len(t.split()) for t, link in self.said if link))
            self.blocks.append(Block(" ".join(words), len(words), linked, *(self.open[-1][1:] if self.open else ("plain",))))
        self.said = []

    def _end_hidden(self, tag: str) -> None:
        """End the hidden elements that can't hold ``tag``."""
        while self.hidden:
            inner = self.hidden[-1][0]
            if not (inner == "head" and tag not in IN_HEAD or inner == "svg" and tag in NOT_IN_SVG
                    or inner == "select" and tag not in IN_SELECT and tag not in INLINE or inner == tag == "button"):
                break
            self.hidden.pop()

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        self._end_hidden(tag)
        if self.hidden and self.hidden[-1][0] in ("svg", "foreignobject"):
            if tag in HIDDEN or tag == "foreignobject":
                self.hidden.append((tag, len(self.open)))
            return
        if tag == "br":
            self.said.append(("\n", False))
        if tag == "a":
            self.in_link = True
        if tag in HIDDEN:
            if tag == "button":
                self.button = None
            self.hidden.append((tag, len(self.open)))
        elif tag not in INLINE:
            self.flush()
            if self.hidden and self.hidden[-1][0] == "button":
                # These blocks go if the button's end tag comes; if it's missing, they are the page's.
                self.button = len(self.blocks), self.hidden.pop()[1]
            if tag not in VOID and tag != "p":
                self._enter(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        self._end_hidden(tag)
        # A slash at the end of a start tag means nothing in HTML, but ends an element of a drawing.
        if tag != "svg" and not any(t == "svg" for t, _ in self.hidden):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        if tag in HIDDEN or tag == "foreignobject":
            places = [i for i, (t, _) in enumerate(self.hidden) if t == tag]
            if places:
                del self.hidden[places[0 if tag != "svg" else -1]:]
            elif tag == "button" and self.button:
                self.flush()
                del self.blocks[self.button[0]:], self.open[self.button[1]:]
                self.button = None
        elif tag not in INLINE:
            inner = self.hidden[-1][0] if self.hidden else None
            if inner == "foreignobject" or inner == "svg" and all(t != tag for t, *_ in self.open):
                return
            self.flush()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    while self.hidden and self.hidden[-1][0] in ENDS_WITH_PARENT and self.hidden[-1][1] > i:
                        self.hidden.pop()
                    if self.button and self.button[1] > i:
                        self.button = None
                    break

    def handle_data(self, data):
        if self.hidden and self.hidden[-1][0] == "head" and data.strip():
            self.hidden.pop()
        if not self.hidden:
            self.said.append((data, self.in_link))


def _read_blocks(html: str | None, wrapped: bool, wrappers: frozenset[int] = frozenset()) -> list[Block]:
    reader = _BlockReader(wrapped, wrappers)
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.blocks


def page_blocks(html: str | None) -> list[Block]:
    """The page's text blocks in order.

    Where nothing else is marked as content, a form with most of the page's
    words is taken for a wrapper of the page, and so is furniture around an
    article.  An element with most of the page's words is no furniture,
    whatever its name, unless it holds comments.
    """
    blocks = _read_blocks(html, wrapped=False)
    words = Counter()
    for block in blocks:
        words.update(dict.fromkeys(block.named, block.words))
    wrappers = frozenset(n for n, inside in words.items() if 2 * inside > sum(b.words for b in blocks))
    if wrappers:
        blocks = _read_blocks(html, wrapped=False, wrappers=wrappers)
    marks = {b.mark for b in blocks}
    if "content" not in marks and ("boxed" in marks or "form" in marks and 2 * sum(
            b.words for b in blocks if b.mark == "form") > sum(b.words for b in blocks)):
        blocks = _read_blocks(html, wrapped=True, wrappers=wrappers)
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Per block: whether it is marked as furniture and as content, then word
    count and link density of itself, the block before and the block after."""
    size = np.array([[b.words, b.linked / max(1, b.words)] for b in blocks], float).reshape(len(blocks), 2)
    edge = np.zeros((1, 2))
    marks = np.array([[b.mark in ("furniture", "form", "boxed"), b.mark == "content"] for b in blocks], float).reshape(len(blocks), 2)
    return np.hstack([marks, size, np.vstack([edge, size[:-1]])[:len(blocks)], np.vstack([size[1:], edge])[:len(blocks)]])


@dataclass(frozen=True)
class Tree:
    """A decision tree: a leaf's answer, or a split with two branches."""

    answer: bool
    feature: int = -1
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def decide(self, row: np.ndarray) -> bool:
        node = self
        while node.low is not None:
            node = node.low if row[node.feature] <= node.limit else node.high
        return node.answer


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> Tree:
    """Split by the lowest Gini impurity until the leaves are pure."""
    answer = bool(2 * y.sum() > len(y))
    if depth == 0 or y.all() or not y.any():
        return Tree(answer)
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, limit, low)
    if best is None:
        return Tree(answer)
    _, feature, limit, low = best
    return Tree(answer, feature, float(limit), grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1))


@functools.cache
def main_text_tree() -> Tree:
    """The tree trained on the labelled blocks."""
    x, y = [], []
    for line in LABELLED_BLOCKS.strip().splitlines():
        rows = [r.split() for r in line.split(None, 1)[1].split("|")]
        x.append(block_features([Block("", int(w), int(n), mark) for mark, w, n, _ in rows]))
        y += [main == "1" for *_, main in rows]
    return grow_tree(np.vstack(x), np.array(y, float))


def main_text(html: str | None) -> str:
    """The page's main text, a line for each block."""
    blocks, tree = page_blocks(html), main_text_tree()
    return "\n".join(b.text for b, row in zip(blocks, block_features(blocks), strict=True) if tree.decide(row))


def extract_main_text(pages: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with its ``html`` column replaced by the main text as
    ``output``; a column of that name is replaced, all others stay."""
    others = [c for c in pages.columns if c not in (html, output)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(len(others))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*others, output])

    rows = pages.select(*others, F.col(html).alias("_html"))
    schema = rows.select(*others, F.lit("").alias(output)).schema
    return rows.mapInArrow(run, schema)
