"""Main text of web pages by tag-path ratios.

All text blocks with the same path of elements from the root count as one group, so a short paragraph
shares the standing of the long ones beside it. Each path gets two ratios: characters outside links a
block, and punctuation marks a block. Both are smoothed over the neighbouring blocks of the page and
multiplied. Paths near the highest product hold the article; headings and lists beside them belong to it.

Menus, adverts, forms and the like that a page names as such are left out before anything is measured.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements whose text runs on in the surrounding block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta"
    " nobr q rp rt ruby s samp small source span strike strong sub sup time track tt u var wbr".split()
)
# Elements without an end tag that still stand between two blocks.
VOID = frozenset("area base col embed hr param".split())
# Elements that are never part of an article.
LEFT_OUT = frozenset(
    "aside audio button canvas datalist dialog footer form frameset head iframe map math menu nav noembed noframes noscript"
    " object script select style svg template textarea video".split()
)
# Words in a class, id or role that mark the same things; "header" counts outside articles only.
NAMED_OUT = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disclaimer dialog footer form login menu modal nav navbar navigation newsletter notice notices pagination"
    " popup promo related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE = frozenset(["article", "main"])
# An element of the key ends when one of the value starts inside the same list, table or menu.
ENDED_BY = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
}
MARKS = re.compile(r"[.,;:!?、。，？！]")

# Weights of a block and its neighbours on each side when ratios are smoothed.
SMOOTHING = (0.25, 0.5, 0.25)
# A path is content from this share of the page's highest product on.
LEAST_SHARE = 0.3


def _is_named_out(attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    for name, value in attrs:
        if name in ("class", "id", "role") and value:
            for word in value.lower().split():
                first, *rest = re.split(r"[-_]+", word)
                last = rest[-1] if rest and first not in ("has", "no", "with", "without") else first
                if first in NAMED_OUT or last in NAMED_OUT or (last == "header" and not in_article):
                    return True
        elif name == "hidden":
            return True
    return False


class PageBlocks(HTMLParser):
    """The text blocks of a page in order, each with the number of its tag path."""

    def __init__(self, page: str) -> None:
        super().__init__(convert_charrefs=True)
        # Paths by (parent path, element); a parent always has the smaller number.
        self.paths: dict[tuple[int, str], int] = {}
        self.parents, self.article = [0], [False]
        self.blocks: list[tuple[int, str, int]] = []
        # Open elements: name, path, whether their text counts.
        self._open = [("", 0, True)]
        self._names: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._links = 0
        self.feed(page)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.blocks.append((self._open[-1][1], text, max(len(text) - self._link_chars, 0)))
        self._parts, self._link_chars = [], 0

    def _pop(self) -> str:
        name = self._open.pop()[0]
        self._names[name] -= 1
        return name

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self._links += tag == "a"
            if tag == "br":
                self._parts.append(" ")
            return
        self._end_block()
        self._links = 0
        if tag in VOID:
            return
        while self._open[-1][0] == "p" or tag in ENDED_BY.get(self._open[-1][0], ()):
            self._pop()
        _, above, counts = self._open[-1]
        named = next((f"{tag}.{v}" for k, v in attrs if k == "class" and v), tag)
        path = self.paths.setdefault((above, named), len(self.parents))
        if path == len(self.parents):
            self.parents.append(above)
            self.article.append(self.article[above] or tag in ARTICLE)
        in_article = self.article[above]
        if tag in LEFT_OUT or (tag == "header" and not in_article):
            counts = False
        elif tag not in ("html", "body", *ARTICLE):
            counts = counts and not _is_named_out(attrs, in_article)
        self._open.append((tag, path, counts))
        self._names[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # The slash has no meaning in HTML, so the element stays open.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self._links -= tag == "a" and self._links > 0
        elif self._names[tag] > 0:
            self._end_block()
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._open[-1][2]:
            self._parts.append(data)
            if self._links:
                self._link_chars += len(data)


def path_scores(path: np.ndarray, chars: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The fused ratio of each path number, from the blocks of a page in order."""
    blocks = np.maximum(np.bincount(path), 1)
    fused = np.ones(len(blocks))
    for amount in (chars, marks + 1):
        ratio = np.bincount(path, weights=amount) / blocks
        # Smoothed along the page: the same path may stand among long texts or among short ones.
        smooth = np.convolve(np.pad(ratio[path], 1, mode="edge"), SMOOTHING, mode="valid")
        fused *= np.bincount(path, weights=smooth) / blocks
    return fused


def main_text(page: str | None) -> str:
    """The blocks of the article, joined by line feeds; empty if there are none."""
    found = PageBlocks(page or "")
    if not found.blocks:
        return ""
    path = np.array([b[0] for b in found.blocks])
    scores = path_scores(path, np.array([b[2] for b in found.blocks]), np.array([len(MARKS.findall(b[1])) for b in found.blocks]))
    inside = [False] * len(found.parents)
    for p in np.flatnonzero((scores >= LEAST_SHARE * scores.max()) & (np.bincount(path) > 0)).tolist():
        # What surrounds the path: the whole article if the page marks one, else the parent element.
        around = found.parents[p]
        while found.article[around] and found.article[found.parents[around]]:
            around = found.parents[around]
        inside[around or p] = True
        inside[p] = True
    for p in range(1, len(inside)):
        inside[p] = inside[p] or inside[found.parents[p]]
    return "\n".join(text for p, text, _ in found.blocks if inside[p])


def extract(html: Column) -> Column:
    """The main text of each whole page, as a string column; null and empty pages give an empty text."""

    def run(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(p.as_py()) for p in pages), pa.string())

    return F.arrow_udf(run, "string").asNondeterministic()(html.cast("string"))


def with_main_text(pages: DataFrame, into: str = "text") -> DataFrame:
    """Adds each page's main text, replacing a column named ``into``; rows and other columns stay as they are.

    White space inside a block is one space, and blocks are separated by one line feed. Repeated rows
    are treated alike, an empty table stays empty.
    """
    return pages.withColumn(into, extract(F.col("html")))
