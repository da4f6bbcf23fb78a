"""The main text of web pages by minimum-cut labelling.

A page is cut into text blocks. What a block's surroundings, links and wording say about it
becomes the capacity of its edges to a content and a boilerplate terminal; edges between blocks
that follow each other or share a parent resist being cut. The minimum cut then labels all
blocks of the page at once, so that a short odd paragraph stays with the article around it.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql.types import StringType

# each character of a tag can match in one way only, and a tag that the page's end cuts off ends there
_ATTRIBUTES = r"""(?>[^>"']+|"[^"]*"|'[^']*'|["'])*+"""
_markup = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select)(?![\w-]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9-]*)({_ATTRIBUTES})(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.I | re.S)
_names = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_word = re.compile(r"[a-z]+")

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section
    summary table tbody td tfoot th thead title tr ul""".split())
ENDS_PARAGRAPH = BLOCKS - {"head", "html", "body"}
CONTENT_TAGS = {"article": 4.0, "main": 3.0}
BOILERPLATE_TAGS = {"nav": 8.0, "footer": 8.0, "aside": 8.0, "form": 8.0, "menu": 8.0, "head": 20.0, "title": 20.0,
                    "dialog": 8.0, "fieldset": 8.0, "search": 8.0}
CONTENT_NAMES = frozenset("article content entry main post story".split())
BOILERPLATE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer menu nav navbar navigation newsletter notice outbrain pagination popup promo promoted related respond
    share sharing sidebar social sponsor sponsored subscribe taboola toolbar widget""".split())
# words that leave the meaning of a boilerplate name as it is: "related-posts" and "left-sidebar", but not "related-work"
NAME_PARTS = frozenset("""area articles bar block body bottom box button buttons center column container footer form group header icons
    inner item items left links list main media message outer page panel posts primary right section secondary signup site slot
    stories top unit wrap wrapper x""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FOLLOWS, SIBLINGS = 0.4, 0.6


@dataclass
class Block:
    """One run of text without block markup inside."""

    text: str
    linked: int
    tag: str
    parent: int
    bias: float


def blocks(html: str) -> list[Block]:
    """The non-empty text blocks of a page in order; white space inside a block is single spaces.

    ``bias`` sums up what the elements around a block say: above zero for content. An element
    around the page's largest article is no boilerplate, whatever its tag and names say.
    """
    found: list[Block] = []
    holders: list[int] = []  # for each block the number of the element that it is in
    open_tags: list[tuple[str, int]] = [("", 0)]  # tag and number
    elements: list[tuple[int, int, float]] = [(0, 0, 0.0)]  # by number: the one around it, the innermost article, own bias
    pieces: list[str] = []
    linked = in_link = at = 0
    control: int | None = None  # where the text of an open button or label begins in the pieces

    def close() -> None:
        nonlocal linked, control
        control = None
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                tag, own = open_tags[-1]
                parent = open_tags[-2][1] if len(open_tags) > 1 else own
                found.append(Block(text, min(linked, len(text)), tag, parent, 0.0))
                holders.append(own)
            pieces.clear()
        linked = 0

    for mark in _markup.finditer(html):
        if mark.start() > at:
            pieces.append(html[at:mark.start()])
            linked += in_link and mark.start() - at
        at = mark.end()
        tag = (mark[3] or "").lower()
        if tag == "a":
            in_link = not mark[2]
        elif tag in ("br", "img", "input"):
            pieces.append(" ")
        elif tag in ("button", "label"):
            if not mark[2]:
                control = len(pieces)
            elif control is not None:
                pieces[control:] = " "
                control = None
        elif tag in BLOCKS:
            close()
            in_link = 0
            if mark[2]:
                depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
                if depth:
                    del open_tags[depth:]
                continue
            if open_tags[-1][0] == "p" and tag in ENDS_PARAGRAPH or open_tags[-1][0] == tag in ("li", "dt", "dd", "tr", "td", "option"):
                open_tags.pop()
            if tag == "body":
                del open_tags[1:]
            if tag == "hr":
                continue
            around, number = open_tags[-1][1], len(elements)
            elements.append((around, number if tag in CONTENT_TAGS else elements[around][1], element_bias(tag, mark[4], open_tags)))
            open_tags.append((tag, number))
    pieces.append(html[at:])
    close()
    biases = summed_biases(elements, found, holders)
    for block, holder in zip(found, holders):
        block.bias = biases[holder]
    return found


def summed_biases(elements: list[tuple[int, int, float]], found: list[Block], holders: list[int]) -> list[float]:
    """For each element its own bias and those of all around it, where none around the largest article is below zero."""
    sizes: dict[int, int] = {}
    for block, holder in zip(found, holders):
        article = elements[holder][1]
        sizes[article] = sizes.get(article, 0) + len(block.text) - block.linked
    around, wrappers = max(sizes, key=sizes.__getitem__, default=0), set()
    while around:
        around = elements[around][0]
        wrappers.add(around)
    sums = [0.0]
    for number, (outer, _, own) in enumerate(elements[1:], 1):
        sums.append(sums[outer] + (max(own, 0.0) if number in wrappers else own))
    return sums


def element_bias(tag: str, attributes: str, around: list[tuple[str, int]]) -> float:
    """What one element says about the text in it, by its tag and its class, id and role.

    The id of a heading is made from its wording and says nothing.
    """
    bias = CONTENT_TAGS.get(tag, 0.0) - BOILERPLATE_TAGS.get(tag, 0.0)
    if tag == "header" and not any(t == "article" for t, _ in around):
        bias -= 8.0
    if attributes and tag != "body":
        names = [set(_word.findall(name)) for kind, *values in _names.findall(attributes)
                 if tag not in HEADINGS or kind.lower() != "id" for name in "".join(values).lower().split()]
        bias += 2.0 * any(words & CONTENT_NAMES for words in names) - 10.0 * any(map(is_boilerplate, names))
    return bias


def is_boilerplate(words: set[str]) -> bool:
    """Whether the words of one class, id or role as a whole name boilerplate."""
    return bool(words & BOILERPLATE_NAMES) and not words - BOILERPLATE_NAMES - NAME_PARTS


def content_odds(block: Block) -> float:
    """Evidence that a block is content, before its neighbours are heard."""
    words = block.text.count(" ") + 1
    odds = block.bias + min(words, 40) / 20 - 4.0 * block.linked / len(block.text)
    if block.tag in ("p", "pre", "blockquote", "h1", "h2", "h3"):
        odds += 1.0
    if block.text[-1] in ".!?\"”»:":
        odds += 0.5
    return odds - 0.5


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source side of a minimum cut.

    A node with a gain above zero is tied to the source by it, one below zero to the sink. ``edges``
    resist in both directions. Flow is sent along shortest paths, level by level.
    """
    n = len(gains)
    source, sink = n, n + 1
    heads: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def connect(a: int, b: int, there: float, back: float) -> None:
        out[a].append(len(heads))
        out[b].append(len(heads) + 1)
        heads.extend((b, a))
        room.extend((there, back))

    for i, gain in enumerate(gains):
        if gain > 0:
            connect(source, i, gain, 0.0)
        elif gain < 0:
            connect(i, sink, -gain, 0.0)
    for a, b, weight in edges:
        connect(a, b, weight, weight)
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and heads[e] not in level:
                    level[heads[e]] = level[a] + 1
                    queue.append(heads[e])
        if sink not in level:
            return [i in level for i in range(n)]
        following, path = [0] * (n + 2), []
        while True:
            a = heads[path[-1]] if path else source
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path = path[:next(i for i, e in enumerate(path) if room[e] <= 1e-9)]
                continue
            while following[a] < len(out[a]):
                e = out[a][following[a]]
                if room[e] > 1e-9 and level.get(heads[e]) == level[a] + 1:
                    path.append(e)
                    break
                following[a] += 1
            else:
                if not path:
                    break
                following[heads[path.pop() ^ 1]] += 1


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block. Null, empty and article-free pages give an empty text."""
    found = blocks(html or "")
    edges, last = [], {}
    for i, block in enumerate(found):
        if i:
            edges.append((i - 1, i, FOLLOWS))
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLINGS))
        last[block.parent] = i
    kept = minimum_cut([content_odds(b) for b in found], edges)
    return "\n".join(b.text for b, keep in zip(found, kept) if keep)


@F.pandas_udf(StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(html: Column) -> Column:
    """The main text of a column of pages."""
    return _main_texts(F.coalesce(html, F.lit("")))
