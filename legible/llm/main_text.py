"""The main text of web pages, chosen by tag paths.

Every piece of text lies at the end of a path of tags from the root. Article
text sits at few paths, each with long text and much punctuation; menus and
labels have short text and little of it. For each path, text length and
punctuation per node are added up, smoothed over neighbouring paths, multiplied
and held against the page's mean. The element that holds the chosen paths is the
article, and its blocks are kept, short ones too.

Navigation, footers and sidebars are left out by their tags. Elements whose names
say that they are something else (adverts, comments, notices ...) lower the
weight of what they hold, and text of links counts little. An element with most
of the page's text, in several blocks, is a wrapper whatever its name, unless it
holds comments.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, replace
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from legible.llm.arrays import text_chunks

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|<(?=/?[a-zA-Z])[^>]*(?:>|\Z)""",
    re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PUNCTUATION = re.compile(r"[,.;:!?。，、；：！？]")

# Elements whose content is not markup.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "img", "wbr",
}
# Elements that never hold the article.
HIDDEN = {"head", "nav", "footer", "aside", "button", "select", "menu", "dialog", *RAW}
# Words in class, id or role that mark what is hardly the article; so do forms, and headers outside of it.
DOUBTFUL_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "toolbar",
}
ARTICLE = {"article", "main"}
# Those of what may well be longer than the article.
COMMENT_WORDS = {"comment", "comments", "disqus", "replies"}
# What each doubtful element around a path makes of its weight. Not doubted is one with this part of the page's text or more.
DOUBT, MOST = 0.001, 0.5
# Lists whose text is links to this part are menus.
LINKED = 0.9
# A new element of the key ends an open one of these.
ENDS = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}


def _doubtful(tag: str, attributes: str, path: list[str]) -> int:
    """0 for an element that may hold the article, 1 for a doubtful one, -1 for comments."""
    if tag == "form" or tag == "header" and not ARTICLE.intersection(path):
        return 1
    if tag in ARTICLE or tag in ("html", "body") or "=" not in attributes:
        return 0
    names = set(re.split(r"[^a-z]+", " ".join("".join(found) for found in NAMES.findall(attributes)).lower()))
    return -1 if names & COMMENT_WORDS else int(not names.isdisjoint(DOUBTFUL_WORDS))


@dataclass(frozen=True)
class Block:
    """A line of text, the tags above it, the doubtful elements around it (comments below 0), and its linked characters."""

    path: tuple[str, ...]
    doubts: tuple[int, ...]
    line: str
    linked: int


def blocks(html: str) -> list[Block]:
    """Text blocks in page order."""
    out: list[Block] = []
    path: list[str] = []
    doubts: list[tuple[int, int]] = []  # depth and number of each open doubtful element
    hidden = 0  # depth of the outermost element that shows no text, 0 if none
    text: list[str] = []
    linked, number = 0, 0
    where: tuple[tuple[str, ...], tuple[int, ...]] = ((), ())

    def close_block() -> None:
        nonlocal linked
        if line := " ".join(unescape("".join(text)).split()):
            out.append(Block(*where, line, linked))
        text.clear()
        linked = 0

    def close(names: set[str], stop: set[str]) -> None:
        nonlocal hidden
        for depth in range(len(path) - 1, -1, -1):
            if path[depth] in names:
                del path[depth:]
                hidden = 0 if depth < hidden else hidden
                while doubts and doubts[-1][0] > depth:
                    doubts.pop()
                return
            if path[depth] in stop:
                return

    at = 0
    while at <= len(html):
        token = TOKEN.search(html, at)
        piece = html[at : token.start() if token else len(html)]
        if piece and not hidden:
            if not text:
                where = tuple(name for name in path if name not in INLINE), tuple(each for _, each in doubts)
            text.append(piece)
            linked += len(piece.strip()) * ("a" in path)
        if not token:
            break
        at = max(token.end(), at + 1)
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE and tag != "br":
            close_block()
        if tag == "br":
            text.append(" ")
        elif token[1]:
            close({tag}, set() if tag not in INLINE else {"p", "div", "li", "td"})
        elif tag not in VOID:
            if tag not in INLINE:
                close({"p"}, {"div", "article", "section", "td", "li", "body"})
            if tag in ENDS:
                close(ENDS[tag], {"ul", "ol", "dl", "table"})
            path.append(tag)
            if not hidden and tag in HIDDEN:
                close_block()
                hidden = len(path)
            elif not hidden and (doubt := _doubtful(tag, token[3], path[:-1])):
                close_block()
                number += 1
                doubts.append((len(path), doubt * number))
            if tag in RAW and not token[0].endswith("/>"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
                close({tag}, set())
    close_block()
    return out


def main_text(html: str) -> str:
    """The article of a page: its blocks joined by newlines; empty if there is none."""
    found = blocks(html)
    held: dict[int, list[int]] = defaultdict(list)
    for block in found:
        for doubt in block.doubts:
            held[doubt].append(len(block.line))
    most = MOST * sum(len(block.line) for block in found)
    wrappers = {doubt for doubt, sizes in held.items() if doubt > 0 and len(sizes) > 1 and sum(sizes) >= most}
    if wrappers:
        found = [replace(block, doubts=tuple(doubt for doubt in block.doubts if doubt not in wrappers)) for block in found]
    # Length, punctuation, nodes and linked characters of each path; those in different doubtful elements stay apart.
    sums: dict[tuple, np.ndarray] = defaultdict(lambda: np.zeros(4))
    for block in found:
        sums[block.path, block.doubts] += (len(block.line), len(PUNCTUATION.findall(block.line)) + 1, 1, min(block.linked, len(block.line)))
    menus = {key for key, (length, _, _, linked) in sums.items() if "li" in key[0] and linked >= LINKED * length}
    keys = [key for key in sums if key not in menus]
    if not keys:
        return ""
    table = np.array([sums[key] for key in keys])
    ratios = np.stack([table[:, 0] - table[:, 3] + 1, table[:, 1]], axis=1) / table[:, 2:3]
    # Neighbours in page order lend each other a quarter of their ratios.
    padded = np.vstack([ratios[:1], ratios, ratios[-1:]])
    smooth = 0.25 * padded[:-2] + 0.5 * padded[1:-1] + 0.25 * padded[2:]
    weights = np.array([DOUBT ** len(doubts) for _, doubts in keys])
    fused = smooth.prod(axis=1) * table[:, 0] ** 0.5 * weights
    best, around = keys[int(fused.argmax())]
    chosen = [path for (path, doubts), ratio in zip(keys, fused) if ratio >= fused.mean() and doubts == around]
    same = 0
    while all(len(path) > same + 1 and path[same] == best[same] for path in chosen):
        same += 1
    # An element that is meant for articles is taken whole.
    same = min([same, *(i + 1 for i, name in enumerate(best) if name in ARTICLE)])
    return "\n".join(
        block.line
        for block in found
        if block.path[:same] == best[:same] and block.doubts == around and (block.path, block.doubts) not in menus
    )


def extract(html: Column) -> Column:
    """Main text (``string``) of a column of whole pages. Null and empty pages give an empty text."""

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for pages in text_chunks(column) for page in pages], pa.string())

    return texts(html)
