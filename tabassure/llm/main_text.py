"""The main text of web pages, without what surrounds it.

A page is read into blocks of text, each in an element of the page's tree.  A
classifier says how much a block looks like content, from the elements that it
lies in and from its length, links and ending.  Blocks that follow each other,
and elements and what they hold, belong together; parting them has a cost.  The
minimum cut of this graph separates content from the rest.

Where markup leaves no doubt (an ``article``, or a menu, a notice, a form, a
comment section) it decides.  Blocks under such markup also show what content
and the rest look like, which decides for pages without it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabassure.llm import texts
from tabassure.llm.mincut import minimum_cut

_TAG = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|(?P<open>\Z)))
    |<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>
    |<(?P<end2>/?)(?P<name2>[a-zA-Z][^\s/>]*+)[^>]*+>
    |<[!?/][^>]*+>""", re.S | re.X)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
_HIDDEN = re.compile(r"""(?:"[^"]*+"|'[^']*+'|[^"'\s]++|\s++(?!hidden(?:[\s=]|$)))*+\s++hidden""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose whole content is no text of the page.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "object", "xmp", "noembed", "noframes"}
#: Elements that stand inside a line of text and are no part of it.
CONTROLS = {"button", "select", "datalist", "audio", "video", "canvas", "progress", "meter", "map"}
#: Elements that begin and end a block.
BLOCKS = {"html", "body", "p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "caption",
          "thead", "tbody", "tfoot", "tr", "td", "th", "section", "article", "main", "header", "footer", "nav", "aside", "form",
          "fieldset", "legend", "blockquote", "pre", "figure", "figcaption", "address", "center", "details", "summary", "dialog",
          "hgroup", "menu", "search"}
#: Open elements that a new one ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"thead", "tbody", "tr", "td", "th"}}
#: Elements around the main text.
AROUND = {"nav", "aside", "footer", "form", "fieldset", "dialog", "menu", "search"}
#: Parts of class, id and role names of what surrounds the main text.
AROUND_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "alertdialog", "banner", "breadcrumb", "breadcrumbs",
                "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer",
                "gdpr", "hidden", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager",
                "pagination", "popup", "promo", "promotion", "recommended", "related", "replies", "search", "share", "sharing",
                "sidebar", "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "widgets"}
#: Parts of names that often stand for the main text.
MAIN_NAMES = {"article", "content", "entry", "main", "post", "story"}

#: Costs in hundredths of a unit of log odds: markup that decides, a name that hints, the most that a block's looks say.
SURE, HINT, MOST = 1000, 150, 300
#: What it costs to part a block from the next one in the same element, from one in another, and from its element.
BESIDE, APART, INSIDE = 150, 50, 100


class Element(NamedTuple):
    parent: int
    tag: str
    names: frozenset


class Block(NamedTuple):
    text: str
    linked: int
    element: int


def read(page: str) -> tuple[list[Block], list[Element], set[int]]:
    """Blocks of text in page order, the elements that they lie in, and which elements hold the page's main part or title."""
    elements, blocks, holding = [Element(-1, "", frozenset())], [], set()
    stack, counts = [("", 0)], {}
    piece, linked, link, control = [], 0, 0, 0
    stop = page.rfind(">") + 1
    at = 0

    def flush():
        nonlocal linked
        text = " ".join("".join(piece).split())
        if text:
            blocks.append(Block(text, min(linked, len(text)), stack[-1][1]))
        piece.clear()
        linked = 0

    def close():
        nonlocal link, control
        tag, _ = stack.pop()
        counts[tag] -= 1
        link, control = (x if x <= len(stack) else 0 for x in (link, control))

    while True:
        found = _TAG.search(page, at, stop)
        text = page[at:found.start() if found else len(page)]
        if not found:
            text = re.split(r"<[a-zA-Z/!?]", text, maxsplit=1)[0]
        if text and not control:
            text = html.unescape(text) if "&" in text else text
            piece.append(text)
            linked += len(text) if link else 0
        if not found or found["open"] is not None:
            flush()
            return blocks, elements, holding
        at = found.end()
        tag = (found["name"] or found["name2"] or "").lower()
        if found["end"] or found["end2"]:
            if tag == "a":
                link = 0
            elif tag in BLOCKS or tag in CONTROLS:
                if tag in BLOCKS:
                    flush()
                if counts.get(tag):
                    while stack[-1][0] != tag:
                        close()
                    close()
        elif tag == "a":
            link = len(stack)
        elif tag in ("br", "wbr", "img", "input"):
            piece.append("" if tag == "wbr" else " ")
        elif tag == "hr":
            flush()
        elif tag in RAW:
            if not (found["attributes"] or "").endswith("/") or tag != "svg":
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*+>", re.I).search(page, at)
                at = end.end() if end else len(page)
                stop = max(stop, at)
        elif tag in CONTROLS:
            stack.append((tag, stack[-1][1]))
            counts[tag] = counts.get(tag, 0) + 1
            control = control or len(stack)
        elif tag in BLOCKS:
            flush()
            while len(stack) > 1 and (stack[-1][0] == "p" or stack[-1][0] in ENDS.get(tag, ())):
                close()
            attributes = found["attributes"] or ""
            names = {x.lower() for m in _NAMES.finditer(attributes) for x in _PART.findall(m[1] or m[2] or m[3] or "")} if attributes else set()
            if "hidden" in attributes.lower() and _HIDDEN.match(attributes):
                names.add("hidden")
            elements.append(Element(stack[-1][1], tag, frozenset(names)))
            stack.append((tag, len(elements) - 1))
            counts[tag] = counts.get(tag, 0) + 1
            if tag in ("main", "h1") or "main" in names:
                up = len(elements) - 1
                while up >= 0 and up not in holding:
                    holding.add(up)
                    up = elements[up].parent


def markup(elements: list[Element], holding: set[int]) -> list[int]:
    """What the markup says of each element's content: SURE or a hint for it, -SURE against it, or 0.

    A name like "content" is a hint, and so is a top heading.  What is inside a menu, notice or the like stays outside the main text.  Names and forms around the whole page, or
    around its title, say nothing.
    """
    says = [0] * len(elements)
    for i, (parent, tag, names) in enumerate(elements[1:], 1):
        above = says[parent]
        header = (tag == "header" or "header" in names and i not in holding) and above < SURE  # an article may have its own
        if above == -SURE:
            says[i] = -SURE
        elif tag in AROUND - {"form", "fieldset"} or header:
            says[i] = -SURE
        elif (names & AROUND_NAMES or tag in ("form", "fieldset")) and i not in holding and tag not in ("html", "body"):
            says[i] = -SURE
        elif tag == "article":
            says[i] = -SURE if above == SURE and i not in holding else SURE
        elif tag == "main" or names & MAIN_NAMES and tag not in ("html", "body"):
            says[i] = max(above, HINT)
        else:
            says[i] = max(above, HINT) if i in holding and tag not in ("html", "body") else above
    return says


def looks(block: Block) -> int:
    """Which of 24 kinds a block is of, by its number of words, its share of links and its ending."""
    words = block.text.count(" ") + 1
    size = (words > 2) + (words > 9) + (words > 29)
    links = (5 * block.linked > len(block.text)) + (5 * block.linked > 3 * len(block.text))
    return 6 * size + 2 * links + (block.text[-1] in ".!?…。！？\"”»)")


def typical() -> np.ndarray:
    """Blocks of the main text and others by kind, as many web pages have them: long ones with few links are content."""
    content = np.array([[[4, 6], [1, 1], [0, 1]], [[5, 7], [1, 3], [0, 1]], [[8, 9], [4, 6], [1, 2]], [[9, 10], [6, 8], [2, 3]]])
    return np.stack((content.ravel(), 10 - content.ravel())).astype(np.float64)


def content(page: str, gains: list[int]) -> list[str]:
    """The blocks of the main text.  ``gains`` has what each kind of block says for being content."""
    blocks, elements, holding = read(page)
    if not blocks:
        return []
    says = markup(elements, holding)
    n = len(blocks)
    edges = [(i, i + 1, BESIDE if a.element == b.element else APART) for i, (a, b) in enumerate(zip(blocks, blocks[1:]))]
    edges += [(i, n + b.element, INSIDE) for i, b in enumerate(blocks)]
    edges += [(n + i, n + e.parent, INSIDE) for i, e in enumerate(elements) if e.parent >= 0]
    chosen = minimum_cut([says[b.element] + gains[looks(b)] for b in blocks] + [0] * len(elements), edges)
    return [b.text for b, kept in zip(blocks, chosen) if kept]


def fit(pages: DataFrame, html_col: str = "html", most_pages: int = 5000, prior: float = 10.0) -> list[int]:
    """What each kind of block says for being content, learnt from blocks whose markup leaves no doubt.

    About ``most_pages`` pages are read, chosen by a hash of the page.  ``prior`` blocks of every kind are counted as
    typical pages have them, so kinds that these pages lack have a sensible value too.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 24), np.int64)
        for batch in batches:
            for page in batch.column("html").to_pylist():
                blocks, elements, holding = read(page)
                says = markup(elements, holding)
                for b in blocks:
                    if abs(says[b.element]) == SURE:
                        total[int(says[b.element] < 0), looks(b)] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(48)), pa.array(total.ravel())], ["kind", "n"])

    pages = pages.where(F.col(html_col).isNotNull()).select(F.col(html_col).alias("html"))
    share = max(1, int(1e6 * most_pages / max(1, pages.count())))
    sample = pages.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share)
    counts = np.zeros(48)
    for kind, n in sample.mapInArrow(count, "kind long, n long").groupBy("kind").agg(F.sum("n")).collect():
        counts[kind] = n
    known = counts.reshape(2, 24) + typical() * prior / 10
    share_of_kind = (known[0] + 0.5) / (known.sum(0) + 1)
    return np.clip(100 * np.log(share_of_kind / (1 - share_of_kind)), -MOST, MOST).astype(int).tolist()


def extract(pages: DataFrame, gains: list[int] | None = None, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` and ``text``, the main text of every page: its blocks in page order, one to a line.

    ``gains`` comes from ``fit``, or else is what typical pages say.  White space within a block is one space.  Null and
    empty pages, and pages without a main text, have an empty text.
    """
    if gains is None:
        known = typical()
        gains = (100 * np.log((known[0] + 0.5) / (known[1] + 0.5))).astype(int).tolist()
    keep = keep or [c for c in pages.columns if c != html_col]
    rows = pages.select(*(F.col(c).alias(f"k{i}") for i, c in enumerate(keep)), F.col(html_col).alias("html"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch, "html"):
                found = ["\n".join(content(page, gains)) if page else "" for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, pa.string())], [*part.schema.names[:-1], "text"])

    schema = StructType([*rows.schema][:-1] + [StructField("text", StringType())])
    return rows.mapInArrow(extracted, schema).toDF(*keep, "text")
