"""Main text of raw web pages: flat text blocks kept or dropped by a small decision tree.

A page is cut into blocks at its block-level tags. Each block is described by
its word count and link density, those of the blocks before and after it, and
whether the markup around it names an article or page furniture. A decision
tree, grown from the labelled blocks below, says which blocks are main text.

Markup may be broken or cut off anywhere. A null, empty or textless page gives
an empty text; nothing that is kept is shortened.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.batches import add_columns

FEATURES = ("place", "words", "links", "words_before", "links_before", "words_after", "links_after")

# Blocks of typical pages, labelled by hand. place: 1 inside an article, -1 inside page furniture,
# 0 where the markup says nothing; links: share of the words that are link text; main: 1 for main text.
LABELLED_BLOCKS = """
place words links words_before links_before words_after links_after main
1 9 0 0 0 48 0 1
1 48 0 9 0 31 0 1
1 31 0.1 48 0 2 0 1
1 2 0 31 0.1 120 0.02 1
1 120 0.02 2 0 1 0 1
1 1 0 120 0.02 14 0 1
1 14 0 1 0 12 0 1
1 3 1 55 0 62 0 1
1 7 0.5 40 0 33 0 1
1 1 0 0 0 0 0 1
1 2 0 6 0 1 0 1
1 9 0 4 1 50 0 1
1 15 0 6 1 30 0 1
1 3 0 5 1 45 0 1
1 12 0 3 1 6 0 1
1 6 0 4 1 0 0 1
1 2 0 2 1 8 0 1
1 4 1 30 0 9 0 1
1 5 1 2 0 40 0 1
1 6 1 12 0 3 0 1
1 5 1 6 1 4 1 0
1 4 1 5 1 7 1 0
1 7 1 4 1 0 0 0
1 2 1 3 1 2 1 0
-1 1 1 0 0 1 1 0
-1 1 1 1 1 2 1 0
-1 2 1 1 1 9 0 0
-1 9 0 2 1 11 0 0
-1 12 0 80 0 0 0 0
-1 25 0.1 64 0 0 0 0
-1 40 0 35 0 22 0 0
-1 75 0 40 0 60 0 0
-1 160 0 75 0 12 0 0
-1 6 0.3 90 0 0 0 0
0 1 1 0 0 1 1 0
0 2 1 1 1 1 1 0
0 3 1 2 1 8 0 0
0 4 0.5 3 1 2 1 0
0 6 0 2 1 3 1 0
0 8 0 0 0 45 0 1
0 45 0 8 0 60 0.05 1
0 60 0.05 45 0 5 0 1
0 5 0 60 0.05 38 0 1
0 38 0 5 0 22 0 1
0 22 0 38 0 4 1 1
0 24 0 2 1 50 0 1
0 30 0.9 20 0 4 1 0
0 18 0.7 2 1 15 0.8 0
0 90 0.2 2 1 3 1 1
0 7 0 3 1 0 0 0
0 5 0.2 4 1 0 0 0
0 3 0 0 0 0 0 1
0 20 0 0 0 0 0 1
"""

# Only elements of raw text reach to the end of the page if their end tag is missing. Others are skipped where an end
# tag follows before the next of their kind; if none does, the tag alone is. A head has no text but that of its elements.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?!svg[^>]*/>)(?P<skip>title|noscript|template|svg|select|button)(?=[\s/>])"
    r"(?:[^<]++|<(?!/?(?P=skip)[\s/>]))*+</(?P=skip)[^>]*>"
    r"|<title(?=[\s/>])[^>]*>[^<]*"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<inside>(?:[^>\"'<]++|\"[^\"<]*+\"|'[^'<]*+')*+)>"
    r"|<(?P<rough_end>/?)(?P<rough>[a-z!?/][^\s/>]*)[^>]*(?:>|\Z)", re.I | re.S)
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S+))", re.I)

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img ins kbd label mark noscript picture q ruby "
    "rt s samp select small source span strike strong sub sup svg template time tt u var wbr".split())
_CONTAINERS = frozenset(
    "div section article main nav header footer aside form ul ol dl table dialog details fieldset".split())
_FURNITURE_TAGS = frozenset("nav footer aside dialog".split())
_DISCUSSION_NAMES = frozenset("comment comments related".split())
_LAYOUT = re.compile(r"(?:has|no|with|without|hide|show)[-_]")
_PARTS = re.compile(r"<(?:article|main|nav|header|footer|h1)[\s/>]", re.I)
_FORM_END = re.compile(r"</form", re.I)
_FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split())
_ARTICLE_NAMES = frozenset("article content entry main post story".split())


@dataclass
class Block:
    text: str
    words: int
    links: float
    place: int


def _names(inside: str) -> set[str]:
    """The words in an element's names. Names like has-sidebar or no-comments tell of the page's layout, not of the element."""
    found = " ".join("".join(x) for x in _NAMED.findall(inside)).lower().split()
    return {x for name in found if not _LAYOUT.match(name) for x in re.split(r"[^a-z]+", name)}


def _place(name: str, inside: str, around: int) -> int:
    """Where a container stands, from its tag and names and from what surrounds it.

    An article or main element is one also within a form or a part that only its
    names call furniture, but not within reader comments and the like (-2).
    """
    names = _names(inside)
    if around == -2 or name in _FURNITURE_TAGS or names & _DISCUSSION_NAMES:
        return -2
    if name in ("article", "main") and not names & _FURNITURE_NAMES:
        return 1
    if around < 0 or name == "form" or name == "header" and around == 0 or names & _FURNITURE_NAMES:
        return -1
    return 1 if around > 0 or names & _ARTICLE_NAMES else 0


def _page_wide(page: str) -> Callable[[int], bool]:
    """Tells whether the form whose start tag ends at a place holds parts of the page's layout, and so is no form to fill in."""
    parts = [m.start() for m in _PARTS.finditer(page)]
    ends = [m.start() for m in _FORM_END.finditer(page)]

    def holds_parts(at: int) -> bool:
        part, end = bisect_left(parts, at), bisect_left(ends, at)
        return part < len(parts) and (end == len(ends) or parts[part] < ends[end])

    return holds_parts


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order."""
    out: list[Block] = []
    parts: list[str] = []
    link_parts: list[str] = []
    open_tags: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()
    page_wide = _page_wide(page)
    linked = False
    at = 0

    def close() -> None:
        words = "".join(parts).split()
        if words:
            links = len("".join(link_parts).split()) / len(words)
            out.append(Block(" ".join(words), len(words), min(1.0, links), open_tags[-1][1] if open_tags else 0))
        parts.clear()
        link_parts.clear()

    def add(text: str) -> None:
        if text:
            text = html.unescape(text)
            parts.append(text)
            if linked:
                link_parts.append(text)

    for tag in _TAG.finditer(page):
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or tag["rough"] or "").lower()
        if not name or name[0] in "!?/":
            continue
        ends = bool(tag["end"] or tag["rough_end"])
        if name == "a":
            linked = not ends
            add(" " if ends else "")
        elif name == "br":
            parts.append(" ")
        elif name not in _INLINE:
            close()
            linked = False
            if name in _CONTAINERS:
                if not ends:
                    around = open_tags[-1][1] if open_tags else 0
                    layout = name == "form" and page_wide(at)
                    open_tags.append((name, around if layout else _place(name, tag["inside"] or "", around)))
                    opened[name] += 1
                elif opened[name]:
                    while opened[name]:
                        last = open_tags.pop()[0]
                        opened[last] -= 1
                        if last == name:
                            break
    add(page[at:])
    close()
    return out


def describe(found: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` for each block."""
    size = np.array([(b.words, b.links) for b in found], float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), size, np.zeros((1, 2))])
    return np.hstack([np.array([[max(b.place, -1)] for b in found], float).reshape(-1, 1), size, around[:-2], around[2:]])


@dataclass
class Node:
    """A decision: rows whose feature is at most the limit go to ``low``; a leaf has only a share of main text."""

    share: float
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def grow(rows: np.ndarray, main: np.ndarray, depth: int = 6) -> Node:
    """Grow a decision tree by the split that leaves the least Gini impurity."""
    node, best = Node(float(main.mean())), None
    if depth and 0 < node.share < 1:
        for k in range(rows.shape[1]):
            values = np.unique(rows[:, k])
            for limit in (values[:-1] + values[1:]) / 2:
                low = rows[:, k] <= limit
                impurity = sum(part.sum() * main[part].mean() * (1 - main[part].mean()) for part in (low, ~low))
                if best is None or impurity < best[0] - 1e-12:
                    best = (impurity, k, limit, low)
    if best:
        _, node.feature, node.limit, low = best
        node.low, node.high = grow(rows[low], main[low], depth - 1), grow(rows[~low], main[~low], depth - 1)
    return node


def classify(node: Node, rows: np.ndarray) -> np.ndarray:
    """Whether each row is main text."""
    if node.low is None:
        return np.full(len(rows), node.share >= 0.5)
    low = rows[:, node.feature] <= node.limit
    out = np.empty(len(rows), bool)
    out[low], out[~low] = classify(node.low, rows[low]), classify(node.high, rows[~low])
    return out


def train(labelled: str = LABELLED_BLOCKS) -> Node:
    """A tree from a table of labelled blocks: a header line, then one block a line."""
    table = np.array([line.split() for line in labelled.strip().splitlines()[1:]], float)
    return grow(table[:, :-1], table[:, -1])


def main_text(page: str | None, tree: Node) -> str:
    """The main text of one page, one block a line."""
    found = blocks(page or "")
    return "\n".join(b.text for b, keep in zip(found, classify(tree, describe(found))) if keep)


def extract(pages: DataFrame, column: str = "html", labelled: str = LABELLED_BLOCKS) -> DataFrame:
    """``pages`` with ``text``, the main text of each page, and ``n_chars``, its length in code points."""
    tree = train(labelled)

    def compute(batch: pa.RecordBatch) -> list:
        texts = [main_text(page.as_py(), tree) for page in batch.column(column)]
        return [texts, [len(t) for t in texts]]

    return add_columns(pages, "text string, n_chars long", compute)
