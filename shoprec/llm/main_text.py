"""Main text of web pages by a minimum cut between content and boilerplate.

A page is a sequence of text blocks.  A linear classifier over place in the page, links and
prose gives each block a cost for being labelled content or boilerplate; these are the
capacities towards the two terminals.  Blocks that follow one another or share a container
are joined by smoothness edges.  The cheapest cut labels all blocks of a page at once.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Elements whose content is never text of the page.
SILENT = "script|style|title|textarea|select|noscript|template|svg|iframe|object|button"
TAG = re.compile(
    r"<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>|"  # without content
    rf"<!--.*?(?:-->|\Z)|<({SILENT})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-z][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CONTENT_TAGS = {"article", "main"}
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "head"}
CONTENT_LABELS = set("article content entry main post story".split())
BOILERPLATE_LABELS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "copyright disclaimer disqus footer form header login masthead menu modal nav navbar navigation newsletter notice notices popup "
    "promo promotion related replies reply respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Names that begin so tell how a part looks, not what it is: "no-sidebar".
STATES = {"no", "not", "has", "with", "without", "hide", "hidden"}
IN_CONTENT, IN_BOILERPLATE, LINKED, PROSE, SENTENCE, BIAS = 3.0, -5.0, -3.0, 0.5, 0.8, -1.0
NEXT, SAME_CONTAINER, NESTED = 0.2, 0.3, 0.2


@dataclass
class Element:
    """An open element: its node in the container tree, and whether its surroundings are content (1) or boilerplate (-1)."""

    tag: str
    node: int
    region: int


@dataclass
class Block:
    text: str
    node: int
    region: int
    linked: float


@dataclass
class Page:
    blocks: list[Block] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [-1])


def named_region(attributes: str) -> int:
    """1 if the names an element goes by stand for content, -1 for boilerplate, else 0.

    A name is judged as a whole: boilerplate beside the article is boilerplate ("main-nav"),
    but the article's header belongs to it ("article-header").
    """
    found = 0
    for m in LABEL.finditer(attributes):
        for name in "".join(filter(None, m.groups())).lower().split():
            words = re.findall("[a-z]+", name)
            content = not CONTENT_LABELS.isdisjoint(words)
            if words and words[0] not in STATES:
                if not BOILERPLATE_LABELS.isdisjoint(w for w in words if not (content and w == "header")):
                    return -1
                found |= content
    return int(found)


def region_of(tag: str, attributes: str, outer: int) -> int:
    """Boilerplate stays boilerplate whatever is inside; an article's own header belongs to it."""
    if outer < 0:
        return outer
    named = named_region(attributes) if attributes else 0
    if tag in CONTENT_TAGS:
        return 1
    if tag in BOILERPLATE_TAGS and not (tag == "header" and (outer > 0 or named > 0)) or named < 0 and tag not in ("body", "html"):
        return -1
    return 1 if named > 0 else outer


def read_page(html: str) -> Page:
    """Text blocks in page order.  Tags may be left open or closed in any order."""
    page, stack = Page(), [Element("", 0, 0)]
    parts: list[str] = []
    open_tags: Counter[str] = Counter()
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            page.blocks.append(Block(text, stack[-1].node, stack[-1].region, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for m in TAG.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            in_link = not m[2]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            end_block()
            if m[2]:
                while open_tags[tag]:
                    closed = stack.pop().tag
                    open_tags[closed] -= 1
                    if closed == tag:
                        break
            elif tag != "hr":
                if tag in ("p", "li") and stack[-1].tag == tag:
                    open_tags[stack.pop().tag] -= 1
                open_tags[tag] += 1
                page.parents.append(stack[-1].node)
                stack.append(Element(tag, len(page.parents) - 1, region_of(tag, m[4], stack[-1].region)))
    parts.append(html[at:])
    end_block()
    return page


def preference(block: Block, bias: float = BIAS) -> float:
    """How much likelier content is than boilerplate, as a logit."""
    words = block.text.count(" ") + 1
    score = bias + PROSE * min(math.log2(1 + words), 6) + LINKED * block.linked
    score += SENTENCE * (block.text[-1] in ".!?…\"'”»")
    return score + (IN_CONTENT if block.region > 0 else IN_BOILERPLATE if block.region < 0 else 0)


def minimum_cut(leaning: list[float], edges: list[dict[int, float]]) -> list[bool]:
    """True for nodes on the source's side of the cheapest cut.

    leaning: capacity from the source, or to the sink where negative.  edges: capacities
    between nodes, the same in both directions.  A node that leans to one side by more than
    all its edges hold is decided at once and pulls its neighbours; paths are only searched
    among the few that remain.
    """
    leaning, side = list(leaning), [None] * len(leaning)
    waiting = deque(range(len(leaning)))
    loose = [sum(e.values()) for e in edges]
    while waiting:
        i = waiting.popleft()
        if side[i] is None and abs(leaning[i]) >= loose[i]:
            side[i] = leaning[i] > 0
            for j, capacity in edges[i].items():
                if side[j] is None:
                    leaning[j] += capacity if side[i] else -capacity
                    loose[j] -= capacity
                    waiting.append(j)
    left = {i: {j: c for j, c in edges[i].items() if side[j] is None} for i in range(len(edges)) if side[i] is None}
    excess = {i: leaning[i] for i in left}
    while True:
        reached = {i: None for i in left if excess[i] > 1e-9}
        path, queue = None, deque(reached)
        while queue and path is None:
            i = queue.popleft()
            for j, capacity in left[i].items():
                if capacity > 1e-9 and j not in reached:
                    reached[j] = i
                    if excess[j] < -1e-9:
                        path = [j]
                        break
                    queue.append(j)
        if path is None:
            return [i in reached if s is None else s for i, s in enumerate(side)]
        while reached[path[-1]] is not None:
            path.append(reached[path[-1]])
        steps = list(zip(path[1:], path))
        flow = min(excess[path[-1]], -excess[path[0]], *(left[i][j] for i, j in steps))
        excess[path[-1]] -= flow
        excess[path[0]] += flow
        for i, j in steps:
            left[i][j] -= flow
            left[j][i] += flow


def main_text(html: str | None) -> str:
    """The blocks labelled content, in page order with an empty line between; empty if there are none."""
    page = read_page(html or "")
    n = len(page.blocks)
    if not n:
        return ""
    edges: list[dict[int, float]] = [{} for _ in range(n + len(page.parents))]

    def join(i: int, j: int, capacity: float) -> None:
        edges[i][j] = edges[j][i] = edges[i].get(j, 0) + capacity

    for i, block in enumerate(page.blocks):
        join(i, n + block.node, SAME_CONTAINER)
        if i:
            join(i - 1, i, NEXT)
    for node, parent in enumerate(page.parents):
        if parent >= 0:
            join(n + node, n + parent, NESTED)
    # Where no part of a page is marked as its content, whatever isn't boilerplate is likelier to be.
    bias = BIAS if any(b.region > 0 for b in page.blocks) else 0.0
    content = minimum_cut([*(preference(b, bias) for b in page.blocks), *[0.0] * len(page.parents)], edges)
    return "\n\n".join(b.text for b, kept in zip(page.blocks, content) if kept)


def with_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each, a null page counting as empty.  An older ``text_col`` is replaced."""
    pages = pages.drop(text_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(html_col)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, text_col])

    return pages.mapInArrow(extract, T.StructType([*pages.schema.fields, T.StructField(text_col, T.StringType())]))
