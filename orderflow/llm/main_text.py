"""Main text of web pages: the article without what surrounds it.

A page is cut into blocks of text.  Every block has a cost for being called
content and one for being called surroundings, from its markup and from how
its wording compares with blocks whose markup is clear.  Neighbouring blocks
and blocks side by side in one element also cost something if they are told
apart.  The labels with the least total cost are a minimum cut, found by a
maximum flow.
"""

from __future__ import annotations

import html as references
import math
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.words import slices

TRAINING_PAGES = 5000
"""Pages, about, whose blocks of clear markup teach the wording costs."""

CLEAR = 60.0
"""Cost against clear markup; more than neighbours can outweigh."""

BY_NAME, ENOUGH = 20.0, 500
"""Cost against an element's name, and the characters of content beside such elements that leave no doubt about it."""

NEXT, BESIDE = 1.0, 2.0
"""Costs of telling apart two blocks in a row, and two of one element."""

UNREAD = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg", "math", "canvas", "object"}
"""Elements whose content is no text of the page."""

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var",
}
"""Elements that stand inside a line; all others begin and end a block."""

CONTENT = {"article", "main"}
SURROUNDINGS = {"aside", "button", "dialog", "footer", "form", "header", "menu", "nav", "select"}

SURROUNDING_NAMES = re.compile(
    r"(?:^|\s|(?<!\bhas)(?<!\bno)(?<!\bwith)(?<!\bwithout)[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu"
    r"|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar"
    r"|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
"""Words in an element's class, id or role that mark surroundings; ``has-sidebar`` and the like speak of others."""

NAMED = -2
"""The role of what only such a word calls surroundings."""

PROSE = 20
"""Words of a block from which on a page's content has begun."""

CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
"""Open elements that a new one ends, if no end tag came."""

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(sorted(UNREAD)) + r")\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[a-z/!?][^>]*(?:>|\Z)",
    re.I | re.S,
)


@dataclass
class Block:
    text: str
    parent: int
    tag: str
    role: int  # 1 in an article, -1 in surroundings, 0 unclear, or NAMED
    linked: int = 0


@dataclass
class _Element:
    tag: str
    number: int
    role: int


@dataclass
class _Page:
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    begun: bool = False

    def end_block(self, stack: list[_Element]) -> None:
        text = " ".join(references.unescape("".join(self.parts)).split())
        if text:
            holder = next(e for e in reversed(stack) if e.tag not in INLINE)
            above = stack[max(0, stack.index(holder) - 1)]
            self.blocks.append(Block(text, above.number, holder.tag, stack[-1].role, self.linked))
            self.begun = self.begun or stack[-1].role > 0 and len(text.split()) >= PROSE
        self.parts, self.linked = [], 0


def _role(tag: str, attributes: str, inherited: int, begun: bool) -> int:
    """An element's role; ``begun``: the page has had content, so an article in named surroundings is a comment or a teaser."""
    if inherited == -1 or tag in SURROUNDINGS and not (tag == "header" and inherited > 0):
        return -1
    if tag == "main":
        return 1
    named = re.findall(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", attributes, re.I)
    if tag not in ("html", "body") and any(SURROUNDING_NAMES.search("".join(name)) for name in named):
        return NAMED
    return 1 if tag in CONTENT and not (inherited == NAMED and begun) else inherited


def blocks_of(page: str) -> list[Block]:
    """The page's blocks of text, in order, with references decoded."""
    found, stack, number, at = _Page(), [_Element("#page", 0, 0)], 0, 0
    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            text = page[at : mark.start()]
            found.parts.append(text)
            if any(e.tag == "a" for e in stack[-4:]):
                found.linked += len(text)
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if tag == "br":
            found.parts.append(" ")
        if not tag or tag == "br":
            continue
        if tag not in INLINE:
            found.end_block(stack)
        if mark["end"]:
            if any(e.tag == tag for e in stack[1:]):
                while stack.pop().tag != tag:
                    pass
        elif tag not in VOID:
            if tag in CLOSES:
                last = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag not in INLINE), 0)
                if stack[last].tag in CLOSES[tag]:
                    del stack[last:]
            number += 1
            role = _role(tag, mark["rest"], stack[-1].role, found.begun)
            if role > 0 and stack[-1].role == NAMED:
                # What holds the content is layout, whatever its name.
                for above, element in zip(stack, stack[1:]):
                    element.role = above.role if element.role == NAMED else element.role
            stack.append(_Element(tag, number, role))
    found.parts.append(page[at:])
    found.end_block(stack)
    return found.blocks


def wording(block: Block) -> list[str]:
    """What the wording cost looks at."""
    words = block.text.split()
    return [
        f"words {min(len(words), 63).bit_length()}",
        f"linked {4 * min(block.linked, len(block.text)) // len(block.text)}",
        f"ends {'.' if block.text[-1] in '.!?…:;\"”»' else 'open'}",
        f"tag {block.tag if block.tag in ('p', 'li', 'td', 'div', 'h1', 'h2', 'h3') else 'other'}",
    ]


def learn_wording(pages: DataFrame) -> dict[str, float]:
    """Log odds of content for each trait, from about :data:`TRAINING_PAGES` pages.

    Pages are chosen by a hash of their id.  Only blocks count whose markup
    says whether they are content.
    """
    total = pages.count()
    chosen = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(max(total, 1))) < TRAINING_PAGES)

    def traits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [b for page in batch["html"].to_pylist() for b in blocks_of(page or "") if b.role in (1, -1)]
            pairs = [(trait, b.role) for b in blocks for trait in wording(b)]
            yield pa.record_batch([pa.array([t for t, _ in pairs], pa.string()), pa.array([r for _, r in pairs], pa.int32())], names=["trait", "role"])

    counted = chosen.select("html").mapInArrow(traits, "trait string, role int").groupBy("trait", "role").count()
    counts = {(row["trait"], row["role"]): row["count"] for row in counted.collect()}  # a few dozen traits
    every = {role: sum(n for (_, r), n in counts.items() if r == role) + 1 for role in (1, -1)}

    def share(trait: str, role: int) -> float:
        return (counts.get((trait, role), 0) + 1) / every[role]

    return {trait: math.log(share(trait, 1) / share(trait, -1)) for trait, _ in counts}


def costs(blocks: list[Block], odds: dict[str, float]) -> list[float]:
    """Positive: what it costs to drop a block; negative: what it costs to keep it.

    Names count less the less content a page has without the elements so
    named: one that holds the whole article is layout.
    """
    worded = [sum(odds.get(trait, 0.0) for trait in wording(block)) / 2 + 0.1 for block in blocks]
    worded = [max(-CLEAR / 4, min(CLEAR / 4, cost)) for cost in worded]
    likely = [(b.role, len(b.text)) for b, cost in zip(blocks, worded) if b.role == 1 or b.role != -1 and cost > 0]
    beside, within = (sum(size for role, size in likely if (role == NAMED) == named) for named in (False, True))
    doubt = within / max(1, beside + within) * min(1.0, within / ENOUGH) * max(0.0, 1 - beside / ENOUGH)
    by_role = {1: CLEAR, 0: 0.0, -1: -CLEAR, NAMED: -BY_NAME * (1 - doubt)}
    return [by_role[block.role] + cost for block, cost in zip(blocks, worded)]


def least_cut(surplus: list[float], edges: dict[int, dict[int, float]]) -> list[bool]:
    """Which nodes stay on the content side of a minimum cut.

    ``surplus`` is a node's capacity from the source minus that to the sink.
    Flow goes from nodes with a surplus to those with a deficit along the
    shortest open path, until none is left.
    """
    surplus = list(surplus)
    cut_off = [False] * len(surplus)
    for sink in range(len(surplus)):
        while surplus[sink] < 0:
            came, queue, source = {sink: sink}, deque([sink]), None
            while queue and source is None:
                node = queue.popleft()
                for other in edges.get(node, ()):
                    if other not in came and edges[other].get(node, 0) > 1e-9:
                        came[other] = node
                        if surplus[other] > 0:
                            source = other
                            break
                        queue.append(other)
            if source is None:
                break
            path = [source]
            while path[-1] != sink:
                path.append(came[path[-1]])
            flow = min(surplus[source], -surplus[sink], *(edges[a][b] for a, b in zip(path, path[1:])))
            for a, b in zip(path, path[1:]):
                edges[a][b] -= flow
                edges[b][a] += flow
            surplus[source] -= flow
            surplus[sink] += flow
    queue = deque(node for node, left in enumerate(surplus) if left < -1e-9)
    for node in queue:
        cut_off[node] = True
    while queue:
        node = queue.popleft()
        for other in edges.get(node, ()):
            if not cut_off[other] and edges[other].get(node, 0) > 1e-9:
                cut_off[other] = True
                queue.append(other)
    return [not off for off in cut_off]


def main_text(page: str, odds: dict[str, float]) -> str:
    """The content blocks of one page, joined by line feeds."""
    blocks = blocks_of(page)
    edges: dict[int, dict[int, float]] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        for other, cost in ((i - 1, NEXT), (last.get(block.parent, -1), BESIDE)):
            if other >= 0:
                edges.setdefault(i, {}).setdefault(other, 0.0)
                edges.setdefault(other, {}).setdefault(i, 0.0)
                edges[i][other] += cost
                edges[other][i] += cost
        last[block.parent] = i
    kept = least_cut(costs(blocks, odds), edges)
    return "\n".join(block.text for block, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; no content gives an empty text.

    A null page is empty.  Repeated pages each get a row.
    """
    odds = learn_wording(pages)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(page or "", odds) for page in batch["html"].to_pylist()]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
