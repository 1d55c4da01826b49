"""The main text of web pages, cut from the boilerplate by a minimum cut.

A linear classifier of each block's tags, names, links and length gives the
cost of either label; blocks that follow each other or share a parent are tied
together. The cheapest labelling is the minimum cut between content and
boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|iframe|noembed|noframes|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|</?[a-zA-Z!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br img td th".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A new one of these ends an open one of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr option".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form button select dialog menu noscript template svg math object fieldset datalist head".split())
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adslot advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer disqus "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion recommended related replies "
    "search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
#: Names after these say what an element lacks or holds, not what it is.
QUALIFIERS = frozenset("no not has with without".split())

#: Costs of the classifier and of the ties between blocks.
BOILERPLATE_COST, CONTENT_COST, PLAIN_COST, LINK_COST, TIE = 9.0, 3.0, 2.5, 4.0, 0.6
#: A form that wraps a page has a text of at least this many characters.
PROSE = 60
_IDEOGRAPH = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")


@dataclass
class Element:
    """An element with what it takes over from those around it.

    ``marked`` elements are boilerplate by tag or name. ``doubtful`` ones only
    may be: a form can wrap a whole page, and a name such as "social-science"
    only begins like one of boilerplate. The text they hold decides.
    """

    tag: str
    parent: int = 0
    region: int = 0
    marked: bool = False
    doubtful: bool = False
    article: bool = False
    named: bool = False
    link: bool = False
    size: int = 0
    article_size: int = 0
    longest: int = 0


@dataclass
class Block:
    element: int
    parent: int
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    cost: float = 0.0


def _element(tag: str, attributes: str, above: Element, above_id: int) -> Element:
    new = Element(tag, above_id, marked=above.marked, article=above.article or tag in CONTENT_TAGS, named=above.named, link=above.link or tag == "a")
    if tag == "form":
        new.doubtful = True
    elif tag in BOILERPLATE_TAGS or (tag == "header" and not above.article):
        new.marked = True
    if not attributes or tag in ("html", "body"):
        return new
    for name in (n for value in _NAMES.findall(attributes) for n in value.strip("\"'").split()):
        parts = [p.lower() for p in _PARTS.findall(name)]
        said = {p for before, p in zip([""] + parts, parts) if before not in QUALIFIERS}
        if said & BOILERPLATE_NAMES and not (above.article and said <= {"header", "article", "entry", "post"}):
            if said <= BOILERPLATE_NAMES and len(said) == len(set(parts)):
                new.marked = True
            elif tag not in CONTENT_TAGS:
                new.doubtful = True
        elif said & CONTENT_NAMES:
            new.named = True
    return new


def blocks_of(html: str) -> list[Block]:
    """Runs of text between block-level tags, with their white space joined and the cost of calling them boilerplate."""
    elements, stack, open_tags = [Element("")], [0], Counter()
    blocks, open_block = [], None
    at = 0

    def add(text: str) -> None:
        nonlocal open_block
        if not text:
            return
        top = elements[stack[-1]]
        if open_block is None:
            if text.isspace():
                return
            open_block = Block(stack[-1], elements[top.region].parent)
            blocks.append(open_block)
        open_block.pieces.append(text)
        if top.link:
            open_block.linked += len(text)

    def close(depth: int) -> None:
        open_tags.subtract(elements[i].tag for i in stack[depth:])
        del stack[depth:]

    for mark in _MARKUP.finditer(html):
        add(unescape(html[at : mark.start()]))
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag in ("br", "td", "th") and open_block is not None:
                open_block.pieces.append(" ")
        else:
            open_block = None
        if mark["end"]:
            if open_tags[tag] > 0:
                for depth in range(len(stack) - 1, 0, -1):
                    found = elements[stack[depth]].tag
                    if found == tag:
                        close(depth)
                        break
                    if tag in INLINE and found not in INLINE:
                        break
        elif tag not in VOID:
            if tag in SELF_CLOSING or tag not in INLINE:
                closes = tag if tag in SELF_CLOSING else "p"
                for depth in range(len(stack) - 1, 0, -1) if open_tags[closes] > 0 else ():
                    found = elements[stack[depth]].tag
                    if found == closes:
                        close(depth)
                        break
                    if found not in INLINE and found != "p":
                        break
            new = _element(tag, mark["attributes"] or "", elements[stack[-1]], stack[-1])
            new.region = elements[stack[-1]].region if tag in INLINE else len(elements)
            stack.append(len(elements))
            elements.append(new)
            open_tags[tag] += 1
    add(unescape(html[at:]))
    for block in blocks:
        block.text = " ".join("".join(block.pieces).split())
    blocks = [b for b in blocks if b.text]
    _judge(elements, blocks)
    return blocks


def _judge(elements: list[Element], blocks: list[Block]) -> None:
    """Set the cost of each block from the elements around it.

    A doubtful element is no boilerplate if it holds half of the page's
    article, or half of all its text where no element is tagged as article.
    """
    for b in blocks:
        e = elements[b.element]
        if not e.marked:
            e.size += len(b.text)
            e.article_size += len(b.text) * e.article
            e.longest = max(e.longest, len(b.text))
    for e in reversed(elements[1:]):
        above = elements[e.parent]
        above.size += e.size
        above.article_size += e.article_size
        above.longest = max(above.longest, e.longest)
    page = elements[0]
    for e in elements[1:]:
        if e.doubtful:
            held, whole = (e.article_size, page.article_size) if page.article_size else (e.size, page.size)
            e.doubtful = 2 * held < whole or (e.tag == "form" and e.longest < PROSE)
        e.marked = e.marked or e.doubtful or elements[e.parent].marked
    for b in blocks:
        b.cost = content_cost(b, elements[b.element], page.article_size > 0)


def content_cost(block: Block, element: Element, has_article: bool) -> float:
    """How much more it costs to call a block boilerplate than to call it content.

    Whatever stands in an article counts as content unless an element in it
    is marked. On pages without one, so does all text but links.
    """
    if element.marked:
        return -BOILERPLATE_COST
    if element.article:
        return CONTENT_COST
    links = LINK_COST * min(1.0, block.linked / max(1, len(block.text)))
    named = CONTENT_COST if element.named else 0.0
    if not has_article:
        return PLAIN_COST + named - links
    long_text = block.text.count(" ") >= 9 or len(_IDEOGRAPH.findall(block.text)) >= 15
    return named - links + (1.0 if long_text else 0.3 if block.text[-1] in ".!?:;…。！？：；" else -0.3)


def minimum_cut(costs: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source: positive costs bind to it, negative ones to the sink.

    Shortest augmenting paths, found in rounds by their length.
    """
    n = len(costs)
    source, sink = n, n + 1
    to, room, edges = [], [], [[] for _ in range(n + 2)]

    def connect(a: int, b: int, there: float, back: float) -> None:
        for x, y, c in ((a, b, there), (b, a, back)):
            edges[x].append(len(to))
            to.append(y)
            room.append(c)

    for i, cost in enumerate(costs):
        connect(source, i, cost, 0.0) if cost > 0 else connect(i, sink, -cost, 0.0)
    for a, b, strength in ties:
        connect(a, b, strength, strength)
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in edges[a]:
                if room[e] > 1e-9 and to[e] not in level:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if sink not in level:
            return [i in level for i in range(n)]
        tried = [0] * (n + 2)
        path: list[int] = []
        a = source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                a = to[path[full] ^ 1]
                del path[full:]
            elif tried[a] < len(edges[a]):
                e = edges[a][tried[a]]
                if room[e] > 1e-9 and level.get(to[e]) == level[a] + 1:
                    path.append(e)
                    a = to[e]
                else:
                    tried[a] += 1
            elif path:
                a = to[path.pop() ^ 1]
                tried[a] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """Content blocks in page order, joined by two line breaks; empty if there are none."""
    blocks = blocks_of(html or "")
    costs = [b.cost for b in blocks]
    ties, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, TIE))
        if block.parent in last:
            ties.append((last[block.parent], i, TIE))
        last[block.parent] = i
    mixed = min(costs, default=0) <= 0 < max(costs, default=0)
    keep = minimum_cut(costs, ties) if mixed else [c > 0 for c in costs]
    return "\n\n".join(b.text for b, k in zip(blocks, keep) if k)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of each row of ``pages`` (page_id, url, html); a null html has an empty text. Ids may repeat or be null."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds['page_id']}, url string, text string")
