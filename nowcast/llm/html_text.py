"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is a row of text blocks.  A linear classifier on a block's surroundings gives the
cost of calling it content or boilerplate; these costs are the capacities of its edges to
the source and the sink of a flow network.  Edges between neighbouring blocks, stronger the
closer they stand in the document tree, make it costly to label neighbours differently.  The
minimum cut is the cheapest labelling of the whole page; what stays with the source is the
text.

Defined cases: a missing or empty page has an empty text, as has one without content.
Unclosed tags end with the element around them.  Text is never cut short.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.llm.corpus import read_corpus, whole_text

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)"""
    r"|<(?P<close2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)(?P<attributes2>[^>]*)(?:>|\Z)",
    re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements whose content is no text of the page.
UNSEEN = set("script style noscript template title textarea select button svg iframe object canvas datalist".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin a new block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that a new one of the same kind ends.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
SELF_ENDING_STOPS = set("ul ol dl table article section div body nav aside footer header form".split())

#: Evidence for content (log odds) by surrounding element and by words in its class, id or role.
BY_TAG = {"article": 4.0, "main": 3.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "dialog": -9.0, "menu": -9.0, "head": -9.0}
HEADER = -9.0
#: Words for what others add to a page; they count on every element.
ADDED = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion comment comments disqus replies respond related recommended".split())
#: Words for a page's furniture.  On an article they tell its subject, and around an article they tell the layout.
FURNITURE = set(
    "banner cookie cookies consent gdpr notice notices popup modal newsletter subscribe signup login sidebar side-bar widget menu nav navbar navigation breadcrumb"
    " breadcrumbs pagination pager footer share sharing social tags toolbar search complementary contentinfo masthead alert".split()
)
CONTENT = set("article content main post entry story body".split())
#: A name that begins so tells what an element has or lacks, not what it is.
MODIFIERS = ("has-", "with-", "without-", "no-")
BY_NAME, BY_CONTENT_NAME = -9.0, 1.5
#: What is left of the furniture words around an article, inside it.
AROUND_ARTICLE = 0.2
PRIOR = 0.5
BY_LENGTH = 0.7
BY_LINKS = -4.0
#: Cost of different labels for blocks side by side under one parent; it halves with each level between them.
SMOOTHNESS = 2.0


@dataclass(eq=False)
class Element:
    """An open element; evidence and places are those of it and all elements around it."""

    tag: str
    around: Element | None
    depth: int = 0
    evidence: float = 0.0
    furniture: float = 0.0
    in_article: bool = False
    in_link: bool = False

    def up(self) -> Iterator[Element]:
        element = self
        while element.around is not None:
            yield element
            element = element.around


@dataclass
class Block:
    inside: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def _named(attributes: str) -> tuple[float, float]:
    """Evidence in an element's class, id and role: for its being content or an addition, and for furniture."""
    names = [name for found in NAMES.findall(attributes) for x in found for name in x.lower().split()]
    words = {w for name in names if not name.startswith(MODIFIERS) for w in [name, *re.split("[-_]", name)]}
    if words & ADDED:
        return BY_NAME, 0.0
    if words & FURNITURE:
        return 0.0, BY_NAME
    return BY_CONTENT_NAME if words & CONTENT else 0.0, 0.0


def _opened(name: str, attributes: str, around: Element) -> Element:
    """The new innermost element, after those that it ends."""
    for element in around.up() if name in SELF_ENDING else ():
        if element.tag in SELF_ENDING_STOPS:
            break
        if element.tag in SELF_ENDING[name]:
            around = element.around
            break
    evidence = HEADER if name == "header" and not around.in_article else BY_TAG.get(name, 0.0)
    furniture = around.furniture
    if name not in ("html", "body"):
        named, own = _named(attributes)
        evidence += named
        furniture = furniture * AROUND_ARTICLE if name in ("article", "main") else furniture + own
    return Element(
        name,
        around,
        around.depth + 1,
        around.evidence + evidence,
        furniture,
        around.in_article or name in ("article", "main"),
        around.in_link or name == "a",
    )


def text_blocks(page: str) -> list[Block]:
    """The page's visible runs of text between block-level tags, with the elements around them."""
    inside = Element("", None)
    blocks, block, at = [], None, 0
    while at < len(page):
        tag = MARKUP.search(page, at)
        upto = tag.start() if tag else len(page)
        if upto > at:
            if block is None:
                block = Block(inside)
                blocks.append(block)
            block.parts.append(page[at:upto])
            block.linked += inside.in_link and upto - at
        if tag is None:
            break
        at = tag.end()
        name = (tag["tag"] or tag["tag2"] or "").lower()
        if name and name not in INLINE:
            block = None
        if tag["close"] or tag["close2"]:
            inside = next((element.around for element in inside.up() if element.tag == name), inside)
        elif name in UNSEEN:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name and name not in VOID:
            inside = _opened(name, tag["attributes"] or tag["attributes2"] or "", inside)
    return blocks


def content_odds(block: Block, text: str) -> float:
    """The classifier: log odds that a block is content."""
    linked = min(1.0, block.linked / max(1, sum(map(len, block.parts))))
    return PRIOR + block.inside.evidence + block.inside.furniture + BY_LENGTH * math.log1p(len(text) / 20) + BY_LINKS * linked


def _steps_between(a: Element, b: Element) -> int:
    """Elements to leave and enter on the way from ``a`` to ``b``."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a, steps = a.around, steps + 1
        else:
            b, steps = b.around, steps + 1
    return steps


def tree_ties(blocks: list[Block]) -> list[dict[int, float]]:
    """For each block, the cost of labelling it unlike its neighbours on the page and under its parent."""
    ties: list[dict[int, float]] = [{} for _ in blocks]
    last_under: dict[int, int] = {}
    around = [next((element for element in block.inside.up() if element.tag not in INLINE), block.inside) for block in blocks]
    for i, own in enumerate(around):
        parent = id(own.around)
        for j in {i - 1, last_under.get(parent, -1)} - {-1}:
            apart = _steps_between(own, around[j])
            ties[i][j] = ties[j][i] = SMOOTHNESS * 0.5 ** max(0, apart - 2)
        last_under[parent] = i
    return ties


def minimum_cut(odds: list[float], ties: list[dict[int, float]]) -> list[bool]:
    """Which blocks stay with the source when maximal flow has run.

    The two terminal capacities of a block are set off against each other: what is left
    comes from the source if the block looks like content and goes to the sink otherwise.
    ``ties`` are used up.  Blocks from which no sink can be reached stay with the source and
    need no second visit, because flow found later never leaves them.
    """
    supply = [max(0.0, x) for x in odds]
    demand = [max(0.0, -x) for x in odds]
    content = [False] * len(odds)
    for start in range(len(odds)):
        while supply[start] > 0 and not content[start]:
            came_from, waiting, sink = {start: start}, deque([start]), None
            while waiting and sink is None:
                node = waiting.popleft()
                if demand[node] > 0:
                    sink = node
                for other, capacity in ties[node].items():
                    if capacity > 0 and other not in came_from and not content[other]:
                        came_from[other] = node
                        waiting.append(other)
            if sink is None:
                for node in came_from:
                    content[node] = True
                break
            route = [sink]
            while route[-1] != start:
                route.append(came_from[route[-1]])
            steps = list(zip(route[1:], route))
            flow = min([supply[start], demand[sink], *(ties[a][b] for a, b in steps)])
            supply[start] -= flow
            demand[sink] -= flow
            for a, b in steps:
                ties[a][b] -= flow
                ties[b][a] += flow
    return content


def main_text(page: str) -> str:
    """The page's content blocks in order, with white space inside and between them as single spaces."""
    blocks = text_blocks(page)
    texts = [" ".join("".join(map(html.unescape, block.parts)).split()) for block in blocks]
    seen = [i for i, text in enumerate(texts) if text]
    blocks, texts = [blocks[i] for i in seen], [texts[i] for i in seen]
    content = minimum_cut([content_odds(b, t) for b, t in zip(blocks, texts)], tree_ties(blocks))
    return " ".join(text for text, kept in zip(texts, content) if kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(page) for page in batch["html"].to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*batch.schema.names[:-1], "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` (the main text) and ``n_chars`` of every page."""
    id_type = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select("page_id", F.col("url").cast("string"), whole_text("html").alias("html"))
    texts = rows.mapInArrow(_extract, f"page_id {id_type}, url string, text string")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def web_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return page_texts(read_corpus(spark, data_dir, "pages"))
