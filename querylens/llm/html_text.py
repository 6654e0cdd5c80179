"""Main text of web pages by composite text density."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from querylens.llm.tables import read_table, with_defaults

_TOKEN = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>[^>"']*+(?:"[^"]*+"[^>"']*+|'[^']*+'[^>"']*+)*+)>
  | <[/!?a-zA-Z][^>]*+(?:>|\Z)""", re.X | re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var".split())
# The content of these is plain characters up to their end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
NOT_TEXT = RAW | frozenset("head button select noscript template svg math canvas object audio video".split())
# These and elements named like BOILERPLATE are left out unless they wrap the article.
ASIDE = frozenset("nav footer aside form dialog menu".split())
ARTICLE = frozenset(("article", "main"))
# Class names, ids and roles made up of these words mark everything but the article ...
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies "
    "consent gdpr notice alert menu nav navbar navigation breadcrumb breadcrumbs sidebar footer comment comments "
    "disqus replies share sharing social related recommended newsletter subscribe subscription signup login "
    "popup modal overlay widget pagination pager search complementary contentinfo".split())
# ... also together with words for kinds and places of boxes, as in "comment-list" or "siteFooter".
# Other words change the meaning: "related-work" and "no-sidebar" mark nothing.
PLACES = frozenset(
    "area article articles aside bar block body bottom box button buttons col column container content count desktop "
    "field form foot global group head header icon icons inline inner input item items latest left link links list "
    "main mobile module more outer page panel popular post posts primary reader right row secondary section site slot "
    "sticky stories story text thread title toggle top unit user wrap wrapper".split())
# Where text in these stands outside an element named like boilerplate, the name is right.
PROSE = frozenset("p h1 h2 h3 article main blockquote pre".split())
# So is the name if this many characters stand in any other element.
PROSE_CHARS = 80
# An opening tag of the key ends an open element of these kinds.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
        "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


@dataclass(slots=True)
class _Node:
    """A block element: what it holds, and the range of text blocks inside it."""

    tag: str
    parent: int
    first: int
    skipped: bool
    in_article: bool
    at: int = 0
    named: bool = False
    silent: bool = False
    plain: int = 0
    last: int = 0
    chars: int = 0
    tags: int = 1
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def _is_boilerplate(tag: str, attrs: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element never shows text, and whether its name suggests that it is not the article."""
    if tag in NOT_TEXT:
        return True, False
    named = tag in ASIDE or (tag == "header" and not in_article)
    judged = tag not in INLINE and tag not in ("h1", "h2", "h3", "h4", "h5", "h6")
    if not attrs.strip() or tag in ARTICLE or tag in ("html", "body"):
        return False, named
    for name, *values in _ATTRIBUTE.findall(attrs):
        value, name = "".join(values), name.lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (
                name == "style" and _HIDDEN.search(value)):
            return True, False
        if judged and name in ("class", "id", "role"):
            for word in value.split():
                parts = {part.lower() for part in _NAME_PART.findall(word)}
                named = named or (parts <= BOILERPLATE | PLACES and (
                    bool(parts & BOILERPLATE) or ("header" in parts and not in_article)))
    return False, named


def _parse(page: str, spared: frozenset[int] = frozenset()) -> tuple[list[_Node], list[str]]:
    """The block elements of a page and its text blocks. Skipped elements leave no text.

    ``spared`` has the places in the page of elements that stay whatever their name.
    """
    nodes, blocks = [_Node("", -1, 0, False, False)], []
    stack, pending, links, at = [("", 0)], [], 0, 0
    opened: Counter[str] = Counter()

    def flush() -> None:
        if pending:
            text = " ".join("".join(pending).split())
            pending.clear()
            if text:
                blocks.append(text)

    def pop() -> None:
        nonlocal links
        tag, node = stack.pop()
        opened[tag] -= 1
        links -= tag == "a"
        if node != stack[-1][1]:
            if tag not in INLINE:
                flush()
            nodes[node].last = len(blocks)

    def add_text(text: str) -> None:
        node = nodes[stack[-1][1]]
        if not text or node.silent:
            return
        size = len(text.strip())
        node.plain += size * (links == 0)
        if not node.skipped:
            pending.append(html.unescape(text))
            node.chars += size
            node.link_chars += size * (links > 0)

    while match := _TOKEN.search(page, at):
        add_text(page[at:match.start()])
        at, tag = match.end(), (match["tag"] or "").lower()
        if not tag:
            continue
        if match["close"]:
            if opened[tag]:
                while stack[-1][0] != tag:
                    pop()
                pop()
            continue
        top = nodes[stack[-1][1]]
        if tag in VOID:
            top.tags += 1
            if tag in ("br", "hr"):
                flush() if tag == "hr" else pending.append(" ")
            continue
        if tag not in INLINE:
            ended = ENDS.get(tag, ()) + ("p",)
            while stack[-1][0] in ended or (stack[-1][0] in INLINE and any(
                    name in ended for name, _ in stack[-8:])):
                pop()
        opened[tag] += 1
        parent = stack[-1][1]
        silent, named = _is_boilerplate(tag, match["attrs"], nodes[parent].in_article)
        silent = silent or nodes[parent].silent
        skipped = nodes[parent].skipped or silent or (named and match.start() not in spared)
        if tag in INLINE and not named and silent == nodes[parent].silent:
            nodes[parent].tags += 1
            nodes[parent].link_tags += tag == "a"
            links += tag == "a"
            stack.append((tag, parent))
            continue
        if tag not in INLINE:
            flush()
        links += tag == "a"
        nodes.append(_Node(tag, parent, len(blocks), skipped, nodes[parent].in_article or tag in ARTICLE,
                           match.start(), named, silent))
        stack.append((tag, len(nodes) - 1))
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            pop()
    add_text(page[at:])
    while len(stack) > 1:
        pop()
    flush()
    nodes[0].last = len(blocks)
    return nodes, blocks


def _wrappers(nodes: list[_Node]) -> frozenset[int]:
    """Places of the elements that are named like boilerplate but hold most of the page's text outside links.

    Where other prose stands beside them, their names are right: comments and footers can be
    longer than a short article.
    """
    if any(not node.skipped and node.chars - node.link_chars >= (1 if node.tag in PROSE else PROSE_CHARS) for node in nodes):
        return frozenset()
    for node in reversed(nodes[1:]):
        nodes[node.parent].plain += node.plain
    return frozenset(node.at for node in nodes if node.named and 2 * node.plain > nodes[0].plain)


def _measure_densities(nodes: list[_Node]) -> None:
    """Characters per tag of every node, less where much of the text is in links."""
    for node in reversed(nodes[1:]):
        if not node.skipped:
            above = nodes[node.parent]
            above.chars += node.chars
            above.tags += node.tags
            above.link_chars += node.link_chars
            above.link_tags += node.link_tags
    whole = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in nodes:
        if node.chars and not node.skipped:
            plain = max(node.chars - node.link_chars, 1)
            spread = node.chars / max(node.link_chars, 1) * node.tags / max(node.link_tags, 1)
            base = math.log(node.chars / plain * node.link_chars + whole * node.chars + math.e)
            node.density = node.chars / node.tags * math.log(max(spread, 1)) / math.log(base + 1)
            if node.parent >= 0:
                nodes[node.parent].density_sum += node.density


def main_text(page: str) -> str:
    """The text of a page's article, one line per block; empty if there is none.

    The element whose children's densities add up to most holds the article. Inside it, and
    inside an <article> or <main> around it, all text stays, however short the paragraph. Blocks elsewhere in the page also belong
    to the article if they are at least as dense as the least dense element between it and
    the page's body, and so do further sections beside one. Navigation, comments and the
    like are left out by their names, unless all prose of the page is inside them.
    """
    nodes, blocks = _parse(page)
    if spared := _wrappers(nodes):
        nodes, blocks = _parse(page, spared)
    _measure_densities(nodes)
    best = max(range(len(nodes)), key=lambda k: (nodes[k].density_sum or nodes[k].density / 2, -k))
    path = [best]
    while nodes[path[-1]].parent >= 0:
        path.append(nodes[path[-1]].parent)
    threshold = min(nodes[k].density for k in path)
    # All of an <article> around the densest element is the article's text.
    whole = nodes[next((k for k in path if nodes[k].tag in ARTICLE), best)]
    chosen = set(range(whole.first, whole.last))
    within = set(path)
    sections = {nodes[k].parent for k in path if nodes[k].tag == "section"}
    for k, node in enumerate(nodes):
        if node.parent not in within or k in within or node.skipped:
            continue
        section = node.tag == "section" and node.parent in sections and 2 * node.link_chars < node.chars
        if section or node.density >= threshold > 0:
            chosen.update(range(node.first, node.last))
    return "\n".join(blocks[k] for k in sorted(chosen))


def extract_text(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of every page with its main text and that text's length in characters.

    A null page counts as empty and has an empty text.
    """
    rows = with_defaults(pages, **{name: name for name in keep}, _page=html_column)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "") for page in batch.column("_page").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in keep), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], [*keep, "text", "n_chars"])

    kept = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in keep)
    return rows.mapInArrow(extract, f"{kept}text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_text(read_table(spark, root, "pages"))
