"""Main text of web pages by composite text density.

For every node of a page's tree, the density is its characters per tag, lowered
by the share of both that links take.  The node whose child blocks have the
largest summed density lies in the article.  The lowest density on the way from there
to the body is the threshold: the element that holds the article is kept whole, and of
what stands beside it only what comes near that density.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold article text.
OUTSIDE = frozenset("head title script style noscript template iframe object svg nav header footer aside "
                    "button select option textarea menu dialog".split())
#: What may stand in a head; anything else ends it.
IN_HEAD = frozenset("head title base link meta style script noscript template".split())
#: Words in a class, id or role that mark a part as something other than the article, unless they say what a page has.
MARKED = re.compile(
    r"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|comments?|disqus|respond|cookies?|consent|"
    r"notices?|alert|nav\w*|menu|breadcrumbs?|header|footer|share|sharing|social|related|newsletter|subscribe|"
    r"popup|modal|complementary|contentinfo|replies|author-?(?:box|bio|info))(?:$|[\s_-])", re.I)
#: An id is also the target of links to a heading, so it marks a part only if all of its words do.
MARKED_ID = re.compile(
    r"(?:(?:^|[_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|comments?|disqus|respond|replies|cookies?|consent|"
    r"notices?|alert|nav\w*|menu|breadcrumbs?|header|footer|share|sharing|newsletter|subscribe|popup|modal|"
    r"site|page|main|top|left|right|bottom|list|area|wrapper|container|thread|[0-9]+))+", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Marked parts that can be longer than the article.
LONG = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|disqus|respond|replies|cookies?|consent|notices?|"
    r"alert|newsletter|popup|modal)(?:$|[\s_-])", re.I)
#: Elements that may be a part of the page on their own.
BOXES = frozenset("div section table ul ol dl details figure".split())
WHOLE = frozenset(("html", "body", "main", "article"))
#: An opening tag closes an open element of these kinds, unless one of the limits lies between.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th")}
LIMITS = frozenset("ul ol dl table article section div body td th blockquote".split())
#: A part beside the content is a menu if it has this many links and they make up most of its text.
MENU_LINKS = 3
#: A part beside the content is sparse below this share of the threshold; sections of short paragraphs are well above it.
SPARSE = 0.2
#: Without an article or main element, the content is the first part around the densest node with this share of the text.
NEARLY_ALL = 0.9
FIELDS = "page_id long, url string, text string, n_chars long"


class Node:
    """An element: its text pieces and children in order, and the counts below it."""

    __slots__ = ("tag", "parent", "parts", "drop", "hollow", "marked", "long", "plain", "article", "heads", "chars", "tags",
                 "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, drop: bool = False):
        self.tag, self.parent, self.drop = tag, parent, drop
        self.parts: list[str | Node] = []
        self.hollow = self.marked = self.long = False
        self.plain = self.article = 0
        self.heads: frozenset[str] = frozenset()
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class Tree(HTMLParser):
    """Builds the tree, closing what authors leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("body", None)
        self.nodes = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self._close(("head",), ())
        if tag in ("html", "body"):
            return
        if self.at.tag == "head" and tag not in IN_HEAD:
            self.at = self.at.parent
        if tag in CLOSES:
            self._close(CLOSES[tag], LIMITS)
        elif tag not in INLINE:
            self._close(("p",), LIMITS)
        marks = "" if not attrs or tag in HEADINGS else " ".join(
            v for k, v in attrs if v and (k in ("class", "role") or k == "id" and MARKED_ID.fullmatch(v)))
        # Of an article's own header only the headings belong to its text.
        heads = tag == "header" and any(n.tag in ("article", "main") for n in (self.at, *_above(self.at)))
        node = Node(tag, self.at, self.at.drop or tag in OUTSIDE and not heads)
        node.hollow = heads or self.at.hollow and tag not in HEADINGS
        node.marked = tag == "form" or bool(marks and tag not in WHOLE and MARKED.search(marks))
        node.long = node.marked and bool(LONG.search(marks))
        self.at.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._close((tag,), () if tag not in INLINE else LIMITS)

    def handle_data(self, data):
        if self.at.tag == "head" and not data.isspace():
            self.at = self.at.parent
        if not self.at.hollow:
            self.at.parts.append(data)

    def _close(self, tags, limits):
        node = self.at
        while node.parent is not None:
            if node.tag in tags:
                self.at = node.parent
                return
            if node.tag in limits:
                return
            node = node.parent


def _above(node: Node) -> Iterator[Node]:
    while node.parent is not None:
        node = node.parent
        yield node


def _drop_marked(nodes: list[Node]) -> None:
    """Drop forms and marked parts, but not those that are wrapped around the page's own text.

    Such a wrapper holds the main element, the longest article or, if no article
    stands elsewhere, most of the text outside links.  Comments, adverts and notices
    can be long themselves, so they need a first-level headline too.
    """
    for node in reversed(nodes):
        if node.drop:
            continue
        for part in node.parts:
            if isinstance(part, str):
                node.plain += len(part) - part.count(" ")
            elif not part.drop:
                node.heads |= part.heads
                if not part.long or part.heads:
                    node.plain += part.plain
                    node.article = max(node.article, part.article)
        if node.tag == "a":
            node.plain = 0
        elif node.tag == "article":
            node.article = node.plain
        elif node.tag in ("main", "h1"):
            node.heads |= {node.tag}
    page = nodes[0]
    articles = [n for n in nodes if n.tag == "article" and n.plain and not any(a.marked for a in _above(n))]
    for node in nodes[1:]:
        if node.parent.drop:
            node.drop = True
        elif node.marked and not node.drop and "main" not in node.heads:
            holds = (node.article == page.article and 4 * node.article > page.plain
                     or 2 * node.plain > page.plain and set(articles) <= set(_above(node)))
            node.drop = not holds or node.long and not node.heads


def _measure(nodes: list[Node]) -> None:
    """Counts, densities and density sums, children before parents."""
    for node in reversed(nodes):
        if node.drop:
            continue
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part) - part.count(" ")
            elif not part.drop:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags + (part.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    body = nodes[0]
    share = body.link_chars / max(body.chars, 1)
    for node in nodes:
        if node.drop or not node.chars:
            continue
        tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
        base = math.log(node.chars / max(node.chars - node.link_chars, 1) * node.link_chars + share * node.chars + math.e)
        ratio = max(node.chars / links * tags / link_tags, 1.0)
        node.density = node.chars / tags * math.log(ratio) / base
    for node in nodes:
        if not node.drop and node.parent is not None and node.tag not in INLINE:
            node.parent.total += node.density
    for node in nodes:
        node.total = node.total or node.density


def _content(best: Node, root: Node) -> Node:
    """The element around the densest node that holds the page's content."""
    named = [n for n in (best, *_above(best)) if n.tag in ("main", "article")]
    if named:
        return named[-1]
    around = best
    while around.parent not in (None, root) and around.chars < NEARLY_ALL * root.chars:
        around = around.parent
    return around


def _select(nodes: list[Node]) -> None:
    """Drop what stands beside the content and is a menu or far less dense than every node from there up to the body.

    Headings and paragraphs are no parts of their own; they stay where the page has them.
    """
    root = nodes[0]
    best = max((n for n in nodes if not n.drop and n.chars and n.tag not in INLINE), key=lambda n: n.total, default=root)
    threshold = min(n.density for n in (best, *_above(best)))
    node = _content(best, root)
    while node.parent is not None:
        for part in node.parent.parts:
            if isinstance(part, Node) and part is not node and part.tag not in INLINE:
                menu = part.link_tags >= MENU_LINKS and 2 * part.link_chars > part.chars
                sparse = part.tag in BOXES and part.density < SPARSE * threshold and "h1" not in part.heads
                part.drop = part.drop or menu or sparse
        node = node.parent


def _blocks(root: Node) -> Iterator[str]:
    """Text blocks in page order without what is dropped, white space made single."""
    pieces: list[str] = []
    stack: list[Node | str | None] = [root]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            pieces.append(part)
            continue
        if part is None or part.tag not in INLINE:
            if block := " ".join("".join(pieces).split()):
                yield block
            pieces = []
        if part is not None and not part.drop:
            if part.tag == "br":
                pieces.append(" ")
            if part.tag not in INLINE:
                stack.append(None)
            stack.extend(reversed(part.parts))


def main_text(html: str | None) -> str:
    """The article of one page, one line per block; empty if there is none."""
    if not html:
        return ""
    tree = Tree()
    tree.feed(html)
    tree.close()
    _drop_marked(tree.nodes)
    _measure(tree.nodes)
    _select(tree.nodes)
    return "\n".join(_blocks(tree.root))


def extract_main_text(pages: DataFrame, *, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per page: page_id, url, text, n_chars (code points).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out; nothing else is.  A null or empty page has
    an empty text.  Repeated rows are each returned; other columns are ignored.
    Pages are independent of each other, so there is no shuffle.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(h) for h in batch.pop("html")]
            yield batch.assign(text=text, n_chars=[len(t) for t in text])

    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    return rows.mapInPandas(extract, FIELDS)
