"""Main text of web pages by composite text density.

Every node of a page's tree gets its characters per tag, lowered where links hold
much of the text.  The node whose children's densities have the largest sum lies in
the article.  An article or main element around it is the whole article.  Without one,
the smallest density on the path from that node to the body is the threshold: the article
reaches up to the last element of the path that holds a heading or other text of that
density beside it.  Inside, all but lists of links belongs to it; outside, nothing.

Parts that stand beside an article (menus, adverts, forms, reader comments and the
like) leave the tree first.  Tags, roles and class names hint at them.  Comments are also
known by their form: blocks side by side that all end with the same link, such as "Reply".
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from bidforge.llm import text as tx

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
#: Tags that never hold article text.
NOT_TEXT = frozenset("head script style noscript template iframe svg canvas object select textarea input".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset({"article", "main"})

#: How a part is marked: beside the article in any case, or unless it proves to be a frame around it.
BESIDE, FRAME = 2, 1
TAGS = dict.fromkeys("nav footer aside button".split(), BESIDE) | dict.fromkeys("header form dialog menu".split(), FRAME)
ROLES = dict.fromkeys("navigation contentinfo complementary search alert".split(), BESIDE) | dict.fromkeys(
    "banner dialog alertdialog form menu".split(), FRAME)
#: Words in class names and ids.  A name marks a part if it consists of these, numbers and words for boxes only.
COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
BESIDE_WORDS = COMMENT_WORDS | frozenset(
    """ad ads advert adverts advertisement advertising breadcrumb breadcrumbs consent cookie cookies copyright footer newsletter notice
    pagination promo recommended related share sharing social sponsor sponsored subscribe""".split()
)
FRAME_WORDS = frozenset("banner header masthead menu modal nav navbar navigation overlay popup sidebar widget".split())
BOX_WORDS = frozenset(
    """area articles bar block body bottom box buttons container content form inner item items left link links list main page post posts
    right section signup site slot thread top unit wrap wrapper""".split()
)
#: A frame around an article holds this many characters outside links at least.
LEAST_FRAME = 40
#: A link that ends a comment has this many characters at most.
LONGEST_LABEL = 30
COPYRIGHT = re.compile(r"(©|\(c\)|copyright\b)", re.IGNORECASE)

#: A start tag of the value closes an open element of the key.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"}, "option": {"option", "optgroup"},
}


class Node:
    """An element with its children (nodes and strings) and what the search for the article needs to know of it.

    ``block`` is the nearest element that is no inline one, itself included.
    """

    __slots__ = ("tag", "parent", "block", "children", "left_out", "in_article", "mark", "chars", "tags", "link_chars", "link_tags",
                 "density", "has_heading", "label")

    def __init__(self, tag: str, parent: Node | None, left_out: bool = False, mark: int = 0) -> None:
        self.tag, self.parent, self.left_out, self.mark = tag, parent, left_out, mark
        self.block: Node = parent.block if parent and tag in INLINE else self
        self.in_article: bool = bool(parent) and (parent.in_article or parent.tag in ARTICLES)
        self.children: list[Node | str] = []


class TreeBuilder(HTMLParser):
    """Builds a tree from markup, however badly closed, leaving out what never is text.

    The open elements are counted, so an end tag without a start costs no search.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("#root", None)
        self.open: Counter[tuple[Node | None, str]] = Counter()

    def key(self, tag: str) -> tuple[Node | None, str]:
        """Inline elements are open within their block only."""
        return (self.at.block if tag in INLINE else None, tag)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.close_implied(tag)
        own = dict(attrs)
        node = Node(tag, self.at, self.at.left_out or tag in NOT_TEXT or "hidden" in own, mark_of(tag, own))
        if not node.left_out:
            self.at.children.append(node)
        if tag not in VOID:
            self.at = node
            self.open[self.key(tag)] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def leave(self, tag: str) -> None:
        """Close the innermost open element ``tag`` and all within it."""
        closed = None
        while closed != tag:
            closed = self.at.tag
            self.open[self.key(closed)] -= 1
            self.at = self.at.parent

    def close_implied(self, tag: str) -> None:
        """A block closes an open paragraph, and a list item or table cell the one before it."""
        while (block := self.at.block.tag) == "p" or tag in CLOSED_BY.get(block, ()):
            self.leave(block)

    def handle_endtag(self, tag: str) -> None:
        if self.open.get(self.key(tag), 0) > 0:
            self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.at.left_out:
            self.at.children.append(data)


@lru_cache(maxsize=4096)
def mark_of_name(name: str) -> int:
    """What a class name or id says: ``site-notice`` names a notice, ``has-sidebar`` no sidebar."""
    words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+|[^\W\d_]+", name)}
    if not words <= BESIDE_WORDS | FRAME_WORDS | BOX_WORDS:
        return 0
    return BESIDE if words & BESIDE_WORDS else FRAME if words & FRAME_WORDS else 0


def mark_of(tag: str, attrs: dict[str, str | None]) -> int:
    if tag in ("html", "body", "main"):
        return 0
    names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split() if attrs else []
    if tag == "article":  # of articles, only comments stand beside the main one
        return BESIDE if any(mark_of_name(n) and not COMMENT_WORDS.isdisjoint(re.split("[-_]", n.lower())) for n in names) else 0
    return max(TAGS.get(tag, 0), ROLES.get((attrs.get("role") or "").lower(), 0), *map(mark_of_name, names), 0)


def nodes_below(root: Node) -> list[Node]:
    """``root`` and all nodes below it, parents first."""
    found = [root]
    for node in found:
        found += [c for c in node.children if isinstance(c, Node)]
    return found


def count(nodes: list[Node]) -> None:
    """Set every node's characters and tags, and those of links."""
    for node in reversed(nodes):
        below = [c for c in node.children if isinstance(c, Node)]
        node.chars = sum(len(c.strip()) for c in node.children if isinstance(c, str)) + sum(c.chars for c in below)
        node.tags = len(below) + sum(c.tags for c in below)
        is_link = node.tag == "a"
        node.link_chars = node.chars if is_link else sum(c.link_chars for c in below)
        node.link_tags = is_link + sum(c.link_tags for c in below)


def last_label(node: Node) -> str | None:
    """The link or button that makes up the last line of a node."""
    label = None
    for child in reversed(node.children):
        if isinstance(child, str):
            if child.strip():
                return None
        elif child.tag not in INLINE:
            if label or child.chars:
                return label or child.label
        elif child.tag in ("a", "button") and child.chars <= LONGEST_LABEL:
            label = label or "".join(c for c in child.children if isinstance(c, str)).strip()
        elif child.chars:
            return None
    return label


def mark_comments(nodes: list[Node]) -> None:
    """Mark blocks without headings that stand side by side and all end with the same link or button below their text."""
    for node in reversed(nodes):
        below = [c for c in node.children if isinstance(c, Node)]
        node.has_heading = node.tag in HEADINGS or any(c.has_heading for c in below)
        node.label = last_label(node)
        ended = [c for c in below if c.label and c.tag not in INLINE and c.chars - c.link_chars > len(c.label) and not c.has_heading]
        times = Counter((c.tag, c.label) for c in ended)
        for c in ended:
            if times[c.tag, c.label] > 1:
                c.mark = BESIDE


def drop_marked(nodes: list[Node]) -> None:
    for node in nodes:
        node.children = [c for c in node.children if isinstance(c, str) or not c.mark]


def leave_out_beside(root: Node) -> None:
    """Take parts beside the article out of the tree.

    An article's own header stays if it has a heading.  A frame that holds most of the text outside links stays,
    unless an article or main element stands apart from it.
    """
    nodes = nodes_below(root)
    count(nodes)
    mark_comments(nodes)
    for node in nodes:
        if node.mark == FRAME and node.tag == "header" and node.in_article and node.has_heading:
            node.mark = 0
    frames = [n for n in nodes if n.mark == FRAME]
    for node in frames:
        node.mark = 0
    drop_marked(nodes)
    if not frames:
        return
    nodes = nodes_below(root)
    count(nodes)
    least = max(LEAST_FRAME, (root.chars - root.link_chars) / 2)
    for node in frames:
        node.mark = FRAME
    plain = [root]
    for node in plain:
        plain += [c for c in node.children if isinstance(c, Node) and not c.mark]
    # Frames that hold over half of the text stand in one another; an unmarked article holds them all or stands apart.
    around = [n for n in frames if n.chars - n.link_chars >= least]
    holders = set(above(around[0])) if around else set()
    if all(n in holders for n in plain if n.tag in ARTICLES and n.chars):
        for node in around:
            node.mark = 0
    drop_marked(nodes)


def above(node: Node) -> Iterator[Node]:
    """``node`` and all nodes it stands in."""
    at: Node | None = node
    while at:
        yield at
        at = at.parent


def density(chars: int, tags: int, link_chars: int, link_tags: int, link_share: float) -> float:
    """Characters per tag, times a factor that falls with the share of link text."""
    if not chars:
        return 0.0
    t, lc, lt = max(1, tags), max(1, link_chars), max(1, link_tags)
    base = math.log(chars / max(1, chars - link_chars) * link_chars + link_share * chars + math.e)
    return chars / t * math.log(max(1.0, chars / lc * t / lt)) / base


def blocks_of(root: Node) -> Iterator[str]:
    """Text of each block in page order, white space as single spaces; empty blocks are left out."""
    line: list[str] = []
    todo: list[Node | str | None] = [root]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            line.append(item)
            continue
        if item is None or item.tag not in INLINE:  # a block begins or ends
            if joined := " ".join("".join(line).split()):
                yield joined
            line = []
        elif item.tag == "br":
            line.append(" ")
        if item is not None:
            if item.tag not in INLINE:
                todo.append(None)
            todo += reversed(item.children)
    if joined := " ".join("".join(line).split()):
        yield joined


def is_mostly_links(items: list[Node | str]) -> bool:
    nodes = [c for c in items if isinstance(c, Node)]
    chars = sum(n.chars for n in nodes) + sum(len(c.strip()) for c in items if isinstance(c, str))
    return 2 * sum(n.link_chars for n in nodes) > chars


def without_links(node: Node, inner: Node) -> list[Node | str]:
    """Children of ``node`` without the blocks, and lines of loose text, that are mostly links; ``inner`` and headings stay."""
    kept: list[Node | str] = []
    line: list[Node | str] = []
    for child in node.children:
        if child is not inner and (isinstance(child, str) or child.tag in INLINE):
            line.append(child)
            continue
        kept += [] if is_mostly_links(line) else line
        line = []
        if child is inner or child.tag in HEADINGS or not is_mostly_links([child]):
            kept.append(child)
    return kept + ([] if is_mostly_links(line) else line)


def is_article_text(item: Node | str, threshold: float, link_share: float) -> bool:
    """Whether a part is a heading, or as dense as ``threshold`` and not mostly links."""
    if isinstance(item, str):
        return density(len(item.strip()), 0, 0, 0, link_share) >= threshold > 0
    return item.chars > 0 and (item.tag in HEADINGS or (item.density >= threshold and not is_mostly_links([item])))


def dense_part(body: Node) -> tuple[Node, bool]:
    """The element that holds the article, and whether it is an article or main element."""
    nodes = nodes_below(body)
    count(nodes)
    link_share = body.link_chars / max(1, body.chars)
    for n in nodes:
        n.density = density(n.chars, n.tags, n.link_chars, n.link_tags, link_share)
    best = max(nodes, key=lambda n: sum(c.density for c in n.children if isinstance(c, Node)))
    path = [best]
    while path[-1] is not body:
        path.append(path[-1].parent)
    if marked := [n for n in path if n.tag in ARTICLES]:
        return marked[-1], True
    threshold = min(n.density for n in path)
    top = 0
    for level in range(1, len(path)):
        if any(c is not path[level - 1] and is_article_text(c, threshold, link_share) for c in path[level].children):
            top = level
    for inner, node in zip(path[:top], path[1 : top + 1], strict=True):
        node.children = without_links(node, inner)
    return path[top], False


def closed_markup(html: str) -> str:
    """``html`` without the start of a comment that never ends, and without a last tag that is cut off."""
    html = html.replace("--!>", "-->")
    last = html.rfind("-->") + 1
    if (start := html.find("<!--", last)) >= 0:
        html = html[:start] + html[start:].replace("<!--", "")
    cut = html.rfind("<")
    return html[:cut] if re.match(r"</?[A-Za-z][^>]*\Z", html[cut:]) and cut >= 0 else html


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by newlines; empty for null or for a page without text."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(closed_markup(html))
    builder.close()
    leave_out_beside(builder.root)
    body = next((n for n in nodes_below(builder.root) if n.tag == "body"), builder.root)
    part, is_marked = dense_part(body)
    blocks = list(blocks_of(part))
    while blocks and not is_marked and COPYRIGHT.match(blocks[-1]):
        blocks.pop()
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame, keep: list[str] | None = None, name: str = "text") -> DataFrame:
    """``pages`` (or its columns ``keep``) with the main text of the whole ``html``.

    Null and empty pages, and pages without an article, give an empty text.
    Repeated rows give equal texts; an empty table stays empty.
    """
    place = pages.columns.index("html")
    return tx.add_columns(
        pages, [StructField(name, StringType())], lambda batch: [pa.array([main_text(h.as_py()) for h in batch.column(place)], pa.string())], keep
    )
