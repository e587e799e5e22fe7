"""Parse a web page into a tree of block elements for alignment with other pages of its site.

Inline markup only contributes text. Sibling paragraphs, list items and similar elements are merged
into one node, because their count varies between articles.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple, Self

# HTML tags grouped by their role in text extraction.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd figure".split()
)
_CONTAINER_TAGS = frozenset(
    "main article section div center address details summary fieldset figcaption hgroup "
    "table caption thead tbody tfoot tr td th".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form button select dialog".split()
)
_HIDDEN_TAGS = frozenset(
    "title script style noscript template textarea iframe object svg".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PAGE_TAGS = frozenset("html head body".split())
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer "
    "contentinfo copyright sidebar aside complementary widget related recommended notice cookie "
    "cookies consent alert popup modal dialog newsletter subscribe share social search login "
    "ad ads advert adverts advertisement promo sponsor sponsored "
    "comment comments reply replies".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

# Deeper elements still separate blocks of text, but get no node of their own.
_MAX_DEPTH = 100


class Block(NamedTuple):
    """Text between block boundaries, with its position in the page and link character count."""

    position: int
    text: str
    link_chars: int


@dataclass(slots=True, eq=False)
class Node:
    """A DOM element. Aligned nodes share a ``label``: the tag plus the first class minus digits."""

    tag: str
    label: str
    is_furniture: bool = False
    blocks: list[Block] = field(default_factory=list)
    children: list[Self] = field(default_factory=list)

    def walk(self) -> Iterator[Self]:
        """Yield this node and all its descendants."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += node.children


def parse_page(html: str) -> Node:
    """Parse possibly malformed HTML into a tree, removing elements marked as boilerplate."""
    builder = _TreeBuilder()
    # The standard parser raises on unknown marked sections, which browsers treat as comments.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    builder.end_block()
    _remove_boilerplate(builder.root, _text_length(builder.root))
    return builder.root


class _OpenElement(NamedTuple):
    """Parser state for an open element, including flags inherited from its ancestors."""

    tag: str
    node: Node
    depth: int = 0
    unseen: bool = False
    in_link: bool = False
    in_article: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Node("body", "body")
        self._open = [_OpenElement("body", self.root)]
        self._places: dict[str, list[int]] = {}
        self._block_places = [0]
        self._prose: dict[tuple[Node, str, bool], Node] = {}
        self._parts: list[str] = []
        self._link_chars = self._block_count = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self._parts.append(" ")
        if tag in _VOID_TAGS or tag in _PAGE_TAGS:
            return
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            while self._open[self._block_places[-1]].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_from(self._block_places[-1])

        parent = self._open[-1]
        label, is_boilerplate, is_hidden = _classify_element(
            tag, tuple(attrs), parent.in_article
        )
        node = parent.node
        depth = parent.depth
        in_hidden = parent.unseen or is_hidden
        if (tag in _BLOCK_TAGS or is_boilerplate) and not in_hidden:
            self.end_block()
            self._block_places.append(len(self._open))
            if depth < _MAX_DEPTH:
                node = self._child(node, Node(tag, label, is_boilerplate))
                depth = depth + 1
        in_link = parent.in_link or tag == "a"
        in_article = parent.in_article or tag in ("article", "main")
        self._places.setdefault(tag, []).append(len(self._open))
        self._open.append(
            _OpenElement(tag, node, depth, in_hidden, in_link, in_article)
        )

    def handle_endtag(self, tag: str) -> None:
        stack_indices = self._places.get(tag)
        # An inline end tag does not close a block that was opened inside that element.
        if stack_indices and (
            tag in _BLOCK_TAGS or stack_indices[-1] >= self._block_places[-1]
        ):
            self._close_from(stack_indices[-1])

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) * self._open[-1].in_link

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            block = Block(self._block_count, text, min(self._link_chars, len(text)))
            self._open[-1].node.blocks.append(block)
            self._block_count += 1
        self._parts, self._link_chars = [], 0

    def _child(self, parent: Node, new_node: Node) -> Node:
        key = parent, new_node.label, new_node.is_furniture
        node = (
            self._prose.setdefault(key, new_node)
            if new_node.tag in PROSE_TAGS
            else new_node
        )
        if node is new_node:
            parent.children.append(new_node)
        return node

    def _close_from(self, stack_index: int) -> None:
        if self._block_places[-1] >= stack_index:
            self.end_block()
        while self._block_places[-1] >= stack_index:
            self._block_places.pop()
        while len(self._open) > stack_index:
            self._places[self._open.pop().tag].pop()


@lru_cache(maxsize=1024)
def _classify_element(
    tag: str, attrs: tuple, in_article: bool
) -> tuple[str, bool, bool]:
    """Return ``(label, is_boilerplate, is_hidden)`` for an element."""
    values = {name: (value or "").lower() for name, value in attrs}
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    keywords = set(re.findall("[a-z]+", identifiers))
    boilerplate_markers = keywords & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
    if in_article or keywords & _ARTICLE_KEYWORDS:
        boilerplate_markers.discard("header")
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    label = ".".join([tag, *re.sub(r"\d", "", values.get("class", "")).split()[:1]])
    return label, bool(boilerplate_markers), is_hidden or tag in _HIDDEN_TAGS


def _remove_boilerplate(node: Node, page_length: int) -> None:
    """Remove boilerplate elements, except page wrappers such as ``class="with-sidebar"``."""

    def is_page_wrapper(child: Node) -> bool:
        has_landmark = any(
            descendant.tag in ("main", "h1") for descendant in child.walk()
        )
        return (
            has_landmark
            and child.tag != "header"
            and 2 * _text_length(child) > page_length
        )

    node.children = [
        child
        for child in node.children
        if not child.is_furniture or is_page_wrapper(child)
    ]
    for child in node.children:
        _remove_boilerplate(child, page_length)


def _text_length(node: Node) -> int:
    return sum(
        len(block.text) for descendant in node.walk() for block in descendant.blocks
    )
