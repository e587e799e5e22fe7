"""Compact, text-free page outlines for counting, comparing and aligning pages of any length."""

import json
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import xxhash

from tapehouse.llm.dom import Node

# Pages below this fraction of unique text are duplicates, whose article would look like boilerplate.
_MIN_NEW_SHARE = 0.15
# On a much longer page, text below this length is a dateline or counter rather than an article.
_MIN_ARTICLE_CHARS = 80


class Cell(NamedTuple):
    """A text block. ``path`` hashes the labels from root to node; ``key`` also hashes the text."""

    node: int
    path: int
    key: int
    chars: int
    link_chars: int
    in_article: bool
    is_headline: bool


class Outline(NamedTuple):
    """A page's nodes as a JSON list of ``[parent, tag, label]``, and its cells in reading order."""

    tree: str
    cells: tuple[Cell, ...]

    def fingerprint(self) -> bytes:
        """Return a digest that is equal for pages that are identical after parsing."""
        return xxhash.xxh3_128_digest(json.dumps(self).encode())


class CountedCell(NamedTuple):
    """A cell with site-wide page counts.

    ``holders`` counts pages with the same text at its path; ``fillers`` counts pages with any text
    at that path.
    """

    cell: Cell
    holders: int
    fillers: int


def build_outline(page: Node) -> tuple[Outline, list[str]]:
    """Return a page's outline and the text of each of its cells."""
    nodes = []
    blocks = []
    stack = [(page, None, 0, False)]
    while stack:
        node, parent, path, in_article = stack.pop()
        node_index, path = len(nodes), _hash(node.label, path)
        in_article = in_article or node.tag == "article"
        nodes.append((parent, node.tag, node.label))
        for position, text, link_chars in node.blocks:
            key = _hash(text, path)
            cell = Cell(
                node_index,
                path,
                key,
                len(text),
                link_chars,
                in_article,
                node.tag == "h1",
            )
            blocks.append((position, cell, text))
        stack += [
            (child, node_index, path, in_article) for child in reversed(node.children)
        ]
    blocks.sort()
    cells = tuple(cell for _, cell, _ in blocks)
    return Outline(json.dumps(nodes), cells), [text for *_, text in blocks]


def compute_near_duplicate_key(page: Sequence[CountedCell]) -> int:
    """Return the key of the page's rarest significant text, which its near duplicates share.

    Texts are accumulated in ascending frequency until they are long enough to be an article. A
    dateline or one edited paragraph is too short, so pages that differ only in those are keyed on
    their shared text.

    An article can be short relative to its template, so it also qualifies if it has its own
    headline or makes up enough of the text in nodes that vary between pages.
    """
    total_chars = sum(_prose(item.cell) for item in page)
    varying_nodes = {
        cell.node
        for cell, text_freq, path_freq in page
        if text_freq == 1 or text_freq < path_freq
    }
    varying_chars = sum(
        _prose(item.cell) for item in page if item.cell.node in varying_nodes
    )
    rare_chars, has_headline = 0, False
    for _, items in groupby(
        sorted(page, key=lambda item: item.holders), lambda item: item.holders
    ):
        cells = [item.cell for item in items]
        rare_chars += sum(map(_prose, cells))
        has_headline = has_headline or any(cell.is_headline for cell in cells)
        is_significant = has_headline or rare_chars > _MIN_NEW_SHARE * varying_chars
        if rare_chars > _MIN_NEW_SHARE * total_chars or (
            rare_chars >= _MIN_ARTICLE_CHARS and is_significant
        ):
            break
    return max(cells, key=lambda cell: (cell.chars, cell.key)).key


def _prose(cell: Cell) -> int:
    return cell.chars - cell.link_chars


def _hash(text: str, seed: int) -> int:
    return (
        xxhash.xxh3_64_intdigest(text.encode(errors="surrogatepass"), seed % 2**64)
        - 2**63
    )
