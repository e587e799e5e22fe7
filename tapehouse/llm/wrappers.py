"""Site template induction using simple tree matching (Yang, 1991; Zhai and Liu, 2005).

Each layout is aligned with the current template, and unmatched nodes are inserted as new slots.
Text that appears in the same slot on most pages is boilerplate. The main content is the subtree
that contains most of the variable text.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Self

from tapehouse.llm.dom import PROSE_TAGS, Node
from tapehouse.llm.outlines import (
    CountedCell,
    Outline,
    compute_near_duplicate_key,
    build_outline,
)

# Text is boilerplate if it appears in these fractions of the pages using its slot and of all pages.
MIN_SLOT_RATIO = 0.8
MIN_SITE_RATIO = 0.2
# Two articles can end with the same line by chance, so the threshold is higher inside articles.
MIN_PAGES = 2
MIN_PAGES_IN_ARTICLE = 4
# Narrow the content to one child if its similar siblings have less than this fraction of its text.
_MAX_SIBLING_RATIO = 0.25
_MIN_ARTICLE_RATIO = 0.25
_MAX_LINK_DENSITY = 0.7
# Above this size, align children greedily by label to avoid a quadratic dynamic programming table.
_MAX_TABLE_CELLS = 10_000


@dataclass(slots=True, eq=False)
class Slot:
    """A template node with text statistics aggregated across pages."""

    tag: str
    label: str
    in_article: bool = False
    children: list[Self] = field(default_factory=list)
    pages: int = 0
    texts: Counter = field(default_factory=Counter)
    chars: int = 0
    link_chars: int = 0
    # Character count of variable, non-link text in this subtree.
    mass: int = 0


class TextStats(NamedTuple):
    """Character counts for one frequent text in a node, or all its other text if ``key`` is None.

    ``is_constant`` is true when site-wide counts mark it as boilerplate, regardless of alignment.
    """

    node: int
    key: int | None
    is_constant: bool | None
    chars: int
    link_chars: int


class Layout(NamedTuple):
    """An aggregate of a site's pages that share the same tree and frequent texts."""

    tree: str
    tallies: Sequence[TextStats]
    pages: int

    def nodes(self) -> list[Node]:
        """Deserialize the tree's nodes in index order, with ``TextStats`` as their blocks."""
        nodes = []
        for parent, tag, label in json.loads(self.tree):
            nodes.append(Node(tag, label))
            if parent is not None:
                nodes[parent].children.append(nodes[-1])
        for stats in self.tallies:
            nodes[stats.node].blocks.append(stats)
        return nodes


class Matching(NamedTuple):
    """The weight of the best matching of two trees, and the matching for each pair of children."""

    weight: int
    children: Sequence[tuple[int, int, "Matching"]] = ()


def simple_tree_matching(slot: Slot, node: Node) -> Matching:
    """Find the maximum matching that preserves labels, parents and sibling order.

    A node has double weight if its slot already contains its text, to keep boilerplate aligned.
    """
    if slot.label != node.label:
        return Matching(0)
    fits_table = len(slot.children) * len(node.children) <= _MAX_TABLE_CELLS
    pairs = (_align_optimally if fits_table else _align_greedily)(
        slot.children, node.children
    )
    node_weight = 1 + any(stats.key in slot.texts for stats in node.blocks)
    return Matching(node_weight + sum(matching.weight for *_, matching in pairs), pairs)


def extract_main_texts(pages: Sequence[Node]) -> list[str]:
    """Extract the main text from each page of a single site. The site must fit in memory."""
    outlines = [build_outline(page) for page in pages]
    distinct = sorted(
        {page for page, _ in outlines if page.cells}, key=Outline.fingerprint
    )
    dedup_keys = [
        compute_near_duplicate_key(cells)
        for cells in _count_page_cells(distinct, range(len(distinct)))
    ]
    min_site_pages = MIN_SITE_RATIO * len(set(dedup_keys))
    frequent = {
        cell.key: text_count >= MIN_SLOT_RATIO * path_count
        for cells in _count_page_cells(distinct, dedup_keys)
        for cell, text_count, path_count in cells
        if text_count
        >= max(MIN_PAGES_IN_ARTICLE if cell.in_article else MIN_PAGES, min_site_pages)
    }
    layout_keys = {}
    pages_by_layout = defaultdict(dict)
    for page, dedup_key in zip(distinct, dedup_keys):
        layout_keys[page] = page.tree, frozenset(
            stats[:2] for stats in _aggregate_text_stats([page], frequent)
        )
        pages_by_layout[layout_keys[page]].setdefault(dedup_key, page)
    layouts = [
        Layout(
            tree,
            _aggregate_text_stats(layout_pages.values(), frequent),
            len(layout_pages),
        )
        for (tree, _), layout_pages in pages_by_layout.items()
    ]
    masks = dict(zip(pages_by_layout, compute_boilerplate_masks(layouts)))

    def remove_boilerplate(page: Outline, texts: Sequence[str]) -> Iterator[str]:
        mask = masks.get(layout_keys.get(page))
        for cell, text in zip(page.cells, texts):
            if mask[cell.node] is not None and cell.key not in mask[cell.node]:
                yield text

    return [" ".join(remove_boilerplate(page, texts)) for page, texts in outlines]


def compute_boilerplate_masks(
    layouts: Sequence[Layout],
) -> list[list[list[int] | None]]:
    """Return the boilerplate text keys per layout and node, or None for non-content nodes.

    Layouts that fill none of the content slots are matched to a separate template.
    """

    def sort_key(i: int) -> tuple:
        tree, text_stats, page_count = layouts[i]
        return (
            -page_count,
            tree,
            sorted((stats.node, stats.key or 0) for stats in text_stats),
        )

    trees = [layout.nodes() for layout in layouts]
    masks = [[] for _ in layouts]
    # Merge order can break ties, so sort to make the result independent of input order.
    pending = sorted(range(len(layouts)), key=sort_key)
    while pending:
        wrapper = Wrapper()
        alignments = [wrapper.add(trees[i][0], layouts[i].pages) for i in pending]
        root, content_slots = wrapper.content(alignments)
        unmatched = []
        for i, alignment in zip(pending, alignments):
            if root not in alignment:
                unmatched.append(i)
                continue
            boilerplate_keys = {
                node: [stats.key for stats in node.blocks if _is_constant(slot, stats)]
                for slot, node in alignment.items()
                if slot in content_slots
            }
            masks[i] = [boilerplate_keys.get(node) for node in trees[i]]
        pending = unmatched
    return masks


class Wrapper:
    """A page template built incrementally from layouts."""

    def __init__(self):
        self.root = Slot("body", "body")

    def add(self, tree: Node, page_count: int = 1) -> dict[Slot, Node]:
        """Merge a layout's tree into the template and return the slot-to-node alignment."""
        alignment = dict(
            _merge_into_template(self.root, tree, simple_tree_matching(self.root, tree))
        )
        for slot, node in alignment.items():
            slot.pages += page_count * bool(node.blocks)
            slot.texts.update(
                {
                    stats.key: page_count
                    for stats in node.blocks
                    if stats.key is not None
                }
            )
        return alignment

    def content(self, alignments: Sequence[dict[Slot, Node]]) -> tuple[Slot, set[Slot]]:
        """Return the main content's root slot and the slots whose variable text is content."""
        for alignment in alignments:
            for slot, node in alignment.items():
                for stats in node.blocks:
                    if not _is_constant(slot, stats):
                        slot.chars += stats.chars
                        slot.link_chars += stats.link_chars
        _compute_subtree_weight(self.root)
        root, slots = _find_main_content(self.root)
        if not any(map(_is_headline, slots)):
            slots += filter(_is_headline, _iter_subtree(self.root))
        prose = (
            slot for slot in slots if slot.link_chars <= _MAX_LINK_DENSITY * slot.chars
        )
        return root, {*prose, *filter(_is_headline, slots)}


def _is_constant(slot: Slot, stats: TextStats) -> bool:
    """Check whether a text is boilerplate, either site-wide or within its slot.

    Slots can share a path, so a text may reach the threshold for its slot but not for its path.
    """
    return stats.is_constant or slot.texts[stats.key] >= MIN_SLOT_RATIO * slot.pages


def _count_page_cells(
    pages: Sequence[Outline], group_keys: Iterable[Hashable]
) -> Iterator[list[CountedCell]]:
    """Yield each page's cells with the number of distinct groups containing their text and path."""
    text_groups = defaultdict(set)
    path_groups = defaultdict(set)
    for page, group_key in zip(pages, group_keys):
        for cell in page.cells:
            text_groups[cell.key].add(group_key)
            path_groups[cell.path].add(group_key)
    for page in pages:
        yield [
            CountedCell(cell, len(text_groups[cell.key]), len(path_groups[cell.path]))
            for cell in page.cells
        ]


def _aggregate_text_stats(
    pages: Iterable[Outline], frequent: dict[int, bool]
) -> list[TextStats]:
    chars, link_chars = Counter(), Counter()
    for cell in (cell for page in pages for cell in page.cells):
        group_key = (
            cell.node,
            cell.key if cell.key in frequent else None,
            frequent.get(cell.key),
        )
        chars[group_key] += cell.chars
        link_chars[group_key] += cell.link_chars
    return [
        TextStats(*group_key, chars[group_key], link_chars[group_key])
        for group_key in chars
    ]


def _align_optimally(
    slots: Sequence[Slot], nodes: Sequence[Node]
) -> list[tuple[int, int, Matching]]:
    """Find the maximum-weight, order-preserving alignment using dynamic programming.

    Each table cell holds its weight and a linked list of matched pairs for backtracking.
    """
    row = [(0, None)] * (len(nodes) + 1)
    for i, slot in enumerate(slots):
        prev_row, row = row, [(0, None)]
        for j, node in enumerate(nodes):
            best = row[j] if row[j][0] > prev_row[j + 1][0] else prev_row[j + 1]
            if slot.label == node.label:
                matching = simple_tree_matching(slot, node)
                weight, backpointer = prev_row[j]
                if weight + matching.weight > best[0]:
                    best = weight + matching.weight, ((i, j, matching), backpointer)
            row.append(best)
    pairs, backpointer = [], row[-1][1]
    while backpointer:
        pair, backpointer = backpointer
        pairs.append(pair)
    return pairs[::-1]


def _align_greedily(
    slots: Sequence[Slot], nodes: Sequence[Node]
) -> list[tuple[int, int, Matching]]:
    unused: dict[str, list[int]] = {}
    for i in reversed(range(len(slots))):
        unused.setdefault(slots[i].label, []).append(i)
    pairs = (
        (unused[node.label].pop(), j)
        for j, node in enumerate(nodes)
        if unused.get(node.label)
    )
    return [(i, j, simple_tree_matching(slots[i], nodes[j])) for i, j in pairs]


def _merge_into_template(
    slot: Slot, node: Node, matching: Matching
) -> Iterator[tuple[Slot, Node]]:
    """Yield ``(slot, node)`` pairs, inserting slots for unmatched nodes after the last match."""
    yield slot, node
    matched = {j: (i, child_matching) for i, j, child_matching in matching.children}
    indexed_slots = list(enumerate(slot.children))
    last_matched = -1
    for j, child in enumerate(node.children):
        last_matched, child_matching = matched.get(j, (last_matched, Matching(0)))
        if j in matched:
            target = slot.children[last_matched]
        else:
            target = Slot(
                child.tag, child.label, slot.in_article or child.tag == "article"
            )
            indexed_slots.append((last_matched, target))
        yield from _merge_into_template(target, child, child_matching)
    slot.children = [
        child for _, child in sorted(indexed_slots, key=lambda entry: entry[0])
    ]


def _compute_subtree_weight(slot: Slot) -> int:
    slot.mass = (
        slot.chars - slot.link_chars + sum(map(_compute_subtree_weight, slot.children))
    )
    return slot.mass


def _find_main_content(body: Slot) -> tuple[Slot, list[Slot]]:
    """Descend into the highest-weight container while its similar siblings have little text.

    Prose in the containers along the way, such as a lead paragraph, is included in the content.
    An ``article`` element with enough weight takes precedence over this heuristic.
    """
    articles = [slot for slot in _iter_subtree(body) if slot.tag == "article"]
    article = max(articles, key=lambda slot: slot.mass, default=None)
    if article and article.mass > _MIN_ARTICLE_RATIO * body.mass:
        return article, list(_iter_subtree(article))

    root, outer_slots = body, []
    while containers := [
        child for child in root.children if child.tag not in PROSE_TAGS
    ]:
        best = max(containers, key=lambda child: child.mass)
        unrelated_weight = sum(
            child.mass for child in containers if child.label != best.label
        )
        if root.mass - best.mass - unrelated_weight >= _MAX_SIBLING_RATIO * best.mass:
            break
        if root is not body:
            prose = (child for child in root.children if child.tag in PROSE_TAGS)
            outer_slots += [
                root,
                *(slot for child in prose for slot in _iter_subtree(child)),
            ]
        root = best
    return root, [*outer_slots, *_iter_subtree(root)]


def _is_headline(slot: Slot) -> bool:
    return slot.tag == "h1" and slot.chars > 0


def _iter_subtree(slot: Slot) -> Iterator[Slot]:
    yield slot
    for child in slot.children:
        yield from _iter_subtree(child)
