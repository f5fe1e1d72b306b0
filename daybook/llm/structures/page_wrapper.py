"""Wrapper induction for the pages of one site: build a tree of slots and align each page's nodes to it.

Alignment uses simple tree matching (Yang, 1991), the maximum top-down matching that preserves sibling order.
Unmatched subtrees are inserted as new slots. Siblings with the same shape, such as list items, share a slot.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import takewhile

import xxhash

from daybook.llm.structures.page_tree import TEXT, Node

# Minimum number of distinct articles needed to treat a text as constant. Titles and body paragraphs need
# a higher threshold because a few articles may share them by chance.
MIN_PAGES = 3
MIN_PAGES_IN_ARTICLE = 8
# A text belongs to the template if this fraction of pages has it in the same slot. So does an entire slot if
# this fraction of its text is repeated on other pages (a rotating notice) or is link text (a menu).
TEMPLATE_SHARE = 0.8
# Without semantic markup, the article is the innermost container with this fraction of the non-template text.
ARTICLE_SHARE = 0.6
AFFIX_CHARS = 40


@dataclass(frozen=True, eq=False)
class _Shape:
    """The structure of a subtree, with text removed and child shapes deduplicated. Instances are interned."""

    label: str
    children: tuple[_Shape, ...]


@dataclass(eq=False)
class _Slot:
    label: str
    children: list[_Slot] = field(default_factory=list)
    plans: dict[_Shape, dict[_Shape, _Slot]] = field(default_factory=dict)


BlockSlots = dict[Node, _Slot]


@dataclass(frozen=True)
class Template:
    """The content shared across a site's pages. ``body`` is the slot with the most distinct text.

    ``pages_with`` maps a slot and a text's ``digest`` to how many of the ``articles`` have that text in that slot.
    """

    body: Hashable
    whole_slots: set[Hashable]
    articles: int
    pages_with: Mapping[tuple[Hashable, int], int]

    def holds(self, slot: Hashable, text: str, is_title: bool) -> bool:
        """Return whether the text in a slot belongs to the template.

        Titles are exempt from the whole-slot check because they are often links.
        """
        min_pages = MIN_PAGES_IN_ARTICLE if is_title or slot == self.body else MIN_PAGES
        is_constant = self.pages_with.get((slot, digest(text)), 0) >= max(
            TEMPLATE_SHARE * self.articles, min_pages
        )
        return is_constant or slot in self.whole_slots and not is_title

    def strip(self, page: Node, block_slots: Mapping[Node, Hashable]) -> list[str]:
        """Return the non-template text blocks of a page's article in document order."""
        title = next(
            (node.children for node in reversed(list(page.walk())) if node.tag == "h1"),
            [],
        )
        content = {
            block
            for block, slot in block_slots.items()
            if not self.holds(slot, block.text, block in title)
        }
        return [
            block.text
            for node in _find_article_nodes(page, content)
            for block in node.walk()
            if block in content
        ]


def extract_main_texts(pages: Sequence[Node]) -> list[list[str]]:
    """Extract the article text of each page, for a site whose pages are all in memory."""
    wrapper = _Wrapper()
    aligned = [wrapper.align(page) for page in pages]
    return list(map(_induce_template(aligned).strip, pages, aligned))


def build_outline(page: Node) -> tuple[str, list[tuple[int, ...]]]:
    """Return a page's layout (its shape as JSON) and a feature tuple for each text block.

    Each tuple is (leaf index in the layout, text digest, text length, link text length, prefix digest, suffix digest).
    """
    shapes: dict[Node, str] = {}
    for node in reversed(list(page.walk())):
        shapes[node] = (
            f"[{','.join([json.dumps(node.label), *dict.fromkeys(map(shapes.get, node.children))])}]"
        )
    path_ids = {}
    leaf_ids = {}
    blocks = []
    stack = [(page, -1)]
    while stack:
        node, parent_path_id = stack.pop()
        path_id = path_ids.setdefault((parent_path_id, shapes[node]), len(path_ids))
        if node.tag == TEXT:
            leaf_id = leaf_ids.setdefault(path_id, len(leaf_ids))
            text = node.text
            blocks.append(
                (
                    leaf_id,
                    digest(text),
                    len(text),
                    node.linked_chars,
                    *map(digest, _get_affixes(text)),
                )
            )
        stack += [(child, path_id) for child in reversed(node.children)]
    return shapes[page], blocks


def align_layouts(layouts: Sequence[str]) -> list[list[int]]:
    """Return the slot ID of each leaf in a site's layouts. The largest layout seeds the wrapper."""

    def build_tree(label: str, *children: list) -> Node:
        return Node(label, label, children=[build_tree(*child) for child in children])

    wrapper = _Wrapper()
    slot_ids = {}
    slots_by_layout = {}
    for layout in sorted(layouts, key=lambda layout: (-len(layout), layout)):
        leaf_slots = wrapper.align(build_tree(*json.loads(layout)))
        slots_by_layout[layout] = [
            slot_ids.setdefault(slot, len(slot_ids)) for slot in leaf_slots.values()
        ]
    return [slots_by_layout[layout] for layout in layouts]


def digest(text: str) -> int:
    """Return a signed 64-bit hash of the text."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="surrogatepass")) - 2**63


def _induce_template(pages: Sequence[BlockSlots]) -> Template:
    chars, linked_chars = Counter(), Counter()
    for slot, text, n_linked in dict.fromkeys(
        (s, b.text, b.linked_chars) for page in pages for b, s in page.items()
    ):
        chars[slot] += len(text)
        linked_chars[slot] += n_linked
    menu_slots = {
        slot for slot in chars if linked_chars[slot] >= TEMPLATE_SHARE * chars[slot]
    }
    body_slot = max(
        (slot for slot in chars if slot not in menu_slots), key=chars.get, default=None
    )

    distinct_articles = list(_filter_distinct_articles(pages, body_slot))
    page_counts = Counter(slot_text for page in distinct_articles for slot_text in page)
    total_chars, repeated_chars = Counter(), Counter()
    for (slot, text), count in page_counts.items():
        total_chars[slot] += count * len(text)
        repeated_chars[slot] += count * len(text) * (count >= MIN_PAGES)
    rotating_slots = {
        slot
        for slot in total_chars
        if repeated_chars[slot] >= TEMPLATE_SHARE * total_chars[slot]
    }
    digest_counts = {
        (slot, digest(text)): count for (slot, text), count in page_counts.items()
    }
    return Template(
        body_slot, menu_slots | rotating_slots, len(distinct_articles), digest_counts
    )


def _filter_distinct_articles(
    pages: Sequence[BlockSlots], body_slot: _Slot | None
) -> Iterator[set[tuple[_Slot, str]]]:
    """Yield the (slot, text) pairs of each page whose body is mostly unseen.

    Near-duplicates are skipped so that a repeated article is not mistaken for template text.
    """
    seen: set[str] = set()
    for page in pages:
        body = {block.text for block, slot in page.items() if slot is body_slot}
        if 2 * sum(
            len(text) for text in body if seen.isdisjoint(_get_affixes(text))
        ) > sum(map(len, body)):
            yield {(slot, block.text) for block, slot in page.items()}
        seen.update(*map(_get_affixes, body))


def _get_affixes(paragraph: str) -> tuple[str, str]:
    """Return a paragraph's prefix and suffix, so that an edited copy can still match on either one."""
    return paragraph[:AFFIX_CHARS], paragraph[-AFFIX_CHARS:]


class _Wrapper:
    def __init__(self) -> None:
        self._root = _Slot("body")
        self._shapes: dict[tuple, _Shape] = {}

    def align(self, page: Node) -> BlockSlots:
        """Map each text block of a page to its slot, in document order. Matches are cached per slot and shape."""
        shapes: dict[Node, _Shape] = {}
        for node in reversed(list(page.walk())):
            key = (node.label, tuple(dict.fromkeys(map(shapes.get, node.children))))
            shapes[node] = self._shapes.get(key) or self._shapes.setdefault(
                key, _Shape(*key)
            )

        block_slots, stack = {}, [(page, self._root)]
        while stack:
            node, slot = stack.pop()
            if node.tag == TEXT:
                block_slots[node] = slot
                continue
            shape = shapes[node]
            child_slots = slot.plans.get(shape) or slot.plans.setdefault(
                shape, _merge_shape(slot, shape)
            )
            stack += [
                (child, child_slots[shapes[child]]) for child in reversed(node.children)
            ]
        return block_slots


def _merge_shape(slot: _Slot, shape: _Shape) -> dict[_Shape, _Slot]:
    """Map each child of a shape to a slot. An unmatched child gets a new slot after its previous sibling's."""
    child_slots = _match_trees(slot, shape)[1]
    insert_index = 0
    for child in shape.children:
        if child not in child_slots:
            child_slots[child] = _Slot(child.label)
            slot.children.insert(insert_index, child_slots[child])
        insert_index = slot.children.index(child_slots[child]) + 1
    return child_slots


def _match_trees(slot: _Slot, shape: _Shape) -> tuple[int, dict[_Shape, _Slot]]:
    """Run simple tree matching and return the number of matched nodes and the matched child pairs."""
    if slot.label != shape.label:
        return 0, {}
    labels = {child.label for child in slot.children} & {
        child.label for child in shape.children
    }
    child_slots, child_shapes = (
        [child for child in tree.children if child.label in labels]
        for tree in (slot, shape)
    )
    scores = [[0] * (len(child_shapes) + 1) for _ in range(len(child_slots) + 1)]
    for i, left in enumerate(child_slots):
        for j, right in enumerate(child_shapes):
            scores[i + 1][j + 1] = max(
                scores[i][j + 1],
                scores[i + 1][j],
                scores[i][j] + _match_trees(left, right)[0],
            )
    pairs = {}
    i = len(child_slots)
    j = len(child_shapes)
    while i and j:
        if scores[i][j] == scores[i - 1][j]:
            i -= 1
        elif scores[i][j] == scores[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs[child_shapes[j]] = child_slots[i]
    return scores[-1][-1] + 1, pairs


def _find_article_nodes(page: Node, content_blocks: set[Node]) -> list[Node]:
    """Find a page's article nodes by semantic markup, falling back to the main container of non-template text."""
    weights: dict[Node, int] = {}
    with_title: set[Node] = set()
    for node in reversed(list(page.walk())):
        weights[node] = len(node.text) * (node in content_blocks) + sum(
            map(weights.get, node.children)
        )
        if weights[node] and (
            node.tag == "h1" or not with_title.isdisjoint(node.children)
        ):
            with_title.add(node)

    def contains_article(nodes: list[Node]) -> bool:
        """Return whether the nodes contain either the page title and some body text, or most of the text."""
        has_body = any(
            child not in with_title and weights[child]
            for parent in nodes
            for child in parent.children
        )
        has_most_text = sum(map(weights.get, nodes)) >= ARTICLE_SHARE * weights[page]
        return has_most_text or has_body and not with_title.isdisjoint(nodes)

    for tag in ("article", "main"):
        matches = _find_outermost(page, tag)
        matches = [node for node in matches if node in with_title] or matches
        if matches and contains_article(matches):
            return (
                matches
                if not with_title.isdisjoint(matches)
                else [*_find_preceding_title(page, matches[0]), *matches]
            )

    container = page
    while container.children:
        best_child = max(
            container.children, key=lambda child: (child in with_title, weights[child])
        )
        if all(
            child.tag == TEXT for child in best_child.children
        ) or not contains_article([best_child]):
            break
        container = best_child
    return [container]


def _find_outermost(node: Node, tag: str) -> list[Node]:
    return (
        [node]
        if node.tag == tag
        else [found for child in node.children for found in _find_outermost(child, tag)]
    )


def _find_preceding_title(page: Node, body: Node) -> list[Node]:
    return [
        node
        for node in takewhile(lambda node: node is not body, page.walk())
        if node.tag == "h1"
    ][-1:]
