"""A lenient HTML parser that builds a tree of block elements with text blocks as leaves.

Inline markup is flattened into the text. Elements whose markup identifies them as non-article content,
such as scripts, menus, forms and comment sections, are treated as boilerplate.
"""

from __future__ import annotations

import html
import re
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

# HTML tags grouped by category.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_TAGS = frozenset("html head body".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
# Maps a start tag to (open tags it implicitly closes, container tags that stop the search).
IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "a": ({"a"}, BLOCK_TAGS),
}
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)
# Limit nesting, as browsers do. Text in deeper elements is attached to the deepest allowed ancestor.
MAX_DEPTH = 120

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP_PATTERN = re.compile(
    rf"""<(?:
        (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)
      | !--.*?(?:-->|\Z)
      | [!?/][^<>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes such as "has-sidebar" or "tag-cookies" describe an element's context or topic, not its role.
MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|without|tag|category)[-_]\S+")

TEXT = "#text"


@dataclass(slots=True, eq=False)
class Node:
    """An element labelled by its tag and classes, or a text block. ``is_furniture`` flags boilerplate."""

    tag: str
    label: str
    is_furniture: bool = False
    children: list[Node] = field(default_factory=list)
    text: str = ""
    linked_chars: int = 0

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)


def parse_page(source: str) -> Node:
    """Parse HTML into a tree, dropping boilerplate and elements without text."""
    builder = _TreeBuilder()
    parts = MARKUP_PATTERN.split(source)
    builder.add_text(parts[0])
    for closing, tag, attributes, tail_text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if tail_text:
            builder.add_text(tail_text)
    builder.end_block()
    builder.root.children = _remove_boilerplate(builder.root.children, in_article=False)
    return builder.root


class _TreeBuilder:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self) -> None:
        self.root = Node("body", "body")
        self._tags, self._nodes = ["body"], [self.root]
        self._texts: list[str] = []
        self._linked_chars = 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in IMPLICIT_CLOSE_RULES:
            self._close_nearest(*IMPLICIT_CLOSE_RULES[tag])
        if tag in BLOCK_TAGS:
            self.close("p")
            self.end_block()
        if tag == "br":
            self.add_text(" ")
        elif (
            tag not in VOID_TAGS
            and tag not in IMPLIED_TAGS
            and not _is_self_closing(tag, attributes)
        ):
            self._push(tag, *_classify_element(tag, attributes))

    def close(self, tag: str) -> None:
        if tag in HEADINGS:
            self._close_nearest(HEADINGS, ())
        elif tag != "body" and tag in self._tags:
            self._close_nearest(
                (tag,),
                () if tag in BLOCK_TAGS or tag in BOILERPLATE_TAGS else BLOCK_TAGS,
            )

    def add_text(self, text: str) -> None:
        if self._nodes[-1] is not None:
            self._texts.append(html.unescape(text))
            if "a" in self._tags:
                self._linked_chars += len(text.strip())

    def end_block(self) -> None:
        if self._texts and self._nodes[-1] is not None:
            if text := " ".join("".join(self._texts).split()):
                self._nodes[-1].children.append(
                    Node(TEXT, TEXT, text=text, linked_chars=self._linked_chars)
                )
            self._texts, self._linked_chars = [], 0

    def _push(self, tag: str, label: str, is_boilerplate: bool) -> None:
        """Push an element onto the stack, whose top node receives subsequent text.

        An inline element reuses its parent's node, or pushes None to discard its text if it is boilerplate.
        """
        node = self._nodes[-1]
        if len(self._tags) >= MAX_DEPTH * (1 + is_boilerplate):
            return
        if node is not None and tag in BLOCK_TAGS:
            node.children.append(node := Node(tag, label, is_boilerplate))
        elif is_boilerplate:
            node = None
        self._tags.append(tag)
        self._nodes.append(node)

    def _close_nearest(
        self, target_tags: Container[str], boundary_tags: Container[str]
    ) -> None:
        for depth in range(len(self._tags) - 1, 0, -1):
            if self._tags[depth] in target_tags:
                while len(self._tags) > depth:
                    if self._tags.pop() in BLOCK_TAGS:
                        self.end_block()
                    self._nodes.pop()
                return
            if self._tags[depth] in boundary_tags:
                return


def _is_self_closing(tag: str, attributes: str) -> bool:
    return tag != "a" and tag not in BLOCK_TAGS and attributes.endswith("/")


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label and boilerplate flag. Digits in classes are stripped as they vary across pages."""
    values = {
        name: "".join(value_groups)
        for name, *value_groups in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    classes = MODIFIER_CLASS_PATTERN.sub("", values.get("class", ""))
    names = f"{classes} {values.get('role', '')} {'' if tag in HEADINGS else values.get('id', '')}"
    is_hidden = (
        "hidden" in values
        or HIDDEN_STYLE_PATTERN.search(values.get("style", "")) is not None
    )
    is_boilerplate = (
        is_hidden
        or tag in BOILERPLATE_TAGS
        or not BOILERPLATE_KEYWORDS.isdisjoint(re.findall("[a-z]+", names))
    )
    return ".".join([tag, *re.sub(r"\d+", "", classes).split()[:1]]), is_boilerplate


def _remove_boilerplate(nodes: list[Node], in_article: bool) -> list[Node]:
    """Drop boilerplate and empty nodes, keeping headings in an article's header and elements that wrap the article."""
    content_nodes = []
    for node in nodes:
        if node.tag == "header" and in_article:
            node.children = [
                descendant for descendant in node.walk() if descendant.tag in HEADINGS
            ]
        elif node.is_furniture and not _wraps_article(node):
            continue
        if node.children:
            node.children = _remove_boilerplate(
                node.children, in_article or node.tag in ("article", "main")
            )
        if node.children or node.text:
            content_nodes.append(node)
    return content_nodes


def _wraps_article(node: Node) -> bool:
    if node.tag not in ("div", "form", "section", "main", "article"):
        return False
    subtree_tags = {descendant.tag for descendant in node.walk()}
    return (
        "main" in subtree_tags
        or "h1" in subtree_tags
        and ("article" in subtree_tags or node.tag == "form")
    )
