"""Parse a page's HTML into a tree of layout elements and a list of text blocks, in linear time."""

from __future__ import annotations

import functools
import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Matches a comment, raw text element, tag or declaration. An unterminated one extends to the end of the page.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*+>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Character references with thousands of digits can exceed Python's integer string conversion limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{4000,};?")

# HTML tags grouped by their role in a page. All other tags are treated as inline.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_TAGS = _HEADINGS.union(
    "address blockquote caption dd dt figcaption hr li p pre summary".split()
).union("tbody td tfoot th thead tr".split())
_BLOCK_TAGS = _TEXT_TAGS.union(
    "article aside center details dialog div dl fieldset figure footer form".split()
).union("header hgroup main menu nav ol section table ul".split())
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_AUTO_CLOSED_TAGS = {
    tag: {"p", *_IMPLIED_END_TAGS.get(tag, "").split()} for tag in _BLOCK_TAGS
}

# Tags, ARIA roles, and words in a class or id that indicate boilerplate.
_BOILERPLATE_KINDS = frozenset(
    "alert alertdialog aside banner complementary contentinfo dialog footer menu nav navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer form
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sidebar
    social sponsor sponsored subscribe toolbar""".split()
)

# Boilerplate hints: declared by tag or role, suggested by name only, or a header that may belong to the article.
DECLARED = "declared"
NAMED = "named"
HEADER = "header"


@dataclass(slots=True)
class Node:
    """A layout element. `label` distinguishes it from its siblings, and `style` lists its children's labels."""

    parent: int
    tag: str
    label: str
    hint: str | None = None
    style: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0


class Block(NamedTuple):
    """A text block, such as a paragraph or heading, and the index of the node that contains it."""

    node: int
    text: str
    is_headline: bool


@functools.lru_cache(maxsize=1024)
def _describe_element(tag: str, attributes: str) -> tuple[str, str | None, bool]:
    """Return an element's label, boilerplate hint and hidden flag.

    Runs of three or more digits are stripped from the label because they vary between pages.
    """
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in reversed(_ATTRIBUTE.findall(attributes))
    }
    names = [*attrs.get("class", "").split(), *attrs.get("id", "").split()]
    # A name like `has-sidebar` or `tag-social` describes the page, not the element.
    tokenized_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    )
    words = {
        word
        for tokens in tokenized_names
        if not {"has", "with", "no", "tag", "category"} & set(tokens)
        for word in tokens
    }
    if _BOILERPLATE_KINDS & {tag, attrs.get("role")}:
        hint = DECLARED
    elif _BOILERPLATE_WORDS & {tag, *words}:
        hint = NAMED
    else:
        hint = (
            HEADER
            if "header" in {tag, *words} and not {"article", "entry", "post"} & words
            else None
        )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    return (
        ".".join([tag, *(re.sub(r"\d{3,}", "", name) for name in names[:1])]),
        hint,
        bool(is_hidden),
    )


class Outline:
    """A parsed page: its `nodes`, parents first, and its `blocks` in document order. Node 0 is the body.

    Headings do not become nodes, nor do paragraphs, list items and cells without a class or id: their text belongs
    to their container. Character references are decoded, and whitespace within a block is collapsed. Two consecutive
    `<br>` tags end a block.
    """

    def __init__(self, html: str):
        self.nodes = [Node(0, "body", "body")]
        self.blocks = []
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]
        self._open_tags, self._text_nodes = Counter(), {}
        self._pieces = []
        self._link_chars = 0
        self._link_depth = 0
        after_break = False
        parts = [
            *_MARKUP.split(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html)),
            None,
            None,
            None,
            None,
        ]
        for text, closing_slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text and not self._open[-1][2]:
                self._pieces.append(unescape(text))
                after_break = after_break and text.isspace()
                if self._link_depth:
                    self._link_chars += len(self._pieces[-1].strip()) + 1
            if not tag:
                continue
            tag = tag.lower()
            if tag == "br":
                self._pieces.append(" ")
                if after_break:
                    self._end_block()
                after_break = True
            elif closing_slash:
                self._close(tag)
            else:
                self._begin(tag, attributes)
        self._end_block()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            tag, node, _ = self._open[-1]
            self.blocks.append(Block(node, text, tag == "h1"))
            self.nodes[node].chars += len(text)
            self.nodes[node].link_chars += (
                0 if tag == "h1" else min(self._link_chars, len(text))
            )
        self._pieces, self._link_chars = [], 0

    def _push(self, tag: str, node: int, skip_text: bool) -> None:
        if tag not in _VOID_TAGS:
            self._open.append((tag, node, skip_text))
            self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self._open.pop()[0]
        self._open_tags[tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag

    def _add_node(self, parent: int, tag: str, label: str, hint: str | None) -> int:
        self.nodes.append(Node(parent, tag, label, hint))
        return len(self.nodes) - 1

    def _begin(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._begin_block(tag, attributes)
            return
        _, node, skip_text = self._open[-1]
        is_hidden = (
            "hidden" in attributes or "none" in attributes
        ) and _describe_element(tag, attributes)[2]
        if (
            skip_text
            or tag in _SKIPPED_TAGS
            or (is_hidden and tag not in ("html", "body"))
        ):
            if not attributes.endswith("/"):
                self._push(tag, node, True)
        elif tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)

    def _begin_block(self, tag: str, attributes: str) -> None:
        enclosing_tag, parent, skip_text = self._open[-1]
        if (
            enclosing_tag == "td"
            and self.nodes[parent].tag != "td"
            and enclosing_tag not in _AUTO_CLOSED_TAGS[tag]
        ):
            # A table cell that contains block elements is layout rather than data.
            self._open[-1] = (
                enclosing_tag,
                self._add_node(parent, enclosing_tag, enclosing_tag, None),
                skip_text,
            )
        self._end_block()
        while self._open[-1][0] in _AUTO_CLOSED_TAGS[tag]:
            self._pop()
        _, parent, skip_text = self._open[-1]
        label, hint, is_hidden = _describe_element(tag, attributes)
        self.nodes[parent].style.append(label)
        if tag not in _TEXT_TAGS:
            node = self._add_node(parent, tag, label, hint)
        elif tag in _HEADINGS or (label == tag and not hint):
            node = parent
        elif (node := self._text_nodes.get((parent, label, hint))) is None:
            node = self._text_nodes[parent, label, hint] = self._add_node(
                parent, tag, label, hint
            )
        self._push(tag, node, skip_text or is_hidden)

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            while self._pop() != tag:
                continue
        elif tag == "a":
            self._link_depth = 0
