"""Split an HTML page into text blocks, each with its root-to-leaf tag path."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from string import digits
from typing import NamedTuple

# HTML element categories. Elements that are neither paragraphs nor containers are inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary table "
    "tbody tfoot thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav search "
    "section td th".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
DOCUMENT_TAGS = frozenset("body head html".split())
LAYOUT_TAGS = frozenset("div form td".split())

# Class and id keywords that identify an advert, even on an inline element.
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsor sponsored".split()
)

# Open block elements that each start tag implicitly closes, in addition to ``p``.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Unterminated markup matches to the end of the page, which keeps the scan linear.
_MARKUP = re.compile(
    r"""<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!(?=--).*?(?:--!?>|\Z)|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Classes such as ``has-sidebar`` or ``tag-cookies`` describe an element's state, not its role.
_MODIFIER_CLASS = re.compile(
    r"^(?:category|has|no|tag|with|without)[-_A-Z]|[-_](?:closed|disabled|enabled|open)$"
)


class PathNode(NamedTuple):
    """The last node of a tag path: its parent's index, tag, classes and identifying keywords."""

    parent: int
    tag: str
    classes: str = ""
    names: frozenset[str] = frozenset()


class TextBlock(NamedTuple):
    """A run of text that no block element interrupts."""

    path: int
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    """An open element. ``block`` is the stack index of the nearest block element."""

    tag: str
    path: int
    block: int
    hidden: bool
    linked: bool


class Page:
    """A parsed page: visible ``blocks`` in document order, and ``paths`` with parents first.

    Only block elements extend a path. A custom element counts as a block unless it is inside a
    paragraph. Inline adverts have no path to classify them by, so they are dropped during parsing.
    Missing and unmatched end tags are tolerated. ``records`` counts, per path, the elements that
    contain multiple blocks, such as the entries in a comment list.
    """

    def __init__(self, html: str):
        self.paths = [PathNode(0, "body")]
        self.blocks: list[TextBlock] = []
        self.records: Counter[int] = Counter()
        self._stack = [_OpenElement("body", 0, 0, hidden=False, linked=False)]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[tuple[str, bool]] = []
        for text, tag, attributes in _tokenize_html(html):
            self._text(text)
            if tag and tag not in DOCUMENT_TAGS:
                self._end(tag) if attributes is None else self._start(tag, attributes)
        self._end_block()
        self._merge_equal_paths()

    @property
    def _block_tag(self) -> str:
        return self._stack[self._stack[-1].block].tag

    def _text(self, text: str) -> None:
        if text and not self._stack[-1].hidden:
            decoded = unescape(_LONG_REFERENCE.sub(r"&#\1", text))
            self._runs.append((decoded, self._stack[-1].linked))

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in VOID_TAGS:
            self._text(" " if tag in ("br", "hr") else "")
            return
        is_custom_block = "-" in tag and self._block_tag not in PARAGRAPH_TAGS
        is_block = tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS or is_custom_block
        if is_block:
            self._end_block()
            tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            while self._block_tag in tags_to_close:
                self._end(self._block_tag)
        elif tag == "a" == self._stack[-1].tag:
            self._end(tag)
        _, path, block, hidden, linked = self._stack[-1]
        names = _element_names(tag, attributes)
        if is_block:
            self.paths.append(PathNode(path, tag, attributes.get("class", ""), names))
            path = len(self.paths) - 1
            block = len(self._stack)
        is_inline_advert = not is_block and not ADVERT_NAMES.isdisjoint(names)
        hidden = (
            hidden or tag in NON_TEXT_TAGS or is_inline_advert or _is_hidden(attributes)
        )
        linked = linked or tag == "a" and "href" in attributes
        self._stack.append(_OpenElement(tag, path, block, hidden, linked))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self._text(" " if tag in ("br", "p") else "")
            return
        closed_tag = None
        while closed_tag != tag:
            if self._stack[-1].block == len(self._stack) - 1:
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1

    def _end_block(self) -> None:
        if words := "".join(text for text, _ in self._runs).split():
            link_chars = sum(
                len(" ".join(text.split())) for text, linked in self._runs if linked
            )
            self.blocks.append(
                TextBlock(self._stack[-1].path, " ".join(words), link_chars)
            )
        self._runs.clear()

    def _merge_equal_paths(self) -> None:
        """Deduplicate the per-element paths by merging those with the same tags and classes.

        Layout elements with multiple blocks and no class are not merged, because the regions of a
        page without classes would otherwise be indistinguishable.
        """
        block_counts = Counter(block.path for block in self.blocks)
        for element in range(len(self.paths) - 1, 0, -1):
            block_counts[self.paths[element].parent] += block_counts[element]
        path_ids = {(self.paths[0], 0): 0}
        merged_ids = [0]
        for element, node in enumerate(self.paths[1:], 1):
            is_region = (
                node.tag in LAYOUT_TAGS
                and not node.classes
                and block_counts[element] > 1
            )
            key = node._replace(parent=merged_ids[node.parent]), (
                element if is_region else None
            )
            merged_ids.append(path_ids.setdefault(key, len(path_ids)))
            self.records[merged_ids[element]] += block_counts[element] > 1
        self.paths = [node for node, _ in path_ids]
        self.blocks = [
            block._replace(path=merged_ids[block.path]) for block in self.blocks
        ]


def _tokenize_html(html: str) -> Iterator[tuple[str, str, dict[str, str] | None]]:
    """Yield each text run with the following tag, if any, and its attributes for a start tag."""
    position = 0
    while match := _MARKUP.search(html, position):
        closing_slash = match[1]
        tag = (match[2] or "").lower()
        attributes = match[3] or ""
        text = html[position : match.start()]
        position = match.end()
        if closing_slash:
            yield text, tag, None
        elif attributes.endswith("/") and (
            tag in RAW_TEXT_TAGS or tag in NON_TEXT_TAGS
        ):
            yield text, "", None
        elif tag in RAW_TEXT_TAGS:
            position = _RAW_TEXT_END[tag].search(html, position).start()
            yield text, "", None
        else:
            pairs = _ATTRIBUTE.findall(attributes)
            yield text, tag, {name.lower(): value.strip("\"'") for name, value in pairs}
    yield html[position:], "", None


def _element_names(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Extract identifying keywords from an element's attributes and, if it is custom, its tag."""
    raw_names = [tag] if "-" in tag else []
    for attribute in attributes.keys() & {"class", "id", "role", "itemprop"}:
        raw_names += (
            name
            for name in attributes[attribute].split()
            if not _MODIFIER_CLASS.search(name)
        )
    return frozenset(
        part.lower().rstrip(digits) for part in _NAME_PART.findall(" ".join(raw_names))
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
    )
