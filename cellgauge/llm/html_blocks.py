"""Split an HTML page into blocks of visible text, recording each block's position in the DOM.

The parser makes one lenient, linear-time pass: tags may be unclosed, closed twice or deeply nested.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Inline elements, void elements, block-level prose elements, and the elements that each start tag
# implicitly closes. Any element that is not inline, void or prose is a container.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rb rp rt ruby s samp small span strike strong sub sup svg time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "body": ("head",),
}

# Tag path flags, each mapped to the tag names or the class, id and role keywords that set it.
TAG_FLAGS = {
    "link": "a",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "item": "li dt dd",
    "quote": "blockquote pre",
    "cell": "td th",
    "emphasis": "b strong i em small cite time",
    "article": "article main",
    "header": "header",
    "menu": "nav menu",
    "footer": "footer",
    "side": "aside",
    "notice": "dialog",
    "form": "form fieldset",
    "control": "button label legend",
}
NAME_FLAGS = {
    "article": "article articlebody content entry main post story prose",
    "header": "header masthead topbar banner logo byline meta",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pager pagination share "
    "sharing social tags toolbar",
    "footer": "footer foot contentinfo copyright legal",
    "side": "sidebar side aside complementary rail widget",
    "related": "related recommended popular trending teaser teasers",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay dialog disclaimer",
    "advert": "ad ads adv advert adverts advertisement advertising promo sponsor sponsored",
    "control": "newsletter subscribe signup login search",
    "comment": "comment comments commentlist reply replies respond responses discussion",
}
FLAGS = (*dict.fromkeys([*TAG_FLAGS, *NAME_FLAGS]), "hidden")


def flag_mask(names: str) -> int:
    return sum(1 << FLAGS.index(name) for name in names.split())


# Boilerplate flags never enclose an article; _FRAME adds flags that can also wrap a whole page.
BOILERPLATE_MASK = flag_mask("menu related notice advert control comment hidden")
_FRAME = BOILERPLATE_MASK | flag_mask("header footer side form")
_ARTICLE = flag_mask("article")
_TAG_BITS = {
    tag: flag_mask(flag) for flag, tags in TAG_FLAGS.items() for tag in tags.split()
}
_NAME_BITS = {
    name: flag_mask(flag)
    for flag, names in NAME_FLAGS.items()
    for name in names.split()
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_SKIPPED_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|template|iframe|select|svg"
)
_MARKUP_RE = re.compile(
    rf"<(?:({_SKIPPED_TAGS_PATTERN})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?|!--.*?(?:-->|\Z)|[!?][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHARREF_RE = re.compile(r"&#([0-9]{9,});?")


class Block(NamedTuple):
    """The text between two block boundaries.

    ``marks`` is a bitmask of the ``FLAGS`` that apply to the entire text. ``role`` indicates
    whether the nearest classified ancestor is article content (1) or page chrome (-1). ``holder``
    and ``outer`` are the ids of the two nearest containers. ``depth`` counts all enclosing
    containers, and ``shared`` counts those that also enclose the previous block.
    """

    text: str
    marks: int
    role: int
    linked: float
    holder: int
    outer: int
    depth: int
    shared: int


class Page(NamedTuple):
    """A parsed page. ``references`` holds (tag, raw attributes) for a, img, link and meta tags."""

    blocks: list[Block]
    title: str
    references: list[tuple[str, str]]


def parse_page(html: str) -> Page:
    """Parse HTML: skip scripts, styles and comments, decode entities and collapse whitespace."""
    parser, title = _BlockParser(), None
    parts = iter(_MARKUP_RE.split(html))
    parser.add_text(next(parts).removeprefix("\ufeff"))
    for skipped_tag, content, closing_slash, tag, attributes, text in zip(*[parts] * 6):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        elif title is None and skipped_tag and skipped_tag.lower() == "title":
            title = " ".join(_decode_entities(content).split())
        if text:
            parser.add_text(text)
    parser.end_block()
    return Page(parser.blocks, title or "", parser.references)


def parse_attributes(attributes: str) -> dict[str, str]:
    """Map lowercase attribute names to values, keeping the first value of any duplicate."""
    matches = reversed(_ATTRIBUTE_RE.findall(attributes))
    return {
        name.lower(): _decode_entities("".join(value_groups))
        for name, *value_groups in matches
    }


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # Python rejects integers with thousands of digits; eight already exceed the Unicode range.
        text = _LONG_CHARREF_RE.sub(
            lambda match: f"&#{match[1].lstrip('0')[:8] or 0};", text
        )
    return unescape(text)


def _attribute_flags(attributes: str) -> int:
    values, flags = parse_attributes(attributes), 0
    for name in ("class", "id", "role", "itemprop"):
        for word in _NAME_WORD_RE.findall(values.get(name, "")):
            flags |= _NAME_BITS.get(word.lower(), 0)
    if "hidden" in values or _HIDDEN_STYLE_RE.search(values.get("style", "")):
        flags |= flag_mask("hidden")
    return flags


class _BlockParser:
    """Track open elements on a stack of (tag, flags, role, container, outer, depth, block tag)."""

    def __init__(self) -> None:
        self.stack = [("", 0, 0, 0, 0, 0, "")]
        self.open_tags = Counter()
        self.blocks = []
        self.references = []
        self.pieces = []
        self.first, self.marks, self.linked = None, -1, 0
        self.containers, self.shared = 0, 0

    def add_text(self, text: str) -> None:
        self.pieces.append(text := _decode_entities(text))
        if text and not text.isspace():
            element = self.stack[-1]
            self.first = self.first or element
            self.marks &= element[1]
            if self.open_tags.get("a"):
                self.linked += len(text)

    def end_block(self) -> None:
        if self.first:
            text = "".join(self.pieces)
            _, _, role, container_id, outer_id, depth, _ = self.first
            features = (
                self.linked / len(text),
                container_id,
                outer_id,
                depth,
                self.shared,
            )
            self.blocks.append(
                Block(" ".join(text.split()), self.marks, role, *features)
            )
            self.first, self.marks, self.linked, self.shared = None, -1, 0, depth
        self.pieces.clear()

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("a", "img", "link", "meta"):
            self.references.append((tag, attributes))
        is_inline = tag in INLINE_TAGS
        if not is_inline:
            self.end_block()
        if tag in VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        while not is_inline and self.stack[-1][6] in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.close(self.stack[-1][6])

        _, parent_flags, role, container_id, outer_id, depth, block_tag = self.stack[-1]
        flags = _TAG_BITS.get(tag, 0)
        if attributes and tag not in ("a", "html", "body"):
            flags |= _attribute_flags(attributes)
        if not is_inline:
            role = -1 if flags & _FRAME else 1 if flags & _ARTICLE else role
            block_tag = tag
            if tag not in PROSE_TAGS:
                self.containers += 1
                container_id, outer_id, depth = self.containers, container_id, depth + 1
        self.stack.append(
            (tag, parent_flags | flags, role, container_id, outer_id, depth, block_tag)
        )
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        closed_tag = None if self.open_tags.get(tag) else tag
        while closed_tag != tag:
            closed_tag = self.stack.pop()[0]
            self.open_tags[closed_tag] -= 1
        self.shared = min(self.shared, self.stack[-1][5])
