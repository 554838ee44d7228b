"""Parse a web page into text blocks, each linked to its containing element."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# Region labels derived from markup. ELSEWHERE is an unmarked region outside the main article.
BOILERPLATE, ELSEWHERE, UNKNOWN, CONTENT = range(4)

# HTML elements that are inline, void, or implicitly closed by another tag of the same name.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())

# Tags, ARIA roles and class or id keywords used to classify a region.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTENT_TAGS = frozenset(["article", "main"])
CONTENT_WORDS = frozenset(["article", "content", "entry", "main", "post", "story"])

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|noscript|template|textarea|iframe|svg)(?=[\s/>]){_ATTRIBUTES}
        (?:(?<=/)>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
      | [!?][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names such as has-sidebar or tag-social describe a page, not the element.
PAGE_METADATA_CLASS = re.compile(r"(?<![\w-])(?:category|has|no|tag|with)[-_][\w-]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Headings that introduce a comments section.
COMMENTS_HEADING = re.compile(
    r"(?:\d+|reader|user) (?:comments?|replies|responses)|comments ?\(\d+\)"
    r"|leave a (?:comment|reply)",
    re.IGNORECASE,
)


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element. ``mark`` is its own markup's label; ``zone`` also accounts for ancestors."""

    tag: str
    parent: Element | None
    mark: int = UNKNOWN
    zone: int = UNKNOWN
    chars: int = 0
    has_headline: bool = False


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    element: Element

    @property
    def ends_sentence(self) -> bool:
        return self.text[-1] in ".!?。"


def read_blocks(html: str) -> list[Block]:
    """Return the text blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _PageParser()
    parts = MARKUP.split(html)
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    _resolve_zones(parser.elements)
    return parser.blocks


class _PageParser:
    """Track open elements and the current block, tolerating missing or unmatched end tags."""

    def __init__(self):
        self.blocks = []
        self.elements = [Element("", None)]
        self._current = self.elements[0]
        self._open = defaultdict(int)
        self._texts = []
        self._link_chars = 0
        self._link_holder = None
        self._left_to_readers = set()

    def add_text(self, text: str) -> None:
        self._texts.append(text := _decode_entities(text))
        if self._link_holder:
            self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        label = _classify_element(tag, attributes)
        if tag == "a":
            self._link_holder = self._current if "href" in attributes.lower() else None
        if tag in INLINE_TAGS and (
            label != BOILERPLATE or tag in VOID_TAGS or self._open["pre"]
        ):
            return
        if tag == "br":
            self._texts.append(" ")
            return
        self.end_block()
        is_inline = (
            tag in INLINE_TAGS
            or tag in VOID_TAGS
            or tag in ("button", "label", "select")
        )
        if (self._current.tag == "p" and not is_inline) or (
            tag == self._current.tag in IMPLICITLY_CLOSED_TAGS
        ):
            self.close(self._current.tag)
        if self._current in self._left_to_readers:
            label = BOILERPLATE
        if tag not in VOID_TAGS and not attributes.endswith(('"/', "'/", " /")):
            self._current = Element(
                tag, self._current, label, has_headline=tag in ("h1", "main")
            )
            self.elements.append(self._current)
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_holder = None
        if self._open[tag] or tag not in INLINE_TAGS:
            self.end_block()
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            if self._link_holder is self._current:
                self._link_holder = None
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(text, min(self._link_chars, len(text)), self._current)
                )
                self._current.chars += len(text)
                if self._current.tag in SUBHEADING_TAGS:
                    self._read_heading(text)
            self._texts, self._link_chars = [], 0

    def _read_heading(self, text: str) -> None:
        """Mark a comments heading and the rest of its container as boilerplate.

        A bare "Comments" may be an article section, so it only counts if it opens a container. A
        comment count that neither opens a container nor follows a sentence is treated as metadata
        under the headline, and only the heading itself is marked.
        """
        heading = self._current
        opens_container = self.elements[-2] is heading.parent
        if COMMENTS_HEADING.fullmatch(text) or (
            opens_container and text.lower() == "comments"
        ):
            heading.mark = BOILERPLATE
            if len(self.blocks) > 1 and (
                opens_container or self.blocks[-2].ends_sentence
            ):
                self._left_to_readers.add(heading.parent)


def _decode_entities(text: str) -> str:
    """Decode HTML entities. References with 100+ digits are too long to parse and become U+FFFD."""
    return unescape(re.sub(r"&#\d{100,};?", "�", text)) if "&" in text else text


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> int:
    if tag in BOILERPLATE_TAGS:
        return BOILERPLATE
    if tag in ("html", "body"):
        return UNKNOWN
    attrs = {name.lower(): value for name, value in ATTRIBUTE.findall(attributes)}
    if "hidden" in attrs or HIDDEN_STYLE.search(attrs.get("style", "")):
        return BOILERPLATE
    if attrs.get("aria-label", "").strip("\"'").lower() in BOILERPLATE_WORDS:
        return BOILERPLATE
    # Ignore heading ids: they are slugs of the text (e.g. binary-search) and do not indicate a role.
    name_attrs = (
        ("class", "role")
        if tag == "h1" or tag in SUBHEADING_TAGS
        else ("class", "id", "role")
    )
    names = " ".join(attrs.get(name, "") for name in name_attrs)
    words = {
        word.lower() for word in NAME_WORD.findall(PAGE_METADATA_CLASS.sub("", names))
    }
    if words & BOILERPLATE_WORDS:
        return BOILERPLATE
    return CONTENT if tag in CONTENT_TAGS or words & CONTENT_WORDS else UNKNOWN


def _resolve_zones(elements: list[Element]) -> None:
    """Assign zones based on markup labels, headline position and text distribution."""
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.has_headline |= element.has_headline
    _inherit_zones(elements)
    articles = [
        e
        for e in elements
        if e.tag in CONTENT_TAGS and e.zone == CONTENT and e.has_headline
    ]
    if any(article.chars for article in articles):
        _narrow_content_to(max(articles, key=lambda e: (e.tag == "article", e.chars)))
        elements[0].zone = ELSEWHERE
        _inherit_zones(elements)
    elif all(
        e.zone == BOILERPLATE
        for e in elements
        if e.mark == CONTENT or e.tag in ("h1", "p")
    ):
        _use_content_as_headline(next((e for e in elements if e.mark == CONTENT), None))
        _inherit_zones(elements)


def _inherit_zones(elements: list[Element]) -> None:
    """Propagate zones down the tree. A boilerplate label applies to all descendants.

    Two kinds of element are exempt if they contain the headline: a wrapper around most of the
    page, regardless of its name, and an article's header.
    """
    for element in elements[1:]:
        parent_zone = element.parent.zone
        label = element.mark
        if label == BOILERPLATE and element.has_headline:
            wraps_page = (
                element.tag != "header" and 2 * element.chars > elements[0].chars
            )
            if wraps_page or parent_zone == CONTENT:
                element.mark = label = UNKNOWN
        element.zone = (
            parent_zone if parent_zone == BOILERPLATE or label == UNKNOWN else label
        )


def _narrow_content_to(article: Element) -> None:
    """Unmark ancestors that consist mostly of ``article``, as their other text is not content."""
    ancestor = article.parent
    while ancestor and 2 * article.chars > ancestor.chars:
        ancestor.mark, ancestor = UNKNOWN, ancestor.parent


def _use_content_as_headline(element: Element | None) -> None:
    """Treat a content element as the headline, as a fallback when all prose would be dropped."""
    while element and (element.tag == "form" or element.tag not in BOILERPLATE_TAGS):
        element.has_headline, element = True, element.parent
