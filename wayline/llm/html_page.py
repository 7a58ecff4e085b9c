"""Parse a web page into text split at block boundaries, and hash the subtree of every block element."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, following the HTML standard's rendering and parsing rules.
_BLOCK_TAGS = _parse_name_set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul"
)
_REMOVABLE_BLOCK_TAGS = _BLOCK_TAGS - _parse_name_set("article body html main")
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_RENDERED_TAGS = _parse_name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": _parse_name_set("li"),
    "dt": _parse_name_set("dd dt"),
    "dd": _parse_name_set("dd dt"),
    "td": _parse_name_set("td th tr"),
    "th": _parse_name_set("td th tr"),
    "tr": _parse_name_set("tr"),
}

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = _parse_name_set(
    "aside audio button canvas dialog footer form menu nav object select svg template video"
)
_BOILERPLATE_ROLES = _parse_name_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
_BOILERPLATE_KEYWORDS = _parse_name_set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe widget"
)
# Keywords in class names that describe an element's topic or context, such as "has-sidebar", not the element itself.
_MODIFIER_KEYWORDS = _parse_name_set("category has no tag with without")
_ARTICLE_KEYWORDS = _parse_name_set("article entry post story")
# Roles of the elements that contain the main text, most specific first.
_CONTENT_ROLES = ("article", "main")

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_BLOCK_SEPARATOR = "\0"


class ContentLevel(IntEnum):
    """How likely an element is to be main text. Higher levels require more evidence for removal."""

    LINKS = 1
    TEXT = 2
    CONTENT = 3


@dataclass(slots=True)
class Element:
    """An element whose content is `Page.parts[start:end]`."""

    tag: str
    role: str
    start: int
    block_depth: int
    is_furniture: bool = False
    in_content: bool = False
    end: int = 0
    subtree: int = 0
    holds_content: bool = False
    has_title: bool = False
    has_unlinked_text: bool = False
    children: list[str] = field(default_factory=list)

    @property
    def standing(self) -> ContentLevel:
        return (
            ContentLevel.CONTENT
            if self.in_content
            else ContentLevel.TEXT if self.has_unlinked_text else ContentLevel.LINKS
        )


class Page:
    """A parsed page. As in a browser, any input is accepted: missing end tags are implied and unmatched ones ignored.

    `elements` lists the elements that contain text, children before parents.
    Subtree hashes cover tags and text but exclude attributes, which vary between
    pages that share a template.
    """

    def __init__(self, html: str):
        self.parts: list[str] = []
        self.elements: list[Element] = []
        self._open = [Element("", "", 0, 0)]
        self._open_tags: Counter[str] = Counter()
        html = html.replace(_BLOCK_SEPARATOR, "")
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._text(html[position : markup.start()])
            position, (closing_slash, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end_tag(tag)
            elif tag in _NON_RENDERED_TAGS and not attributes.endswith("/"):
                position = _CLOSING_TAG_PATTERNS[tag].search(html, position).start()
            elif tag:
                self._start_tag(tag, attributes)
        self._text(html[position:])
        self._close_down_to(1)

    def subtrees(self) -> dict[int, ContentLevel]:
        """Map the hash of each candidate template subtree to its lowest content level on this page."""
        min_levels: dict[int, ContentLevel] = {}
        for element in self._removable_blocks():
            min_levels[element.subtree] = min(
                element.standing, min_levels.get(element.subtree, ContentLevel.CONTENT)
            )
        return min_levels

    def template_elements(self, template: Mapping[int, int]) -> list[Element]:
        """Return the elements to remove. `template` maps a subtree hash to the highest content level to remove."""
        return [
            element
            for element in self._removable_blocks()
            if template.get(element.subtree, 0) >= element.standing
        ]

    def main_text(self, excluded: list[Element]) -> str:
        """Return the text without `excluded` elements and boilerplate, limited to article or main content if any."""
        parts = list(self.parts)
        boilerplate = [
            element
            for element in self.elements
            if element.is_furniture and not element.holds_content
        ]
        for element in _iter_outermost_elements(excluded + boilerplate):
            replacement = _BLOCK_SEPARATOR if element.tag in _BLOCK_TAGS else ""
            parts[element.start : element.end] = [replacement] * (
                element.end - element.start
            )
        for role in _CONTENT_ROLES:
            containers = _iter_outermost_elements(
                [element for element in self.elements if element.role == role]
            )
            if text := _normalize_lines(
                _BLOCK_SEPARATOR.join(
                    "".join(parts[container.start : container.end])
                    for container in containers
                )
            ):
                return text
        return _normalize_lines("".join(parts))

    def _removable_blocks(self) -> Iterator[Element]:
        return (
            element
            for element in self.elements
            if element.tag in _REMOVABLE_BLOCK_TAGS and not element.holds_content
        )

    def _text(self, raw_text: str) -> None:
        if not raw_text:
            return
        self.parts.append(text := _unescape(raw_text))
        if normalized := " ".join(text.split()):
            self._open[-1].children.append(normalized)
            self._open[-1].has_unlinked_text |= not self._open_tags["a"] and any(
                map(str.isalnum, normalized)
            )

    def _start_tag(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(
            self._open[self._open[-1].block_depth].tag, ()
        ):
            self._close_down_to(self._open[-1].block_depth)
        if tag in _BLOCK_TAGS:
            self.parts.append(_BLOCK_SEPARATOR)
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag != "a"
        ):
            return
        parent = self._open[-1]
        role = _infer_role(tag, attributes)
        self._open_tags[tag] += 1
        self._open.append(
            Element(
                tag,
                role,
                start=len(self.parts),
                block_depth=(
                    len(self._open) if tag in _BLOCK_TAGS else parent.block_depth
                ),
                is_furniture=role == "furniture"
                or role == "header"
                and not parent.in_content,
                in_content=parent.in_content or role in _CONTENT_ROLES,
            )
        )

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.parts.append(_BLOCK_SEPARATOR)
        if self._open_tags[tag] and tag not in ("html", "body"):
            self._close_down_to(
                next(
                    depth
                    for depth in reversed(range(len(self._open)))
                    if self._open[depth].tag == tag
                )
            )

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element, parent = self._open.pop(), self._open[-1]
            self._open_tags[element.tag] -= 1
            if not element.children:
                continue
            element.end = len(self.parts)
            element.subtree = (
                xxh3_64_intdigest(
                    _BLOCK_SEPARATOR.join([element.tag, *element.children]).encode()
                )
                >> 1
            )
            element.has_title |= element.tag == "h1"
            element.holds_content |= (
                element.role == "main"
                or element.role == "article"
                and element.has_title
            )
            # Treat a link-only list outside the main content as a navigation menu.
            element.is_furniture |= (
                element.tag in ("ul", "ol") and element.standing is ContentLevel.LINKS
            )
            parent.children.append(str(element.subtree))
            parent.has_title |= element.has_title
            parent.holds_content |= element.holds_content
            parent.has_unlinked_text |= element.has_unlinked_text
            self.elements.append(element)


@lru_cache(maxsize=1024)
def _infer_role(tag: str, attributes: str) -> str:
    """Infer an element's role from its markup: 'furniture' (boilerplate), 'header', 'article', 'main' or ''."""
    if tag in ("html", "body"):
        return ""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    token_sets = (
        set(re.split("[-_0-9]+", name))
        for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    )
    keywords = set().union(
        *(tokens for tokens in token_sets if not tokens & _MODIFIER_KEYWORDS)
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or attrs.get("role") in _BOILERPLATE_ROLES
        or keywords & _BOILERPLATE_KEYWORDS
    ):
        return "furniture"
    if tag == "header" or "header" in keywords:
        return "" if keywords & _ARTICLE_KEYWORDS else "header"
    return next(
        (role for role in _CONTENT_ROLES if role in (tag, attrs.get("role"))), ""
    )


def _unescape(raw_text: str) -> str:
    """Decode character references, truncating decimal ones to eight significant digits.

    Python rejects integers with thousands of digits, and eight digits already exceed the Unicode range.
    """
    return unescape(
        _NUMERIC_ENTITY_PATTERN.sub(r"&#\1", raw_text) if "&#" in raw_text else raw_text
    )


def _iter_outermost_elements(elements: list[Element]) -> Iterator[Element]:
    last_end = 0
    for element in sorted(elements, key=lambda e: (e.start, -e.end)):
        if element.start >= last_end:
            last_end = element.end
            yield element


def _normalize_lines(text: str) -> str:
    return "\n".join(
        filter(
            None, (" ".join(block.split()) for block in text.split(_BLOCK_SEPARATOR))
        )
    )
