"""Parse HTML into lines of text, one per block, and classify each line from its markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tag groups: void elements (no end tag), elements with no visible body text, boilerplate
# containers, article prose, and the remaining block elements that start a new line.
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INVISIBLE_TAGS = _parse_name_set(
    "button canvas iframe noscript object script select style svg template textarea title"
)
_BOILERPLATE_TAGS = _parse_name_set("aside dialog footer form menu nav")
_PROSE_TAGS = _parse_name_set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th"
)
_OTHER_BLOCK_TAGS = _parse_name_set(
    "address article body br center details div dl fieldset figure header hr main ol section"
    " summary table tr ul"
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _PROSE_TAGS | _OTHER_BLOCK_TAGS
# Tags implicitly closed by the next tag of the same name, and boilerplate class/id/role keywords.
_OPTIONAL_END_TAGS = _parse_name_set("dd dt li td th")
_BOILERPLATE_KEYWORDS = _parse_name_set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related share sidebar social sponsor sponsored"
    " subscribe"
)
# Classes with these prefixes describe an element's contents or topic rather than its role.
_MODIFIER_PREFIXES = _parse_name_set("category has no tag with")


class Zone(IntEnum):
    """Page region inferred from markup, ordered from least to most likely to be the article."""

    FURNITURE = 0
    ARTICLE_IN_FURNITURE = 1
    UNDECLARED = 2
    MAIN = 3
    ARTICLE = 4


class Line(NamedTuple):
    """A line of text, protected from removal if it is marked up as article prose."""

    text: str
    is_protected: bool


class _Element(NamedTuple):
    tag: str
    zone: Zone
    block: str
    is_visible: bool


@lru_cache(maxsize=4096)
def _is_boilerplate_label(label: str) -> bool:
    token_lists = (re.findall(r"[a-z]+", name) for name in label.lower().split())
    return any(
        tokens
        and tokens[0] not in _MODIFIER_PREFIXES
        and _BOILERPLATE_KEYWORDS & {*tokens}
        for tokens in token_lists
    )


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: Zone
) -> Zone:
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        if parent_zone < Zone.UNDECLARED or _is_boilerplate_label(
            attributes.get("class") or ""
        ):
            return Zone.ARTICLE_IN_FURNITURE
        return Zone.ARTICLE
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, Zone.MAIN)
    if tag in _BOILERPLATE_TAGS or (
        tag == "header" and parent_zone in (Zone.UNDECLARED, Zone.FURNITURE)
    ):
        return Zone.FURNITURE
    if attributes and tag not in ("html", "body"):
        if any(
            _is_boilerplate_label(attributes.get(name) or "")
            for name in ("class", "id", "role")
        ):
            return Zone.FURNITURE
    return parent_zone


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return "hidden" in attributes or "display:none" in style


class _BlockCollector(HTMLParser):
    """HTML parser that collects each block's text, element and link-only flag in ``found``."""

    def __init__(self) -> None:
        super().__init__()
        self.found: list[tuple[str, _Element, bool]] = []
        self._open = [_Element("", Zone.UNDECLARED, "", True)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[tuple[str, _Element, bool]] = []

    def end_line(self) -> None:
        """Flush the buffered text as a line, keeping only the parts in its highest-ranked zone."""
        parts, self._parts = self._parts, []
        if non_blank := [part for part in parts if not part[0].isspace()]:
            element = max((part[1] for part in non_blank), key=lambda elem: elem.zone)
            text = "".join(text for text, elem, _ in parts if elem.zone == element.zone)
            self.found.append(
                (" ".join(text.split()), element, all(part[2] for part in non_blank))
            )

    def _close(self, tag: str) -> None:
        while self._n_open[tag]:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            block = self._open[-1].block
            if tag != "br" and (
                block == "p" or (block == tag and tag in _OPTIONAL_END_TAGS)
            ):
                self._close(block)
        if tag not in _VOID_TAGS:
            parent, attributes = self._open[-1], dict(attrs)
            visible = parent.is_visible and tag not in _INVISIBLE_TAGS
            visible = visible and not (attributes and _is_hidden(attributes))
            block = tag if tag in _BLOCK_TAGS else parent.block
            self._open.append(
                _Element(
                    tag, _classify_zone(tag, attributes, parent.zone), block, visible
                )
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if data and self._open[-1].is_visible:
            self._parts.append((data, self._open[-1], self._n_open["a"] > 0))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i)


def extract_page_lines(html: str, use_markup: bool = True) -> list[Line]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed.

    With ``use_markup``, keep only the most article-like zone, plus outside headlines if it has
    none, and drop link-only lines unless they are article prose. A truncated tag is ignored.
    """
    parser = _BlockCollector()
    parser.feed(html + "\n")
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_line()
    if not use_markup:
        return [Line(text, False) for text, _, _ in parser.found]
    best_zone = max(
        [Zone.ARTICLE_IN_FURNITURE, *(element.zone for _, element, _ in parser.found)]
    )
    headline_zones = {
        element.zone for _, element, _ in parser.found if element.block == "h1"
    }
    if (
        best_zone == Zone.UNDECLARED
        and max(headline_zones, default=None) == Zone.ARTICLE_IN_FURNITURE
    ):
        # This zone holds the page's only headline, so its wrapper just has a misleading name.
        best_zone = Zone.ARTICLE_IN_FURNITURE
    has_headline = best_zone in headline_zones
    lines = []
    for text, element, is_link_only in parser.found:
        is_headline = (
            element.block == "h1"
            and element.zone >= Zone.UNDECLARED
            and not has_headline
        )
        is_protected = element.zone != Zone.UNDECLARED and element.block in _PROSE_TAGS
        if (element.zone == best_zone or is_headline) and (
            is_protected or not is_link_only
        ):
            lines.append(Line(text, is_protected))
    return lines
