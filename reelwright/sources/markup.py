"""HTML parsing and CSS selectors, needed because Spark's XPath functions reject HTML as malformed XML."""

from __future__ import annotations

import re
from collections import defaultdict
from html import escape
from html.parser import HTMLParser
from typing import NamedTuple
from xml.etree.ElementTree import HTML_EMPTY, Element, SubElement

# Start tags that implicitly close an open element with the same tag, mapped to the containers that limit the scope.
_IMPLIED_END_TAGS = {"li": {"ul", "ol", "menu"}, "p": {"div", "li", "td", "button"}}
_RAW_TEXT_TAGS = HTMLParser.CDATA_CONTENT_ELEMENTS


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.unclosed = [Element("#document")]
        # Track open depths per tag, so closing one doesn't require scanning the stack on deeply nested pages.
        self.depths = defaultdict(lambda: [0])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._end(tag, _IMPLIED_END_TAGS[tag])
        element = SubElement(
            self.unclosed[-1],
            tag,
            {name: value or "" for name, value in reversed(attrs)},
        )
        if tag not in HTML_EMPTY:
            self.depths[tag].append(len(self.unclosed))
            self.unclosed.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._end(tag, _IMPLIED_END_TAGS.get(tag, ()))

    def handle_data(self, data: str) -> None:
        parent = self.unclosed[-1]
        if len(parent):
            parent[-1].tail = (parent[-1].tail or "") + data
        else:
            parent.text = (parent.text or "") + data

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        # The inherited method raises on markup such as <![foo]>, which HTML treats as a comment.
        return self.parse_bogus_comment(start, report)

    def _end(self, tag: str, containers) -> None:
        depth = self.depths[tag][-1]
        if depth and all(
            self.depths[container][-1] < depth for container in containers
        ):
            while len(self.unclosed) > depth:
                self.depths[self.unclosed.pop().tag].pop()


class _SelectorStep(NamedTuple):
    direct: bool
    tag: str
    classes: set[str]
    attributes: list[tuple[str, str]]
    nth: int

    def below(self, element: Element) -> list[Element]:
        if self.nth:
            parents = [element] if self.direct else element.iter()
            candidates = [
                parent[self.nth - 1] for parent in parents if len(parent) >= self.nth
            ]
        else:
            candidates = element if self.direct else element.iter(self.tag)
        return [
            candidate
            for candidate in candidates
            if candidate is not element
            and candidate.tag == self.tag
            and self.classes.issubset(candidate.get("class", "").split())
            and all(candidate.get(name) == value for name, value in self.attributes)
        ]


class Selector:
    """A CSS selector of `tag.class[name=value]:nth-child(n)` steps joined by spaces or `>`."""

    _STEP = r"\s*(>?)\s*(\w+)((?:\.[\w-]+)*)((?:\[[\w-]+=[^\]]+\])*)(?::nth-child\((\d+)\))?"

    def __init__(self, css: str) -> None:
        if not css or re.sub(self._STEP, "", css):
            raise ValueError(f"Unsupported selector: {css!r}")
        self.steps = []
        for combinator, tag, classes, attribute_selectors, nth in re.findall(
            self._STEP, css
        ):
            attributes = re.findall(r'([\w-]+)="?([^\]"]+)', attribute_selectors)
            self.steps.append(
                _SelectorStep(
                    bool(combinator),
                    tag,
                    set(classes.split(".")[1:]),
                    attributes,
                    int(nth or 0),
                )
            )

    def find(self, root: Element) -> list[Element]:
        """Return the matching descendants of `root` in document order."""
        matches = {root}
        for step in self.steps:
            matches = {match for element in matches for match in step.below(element)}
        return [
            element for element in root.iter(self.steps[-1].tag) if element in matches
        ]


def parse_page(html: str | None) -> Element:
    """Parse a page into an element tree, dropping comments and inferring missing end tags."""
    builder = _TreeBuilder()
    # A numeric character reference with thousands of digits would make the parser raise instead of emitting U+FFFD.
    builder.feed(re.sub(r"&#\d{100,}", "&#65533", html or ""))
    builder.close()
    return builder.unclosed[0]


def text_of(element: Element) -> str:
    """Return the text content of `element` with whitespace collapsed and trimmed."""
    return " ".join("".join(element.itertext()).split())


def to_html(element: Element) -> str:
    """Serialise `element` to HTML, excluding its tail text."""
    fragments, stack = [], [element]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            fragments.append(node)
            continue
        attributes = "".join(
            f' {name}="{escape(value)}"' for name, value in node.items()
        )
        text = node.text or ""
        fragments += f"<{node.tag}{attributes}>", (
            text if node.tag in _RAW_TEXT_TAGS else escape(text, quote=False)
        )
        stack.append("" if node.tag in HTML_EMPTY else f"</{node.tag}>")
        for child in reversed(node):
            stack += escape(child.tail or "", quote=False), child
    return "".join(fragments)
