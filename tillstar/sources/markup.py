"""Extract matching elements from a single HTML page. This is the per-page parser for `tillstar.sources.pages`.

Stored pages are rarely well formed, so the parser does not repair markup or infer missing tags. A start tag
never closes another element, and ``<p/>`` is treated as ``<p>``, as in a browser. An end tag closes the nearest
open element with the same name and all its descendants; unmatched end tags are ignored. Any remaining
elements are closed at the end of the page.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML void elements, which cannot have content.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ASCII_WHITESPACE = " \t\n\f\r"
_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
# Tokenizing with this regex is about three times as fast as the standard library's HTML parser.
_MARKUP_RE = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (script|style)(?=[\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
            | (/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?
            | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Numeric character references with thousands of digits exceed Python's integer conversion limit.
_OVERSIZED_CHARREF_RE = re.compile(r"&#[0-9]{1000,};?")


class Selector(NamedTuple):
    """A tag name with an optional class filter.

    A single class matches any element that has it. Multiple classes must equal the element's full class list.
    """

    tag: str
    classes: str | None = None


def elements(
    html: str | None, selector: Selector
) -> Iterator[tuple[int, str, str | None]]:
    """Yield the index, full text and first direct text node of each matching element."""
    page = _ParsedPage(html, [selector])
    for index, element in enumerate(page.matches[0]):
        yield index, page.text_of(element), element.first_text


def first_texts(
    html: str | None, selector: Selector
) -> Iterator[tuple[int, str | None]]:
    """Yield the index and first direct text node of each matching element."""
    for index, element in enumerate(_ParsedPage(html, [selector]).matches[0]):
        yield index, element.first_text


def records(
    html: str | None, container: Selector, fields: Sequence[Selector]
) -> Iterator[tuple]:
    """Yield each container's index and, per field, the text of its first matching descendant or ''."""
    page = _ParsedPage(html, [container, *fields])
    containers, *field_matches = page.matches
    for index, parent in enumerate(containers):
        yield index, *(page.text_of_first(matches, parent) for matches in field_matches)


def count(html: str | None, selector: Selector) -> Iterator[tuple[int]]:
    yield (len(_ParsedPage(html, [selector]).matches[0]),)


class _Element:
    """An element stored as index ranges of its tags and text nodes. Both are open-ended until it is closed."""

    last_tag: float = float("inf")
    text_end: int | None = None
    first_text: str | None = None

    def __init__(self, first_tag: int, text_start: int):
        self.first_tag = first_tag
        self.text_start = text_start


class _ParsedPage:
    """A page's text nodes and the elements matching each selector, in document order."""

    def __init__(self, html: str | None, selectors: Sequence[Selector]):
        self.texts: list[str] = []
        self.matches: list[list[_Element]] = [[] for _ in selectors]
        match_tag = lru_cache(maxsize=None)(
            lambda tag, attributes: _match_selectors(selectors, tag, attributes)
        )
        stack: list[tuple[str, _Element | None]] = [("", None)]
        open_tag_counts: dict[str, int] = defaultdict(int)

        tokens = iter([*_MARKUP_RE.split(html or ""), None, None, None, None])
        for tag_index, (text, _, is_end_tag, tag, attributes) in enumerate(
            zip(*[tokens] * 5)
        ):
            if text:
                self._add_text(text, stack[-1][1])
            if tag is None:
                continue
            tag = tag.lower()
            if not is_end_tag:
                selector_indices = match_tag(tag, attributes)
                element = (
                    _Element(tag_index, len(self.texts)) if selector_indices else None
                )
                for selector_index in selector_indices:
                    self.matches[selector_index].append(element)
                stack.append((tag, element))
                open_tag_counts[tag] += 1
            if open_tag_counts[tag] and (is_end_tag or tag in _VOID_ELEMENTS):
                closed_tag = None
                while closed_tag != tag:
                    closed_tag, element = stack.pop()
                    open_tag_counts[closed_tag] -= 1
                    if element:
                        element.last_tag, element.text_end = tag_index, len(self.texts)

    def text_of(self, element: _Element) -> str:
        return "".join(self.texts[element.text_start : element.text_end])

    def text_of_first(self, matches: list[_Element], parent: _Element) -> str:
        index = bisect_right(
            matches, parent.first_tag, key=lambda element: element.first_tag
        )
        is_descendant = (
            index < len(matches) and matches[index].first_tag <= parent.last_tag
        )
        return self.text_of(matches[index]) if is_descendant else ""

    def _add_text(self, text: str, parent: _Element | None) -> None:
        text = _decode_entities(text)
        if text and not text.strip(_ASCII_WHITESPACE):
            text = "\n" if "\n" in text else " "
        self.texts.append(text)
        if parent and not parent.first_text:
            parent.first_text = text


def _match_selectors(
    selectors: Sequence[Selector], tag: str, attributes: str
) -> list[int]:
    """Return the indices of the selectors that match a start tag."""
    required_classes = {
        i: (selector.classes or "").split()
        for i, selector in enumerate(selectors)
        if selector.tag.lower() == tag
    }
    if not any(required_classes.values()):
        return list(required_classes)
    class_values = (
        "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
        if name.lower() == "class"
    )
    classes = _decode_entities(next(class_values, "")).split()
    return [
        i
        for i, names in required_classes.items()
        if (names == classes if names[1:] else set(names) <= set(classes))
    ]


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERSIZED_CHARREF_RE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
