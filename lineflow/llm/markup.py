"""A lenient HTML tokenizer that produces a balanced stream of block tags and text blocks."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_TOKEN_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe|svg(?![^<>]*/>))(?=[\s/>])"
    r".*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?"""
    r"|<[!?][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_SPACES_PATTERN = re.compile("  +")
_DIGITS_PATTERN = re.compile(r"\d+")

# Elements that are inline with the surrounding text or carry no structural information.
_INLINE_TAGS = frozenset(
    "a abbr area b base bdi bdo big body cite code col data del dfn em embed font head html i img "
    "input ins kbd link mark meta nobr param picture q rp rt ruby s samp small source span strike "
    "strong sub sup time track tt u var wbr".split()
)
# Inline elements that are treated as blocks when hidden.
_HIDEABLE_TAGS = frozenset({"a", "font", "small", "span"})

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BREAK_TAGS = frozenset({"br", "hr"})
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


class TextBlock(NamedTuple):
    """A run of text between block tags, with the number of its characters that are inside links."""

    text: str
    linked: int


def tokens(html: str) -> Iterator[str | TextBlock | None]:
    """Yield a label at each element start, ``None`` at each end, and the text blocks in between.

    A label is the tag followed by the element's classes, id and role, with their digits removed.
    Scripts, styles and comments are skipped, character references are decoded, and missing end
    tags are inferred.
    """
    open_tags: list[str] = []
    open_counts: Counter[str] = Counter()
    text_parts: list[str] = []
    link_chars, in_link, position = 0, False, 0

    def close_element() -> Iterator[None]:
        open_counts[open_tags.pop()] -= 1
        yield None

    for match in _TOKEN_PATTERN.finditer(html):
        if match.start() > position:
            text_parts.append(unescape(html[position : match.start()]))
            link_chars += in_link * len(text_parts[-1])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        if tag in _INLINE_TAGS and not open_counts[tag]:
            if (
                is_end_tag
                or tag not in _HIDEABLE_TAGS
                or "hidden" not in _extract_element_names(tag, attributes)
            ):
                continue
        if text_parts:
            yield from _emit_text_block(text_parts, link_chars)
            text_parts, link_chars = [], 0

        if is_end_tag:
            target_count = open_counts[tag] - 1
            while open_counts[tag] > target_count >= 0:
                yield from close_element()
        elif tag not in _BREAK_TAGS:
            tags_to_close = (
                () if tag in _INLINE_TAGS else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            )
            while open_tags and open_tags[-1] in tags_to_close:
                yield from close_element()
            yield (
                " ".join([tag, *sorted(_extract_element_names(tag, attributes))])
                if attributes
                else tag
            )
            open_tags.append(tag)
            open_counts[tag] += 1

    yield from _emit_text_block([*text_parts, unescape(html[position:])], link_chars)
    while open_tags:
        yield from close_element()


def _emit_text_block(text_parts: list[str], link_chars: int) -> Iterator[TextBlock]:
    text = "".join(text_parts)
    for whitespace in "\t\n\v\f\r":
        text = text.replace(whitespace, " ")
    if text and not text.isspace():
        text = _SPACES_PATTERN.sub(" ", text).strip(" ")
        yield TextBlock(text, min(link_chars, len(text)))


def _extract_element_names(tag: str, attributes: str) -> set[str]:
    """Return an element's classes, id and role, plus ``hidden`` if it is not displayed.

    Heading ids are excluded because they are usually derived from the heading text.
    """
    names = set()
    for name, *values in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "role") or (name == "id" and tag not in HEADING_TAGS):
            names.update(_DIGITS_PATTERN.sub("", value).split())
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value.lower())
        ):
            names.add("hidden")
    return names
