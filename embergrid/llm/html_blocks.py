"""Parse a web page into text blocks, each labeled with the page region inferred from its markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

from embergrid.llm.page_layout import (
    AD_NAMES,
    BOILERPLATE_NAMES,
    Block,
    Part,
    assign_block_regions,
)

# HTML tags grouped by their effect on text extraction.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section td".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure hr legend li ol p pre summary "
    "table th tr ul".split()
)
_BLOCK_TAGS = _HEADING_TAGS | _CONTAINER_TAGS | _PARAGRAPH_TAGS
_UNCLOSED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_AD_SLOT_TAGS = frozenset("ins span".split())

# Modifier classes such as "has-sidebar" or "tag-ads" do not identify the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_TRUNCATED_MARKUP = re.compile(r"<[A-Za-z/!?]")


class _OpenElement(NamedTuple):
    """An entry in the stack of open elements, with the state that applies to its text."""

    tag: str
    part: Part
    block: str = ""
    hidden: bool = False
    in_link: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser rejects malformed "<![" sections and overlong numeric character references, which browsers
    # treat as comments and replacement characters respectively.
    parser.feed(_NUMERIC_CHAR_REF.sub(r"&#\1", html.replace("<![", "<! [")))
    if not _TRUNCATED_MARKUP.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return assign_block_regions(parser.blocks, parser.holders, parser.parts)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.parts = [Part()]
        self.blocks: list[Block] = []
        self.holders: list[Part] = []
        self._open = [_OpenElement("", self.parts[0])]
        self._open_tags = Counter()
        self._text: list[str] = []
        self._link_chars, self._after_break = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].hidden:
            self.end_block()
            while (
                (block_tag := self._open[-1].block) == "p"
                or block_tag == tag
                and tag in _SIBLING_CLOSED_TAGS
            ):
                self.handle_endtag(block_tag)
        elif tag == "br" and not self._open[-1].hidden:
            if self._after_break:
                self.end_block()
            self._text.append(" ")
            self._after_break = True
        if tag not in _UNCLOSED_TAGS:
            self._open.append(self._opened(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS and not element.hidden:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._text.append(data)
            self._after_break &= data.isspace()
            if self._open[-1].in_link:
                self._link_chars += len(" ".join(data.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            element = self._open[-1]
            block = Block(
                text, self._link_chars / len(text), element.block in _HEADING_TAGS
            )
            self.blocks.append(block)
            self.holders.append(element.part)
            element.part.add(block, len(text) - self._link_chars, element.block == "h1")
        self._text, self._link_chars = [], 0

    def _opened(self, tag: str, attributes: dict[str, str | None]) -> _OpenElement:
        _, part, block_tag, hidden, in_link = self._open[-1]
        names = frozenset()
        if attributes:
            names = _extract_element_names(tag, attributes)
            hidden = (
                hidden
                or _is_hidden(attributes)
                or tag in _AD_SLOT_TAGS
                and bool(names & AD_NAMES)
            )
        if tag in _CONTAINER_TAGS or tag in _BLOCK_TAGS and names & BOILERPLATE_NAMES:
            self.parts.append(
                part := Part(
                    part,
                    tag,
                    attributes.get("class") or "",
                    names | {tag},
                    part.depth + 1,
                )
            )
        is_link = tag == "a" and "href" in attributes
        return _OpenElement(
            tag,
            part,
            tag if tag in _BLOCK_TAGS else block_tag,
            hidden or tag in _NON_TEXT_TAGS,
            in_link or is_link,
        )


def _extract_element_names(
    tag: str, attributes: dict[str, str | None]
) -> frozenset[str]:
    """Extract the lowercase words that identify an element.

    A heading's `id` is ignored because it only repeats the heading text. `aria-label` is not split into words.
    """
    name_attrs = (
        ("class", "role", "itemprop")
        if tag in _HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    words = _NAME_WORD.findall(
        _MODIFIER_CLASS.sub(
            "", " ".join(attributes.get(name) or "" for name in name_attrs)
        )
    )
    return frozenset(map(str.lower, [*words, attributes.get("aria-label") or ""]))


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style_match = _HIDDEN_STYLE.search(attributes.get("style") or "")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(style_match)
    )
