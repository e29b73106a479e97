"""Parse a web page into a sequence of leaf blocks: runs of visible text between block-level tags."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML elements, grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that prevent closing them).
_IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}
_PARAGRAPH_TAGS = ["p", "h1", "h2", "h3", "h4", "h5", "h6"]
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_IGNORED_MARKER = "#unread"


class Block(NamedTuple):
    text: str
    element: int
    link_share: float


@dataclass
class Page:
    """A parsed page, with elements indexed in document order and the document root at index 0.

    `marks` stores each element's tag, followed by a `.name` token for each word in its naming attributes.
    `holders` stores the container that holds each element's text along with its sibling paragraphs.
    """

    parents: list[int] = field(default_factory=lambda: [0])
    holders: list[int] = field(default_factory=lambda: [0])
    marks: list[tuple[str, ...]] = field(default_factory=lambda: [("#document",)])
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML, decoding character references, collapsing whitespace and dropping a truncated trailing tag."""
    parser = _BlockParser()
    # HTMLParser would raise on `<![` and overlong references; browsers treat them as a comment and an invalid character.
    parser.feed(
        _OVERLONG_CHAR_REF_PATTERN.sub(
            "\ufffd", html.removeprefix("\ufeff").replace("<![", "<! [")
        )
    )
    if not re.match(r"<[A-Za-z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._open: list[int] = [0]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._runs: list[str] = []
        self._linked = 0
        # The lowest common ancestor of the current block's text, and the minimum depth since that text began.
        self._around: int | None = None
        self._shallowest = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block_boundary = self._breaks_text(tag)
        if tag == "br":
            self.handle_data(" ")
        elif is_block_boundary:
            if (paragraph_depth := self._depth_of(["p"])) >= self._depth_of(
                [_IGNORED_MARKER]
            ):
                self._close_at(paragraph_depth)
            self._break_text()
        if tag in VOID_TAGS:
            return
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._depth_of, _IMPLIED_END_TAGS[tag])
            self._close_at(close_depth if close_depth > scope_depth else 0)

        attributes = dict(attrs)
        # Classes on <html> and <body> describe the page layout, not its text.
        names = (
            ""
            if tag in ("html", "body")
            else " ".join(attributes.get(name) or "" for name in _NAMING_ATTRIBUTES)
        )
        if (
            tag in IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        ):
            self._depths[_IGNORED_MARKER].append(len(self._open))
        self._depths[tag].append(len(self._open))
        self.page.parents.append(parent := self._open[-1])
        self.page.holders.append(
            parent if is_block_boundary else self.page.holders[parent]
        )
        self.page.marks.append(
            (tag, *(f".{part.lower()}" for part in _NAME_PART_PATTERN.findall(names)))
        )
        self._open.append(len(self.page.parents) - 1)

    def handle_endtag(self, tag: str) -> None:
        self._close_at(depth := self._depth_of([tag]))
        if (depth or tag == "p") and self._breaks_text(tag):
            self._break_text()

    def handle_data(self, data: str) -> None:
        if self._depths[_IGNORED_MARKER]:
            return
        self._runs.append(data)
        if visible_length := len(data.strip()):
            if self._around is None:
                self._shallowest = len(self._open)
            self._around = self._open[self._shallowest - 1]
            self._linked += visible_length if self._depths["a"] else 0

    def end_block(self) -> None:
        if self._around is not None:
            text = " ".join("".join(self._runs).split())
            self.page.blocks.append(
                Block(text, self._around, min(1.0, self._linked / len(text)))
            )
        self._runs, self._linked, self._around = [], 0, None

    def _breaks_text(self, tag: str) -> bool:
        """Check whether a tag is a block boundary. Custom and MathML tags are inline only in paragraphs or headings."""
        if tag in BLOCK_TAGS:
            return True
        return not (
            tag in INLINE_TAGS
            or tag in IGNORED_TAGS
            or tag in VOID_TAGS
            or self._depth_of(_PARAGRAPH_TAGS)
        )

    def _break_text(self) -> None:
        if not self._depths[_IGNORED_MARKER]:
            self.end_block()

    def _depth_of(self, tags: list[str]) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_at(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            self._depths[self.page.marks[self._open.pop()][0]].pop()
            if self._depths[_IGNORED_MARKER][-1:] == [len(self._open)]:
                self._depths[_IGNORED_MARKER].pop()
            self._shallowest = min(self._shallowest, len(self._open))
