"""Parse an HTML page into text blocks, each with its path of block-level elements from the root."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements whose content is skipped, elements that start a new block, and void elements (no end tag).
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}

# An unclosed link ends with its enclosing list item, cell or menu.
_LINK_CLOSING_TAGS = frozenset("a li nav ol td ul".split())

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# CSS classes that describe a post's topic or the page's state rather than the element's role.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|tag|has|with|no)-\S*")


@dataclass(eq=False)
class TagPath:
    """A node in the tag-path tree. ``names`` holds the tokens from its class, id and role attributes."""

    parent: "TagPath | None"
    tag: str
    names: frozenset[str]


@dataclass
class Block:
    """The text between two block boundaries. ``linked`` is the number of characters inside links."""

    path: TagPath
    text: str
    linked: int


@dataclass
class Page:
    """A parsed page: its distinct tag paths, parents before children, and its blocks in document order."""

    paths: list[TagPath]
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML into blocks of visible text, tolerating malformed markup and decoding character references."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page([TagPath(None, "", frozenset())])
        self._known: dict[tuple, TagPath] = {}
        # Stack of open elements: (tag, path of the enclosing block, whether the content is skipped).
        self._stack = [("", self.page.paths[0], False)]
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in _BLOCK_TAGS:
            while (
                enclosing_tag := self._stack[-1][1].tag
            ) == "p" or enclosing_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if any(
                    self._open[skipped_tag]
                    for skipped_tag in _SKIPPED_TAGS & self._open.keys()
                ):
                    break
                self.handle_endtag(enclosing_tag)
            self._end_block()
        if tag in _VOID_TAGS:
            return
        attributes, (_, path, is_skipped) = dict(attrs), self._stack[-1]
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        self._in_link |= tag == "a" and "href" in attributes
        # Other inline elements are not tracked, so their misplaced end tags close nothing.
        if tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS or is_hidden or self._open[tag]:
            path = self._step(path, tag, attributes) if tag in _BLOCK_TAGS else path
            self._stack.append(
                (tag, path, is_skipped or tag in _SKIPPED_TAGS or bool(is_hidden))
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag not in _LINK_CLOSING_TAGS
        while self._open[tag]:
            closed_tag = self._stack[-1][0]
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
            self._stack.pop()
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._stack[-1][2]:
            self._pieces.append(data)
            self._linked += len(" ".join(data.split())) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _end_block(self) -> None:
        """Flush the buffered text as a block. This is a no-op inside skipped content."""
        _, path, is_skipped = self._stack[-1]
        if is_skipped:
            return
        if text := " ".join("".join(self._pieces).split()):
            # Give link-only list items their own path to distinguish them from an article's lists.
            if path.tag == "li" and self._linked >= len(text):
                path = self._step(path, "a", {})
            self.page.blocks.append(Block(path, text, min(self._linked, len(text))))
        self._pieces, self._linked = [], 0

    def close(self) -> None:
        super().close()
        while len(self._stack) > 1:
            self.handle_endtag(self._stack[-1][0])
        self._end_block()

    def _step(
        self, parent: TagPath, tag: str, attributes: dict[str, str | None]
    ) -> TagPath:
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        key = (
            parent,
            tag,
            frozenset(
                map(
                    str.lower,
                    _NAME_TOKEN_PATTERN.findall(
                        _DESCRIPTIVE_CLASS_PATTERN.sub("", attribute_text)
                    ),
                )
            ),
        )
        if key not in self._known:
            self._known[key] = TagPath(*key)
            self.page.paths.append(self._known[key])
        return self._known[key]
