"""Parse a web page into text blocks, each with its tag path."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tags by role: text elements, block-level containers, void elements, and elements with no readable text.
TEXT_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = TEXT_TAGS | frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol "
    "section summary table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

_TEXT_STRUCTURE_TAGS = TEXT_TAGS | frozenset(
    "details dl figure header hgroup ol section summary table tbody tfoot thead tr ul".split()
)

# Class and id keywords that identify an advert, and layout keywords that only describe position or shape.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adsense adslot advert adverts advertisement advertising sponsor sponsored".split()
)
_LAYOUT_WORDS = frozenset(
    "area article articles author bar block body bottom box button buttons card container content entry form global "
    "inline inner item items js label left link links list main meta mobile page panel post posts primary reader right "
    "secondary section side signup site slot sticky stories text thread title top unit user wrap wrapper".split()
)

# Maps each start tag to the open elements it implicitly closes.
_IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICIT_END_TAGS["tr"] = {"td", "th", "tr"}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, repr=False)
class Element:
    """A block-level element spanning the page's blocks from `first` to `end` (exclusive).

    `names` holds its classes, id and role. Elements share a `path` if they have the same tag sequence from the root and
    the grouping elements along it have the same classes. `container` is the nearest ancestor, or the element itself,
    that is not a text structure element such as a paragraph, list, table or section.
    """

    tag: str
    names: str
    parent: Element | None
    path: int
    first: int
    hidden: bool = False
    end: int = 0

    def __post_init__(self) -> None:
        self.container: Element = (
            self.parent.container if self.tag in _TEXT_STRUCTURE_TAGS else self
        )


@dataclass(frozen=True)
class Block:
    """A run of text between block boundaries, with its count of non-link characters."""

    element: Element
    text: str
    plain_chars: int


def match_name_keywords(names: str, keywords: frozenset[str]) -> set[str]:
    """Return the keywords that make up an entire name, ignoring layout words: ad-slot matches, ad-free does not."""
    matches = set()
    for name in names.split():
        tokens = {
            token.lower() for token in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
        } - _LAYOUT_WORDS
        matches |= tokens if tokens <= keywords else set()
    return matches


class Page(HTMLParser):
    """A page parsed into `blocks` and block-level `elements`, in document order. Tags may be unclosed or misnested."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("body", "", None, 0, 0)]
        self._open = self.elements[0]
        self._n_open = Counter()
        self._paths: dict[tuple[int, str, str], int] = {}
        self._runs: list[str] = []
        self._in_link, self._link_chars = False, 0
        self._unread_tag = ""
        self._n_open_unread = Counter()
        # HTMLParser raises on unknown marked sections and on numeric character references with thousands of digits.
        self.feed(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", html.replace("<![", "<!-[")))
        self.close()
        self._end_block()
        while self._open:
            self._close_element()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unread_tag:
            self._n_open_unread[tag] += 1
            return
        attributes = {name: value or "" for name, value in attrs}
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        if tag not in _BLOCK_TAGS and "class" in attributes:
            hidden = hidden or bool(
                match_name_keywords(attributes["class"], ADVERT_WORDS)
            )
        if tag in _BLOCK_TAGS:
            self._open_element(tag, attributes, hidden)
        elif tag in ("br", "hr"):
            self._end_block()
        elif (
            tag in _SKIPPED_TAGS or hidden and tag not in _VOID_TAGS | {"html", "body"}
        ):
            self._unread_tag, self._n_open_unread = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if self._unread_tag:
            self._end_unread(tag)
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_block()
            self._in_link = False
            target_depth = self._n_open[tag] - 1
            while self._n_open[tag] > max(target_depth, 0):
                self._close_element()

    def handle_data(self, data: str) -> None:
        if not self._unread_tag:
            self._runs.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def _end_unread(self, tag: str) -> None:
        """Close a skipped element at its own end tag or, if that is missing, at the end of the enclosing block."""
        if self._n_open_unread[tag]:
            self._n_open_unread[tag] -= 1
            if not self._n_open_unread[self._unread_tag]:
                self._unread_tag = ""
        elif self._n_open[tag]:
            self._unread_tag = ""
            self.handle_endtag(tag)

    def _open_element(self, tag: str, attributes: dict[str, str], hidden: bool) -> None:
        self._end_block()
        while self._open.tag == "p" or self._open.tag in _IMPLICIT_END_TAGS.get(
            tag, ()
        ):
            self._close_element()
        # Ignore heading ids, which are link anchors that repeat the heading text.
        name_attrs = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
        names = " ".join(attributes[name] for name in name_attrs if name in attributes)
        path_key = (
            self._open.path,
            tag,
            (
                ""
                if tag in TEXT_TAGS
                else re.sub(r"\d+", "", attributes.get("class", names))
            ),
        )
        path = self._paths.setdefault(path_key, len(self._paths) + 1)
        self._open = Element(tag, names, self._open, path, len(self.blocks), hidden)
        self._n_open[tag] += 1
        self.elements.append(self._open)

    def _close_element(self) -> None:
        self._open.end = len(self.blocks)
        self._n_open[self._open.tag] -= 1
        self._open = self._open.parent

    def _end_block(self) -> None:
        if text := " ".join("".join(self._runs).split()):
            self.blocks.append(
                Block(self._open, text, max(len(text) - self._link_chars, 0))
            )
        self._runs, self._link_chars = [], 0
