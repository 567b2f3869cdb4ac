"""Extract text blocks from a web page, skipping elements whose markup indicates boilerplate."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Container
from functools import lru_cache
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# Standard HTML tags, grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe label menu nav noscript object script "
    "select style svg template textarea title video".split()
)
# Maps a start tag to the open tags it implicitly closes, unless a nested list or table is open.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
    "a": {"a"},
}
SCOPE_TAGS = frozenset("dl menu ol table ul".split())

# Keywords in a class, id or role that indicate navigation, notices, ads or user comments.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
# Classes that describe a page's layout or topic, as in "has-sidebar" or "tag-cookies".
DESCRIPTIVE_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")

# Python rejects integers with thousands of digits. Eight digits already exceed the Unicode range.
OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

MAX_DEPTH = 256
UNMARKED, MAIN, ARTICLE = 0, 1, 2


class Block(NamedTuple):
    """A text block, such as a paragraph. ``slot`` is a hash of its enclosing tags and classes."""

    text: str
    slot: int
    region: int
    is_heading: bool


class _Element(NamedTuple):
    tag: str = ""
    slot: int = 0
    region: int = UNMARKED
    is_chrome: bool = False
    in_header: bool = False
    in_heading: bool = False
    in_link: bool = False


def extract_content_blocks(html: str) -> list[Block]:
    """Return candidate main-content blocks in document order.

    If the page marks an article or main region, return only its blocks, unless it looks like a
    teaser: it holds under 10% of the text and the page has headings elsewhere.
    """
    html = OVERLONG_REFERENCE.sub(r"&#\1", html.lstrip("\ufeff"))
    parser = _BlockParser(html)
    if parser.around_title and ARTICLE not in parser.regions:
        # Reparse: apparent boilerplate, such as a form or "sidebar-layout", wraps the whole article.
        parser = _BlockParser(html, trusted=parser.around_title)
    total_length = sum(len(block.text) for block in parser.blocks)
    for region in (ARTICLE, MAIN):
        region_blocks = [block for block in parser.blocks if block.region >= region]
        is_small = 10 * sum(len(block.text) for block in region_blocks) < total_length
        has_outside_heading = any(
            block.is_heading and block.region < region for block in parser.blocks
        )
        if region in parser.regions and not (is_small and has_outside_heading):
            return region_blocks
    return parser.blocks


class _BlockParser(HTMLParser):
    """Parser that splits HTML into text blocks.

    Elements are indexed in document order. Those in ``trusted`` are never treated as boilerplate.
    """

    def __init__(self, html: str, trusted: Container[int] = ()):
        super().__init__()
        self.around_title: set[int] = set()
        self.blocks: list[Block] = []
        self.regions: set[int] = set()
        self._open = [_Element()]
        self._open_tags = defaultdict(int)
        self._open_numbers = [0]
        self._pieces: list[str] = []
        self._link_size = 0
        self._numbers = count(1)
        self._trusted = trusted
        self.feed(html)
        self.close()
        self._end_block()

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close("p")
        elif tag == "br":
            self.handle_data(" ")
        if tag in IMPLIED_END_TAGS:
            stop_tags = IMPLIED_END_TAGS[tag] | SCOPE_TAGS
            nearest_tag = next(
                (e.tag for e in reversed(self._open) if e.tag in stop_tags), None
            )
            if nearest_tag in IMPLIED_END_TAGS[tag]:
                self._close(nearest_tag)
        if tag not in VOID_TAGS:
            if len(self._open) > MAX_DEPTH:
                self._close(self._open[-1].tag)
            index = next(self._numbers)
            element = _build_child_element(self._open[-1], tag, attrs)
            if index in self._trusted:
                element = element._replace(is_chrome=False)
            self._open.append(element)
            self._open_numbers.append(index)
            self._open_tags[tag] += 1
            if not element.is_chrome:
                self.regions.add(element.region)
            if tag == "h1" and element.region == ARTICLE and not self.around_title:
                self.around_title = set(self._open_numbers)

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data):
        element = self._open[-1]
        if not element.is_chrome and (element.in_heading or not element.in_header):
            self._pieces.append(data)
            self._link_size += len(data.strip()) if element.in_link else 0

    def parse_marked_section(self, start, report=1):
        # Browsers treat "<![" as the start of a comment. The base class may raise an error instead.
        return self.parse_bogus_comment(start, report)

    def updatepos(self, start, end):
        # Skip the base class's line and column tracking, which is unused.
        return end

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_numbers.pop()
            self._open_tags[closed_tag] -= 1

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        element = self._open[-1]
        may_be_menu = element.region < ARTICLE and not element.in_heading
        if text and not (may_be_menu and self._link_size > 0.6 * len(text)):
            self.blocks.append(
                Block(text, element.slot, element.region, element.in_heading)
            )
        self._pieces, self._link_size = [], 0


def _build_child_element(
    parent: _Element, tag: str, attrs: list[tuple[str, str | None]]
) -> _Element:
    """Build a classified element from its parent, tag and attributes."""
    if not attrs:
        return _classify(parent, tag)
    attributes = dict(attrs)
    names = ""
    is_hidden = False
    if tag not in ("html", "body"):
        # A heading's id is generated from its text, so it does not indicate the element's purpose.
        name_attrs = (
            ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
        )
        names = " ".join([attributes.get(attr) or "" for attr in name_attrs])
        style = (attributes.get("style") or "").replace(" ", "").lower()
        is_hidden = "hidden" in attributes or "display:none" in style
    is_body = attributes.get("itemprop") == "articleBody"
    is_link = tag == "a" and "href" in attributes
    return _classify(
        parent, tag, names, attributes.get("role"), is_hidden, is_body, is_link
    )


@lru_cache(maxsize=4096)
def _classify(
    parent: _Element,
    tag: str,
    names: str = "",
    role: str | None = None,
    is_hidden: bool = False,
    is_body: bool = False,
    is_link: bool = False,
) -> _Element:
    """Classify an element. Cached because siblings and pages sharing a template repeat inputs."""
    words = re.findall("[A-Z]?[a-z]+|[A-Z]+", DESCRIPTIVE_CLASS.sub("", names))
    words = [word.lower() for word in words]
    is_main = "main" in (tag, role)
    is_article = "article" in (tag, role) or is_body
    region = max(
        parent.region, ARTICLE if is_article else MAIN if is_main else UNMARKED
    )
    # A page header is boilerplate, but an article header contains the title.
    is_header = tag == "header" or words[:1] == ["header"]
    is_boilerplate = (
        parent.is_chrome
        or tag in BOILERPLATE_TAGS
        or not BOILERPLATE_KEYWORDS.isdisjoint(words)
        or (is_header and region == UNMARKED)
    )
    path_segment = " ".join([tag, *words]) if tag in BLOCK_TAGS else ""
    return _Element(
        tag,
        zlib.crc32(path_segment.encode(), parent.slot),
        region,
        is_hidden or (is_boilerplate and not is_main),
        parent.in_header or is_header,
        parent.in_heading or tag in HEADING_TAGS,
        parent.in_link or is_link,
    )
