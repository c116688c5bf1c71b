"""Parse a web page into a flat list of text blocks with structural features."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(script|style|title|textarea|noscript|iframe)(?=[\s>])(?:[^<>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |<[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# Elements that are part of the prose, as opposed to layout containers.
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_TABLE_TAGS = set("caption table tbody td tfoot th thead tr".split())
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
# The open elements that each start tag implicitly closes. Any block element closes a paragraph.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
# Tokens in class, id and role attributes that indicate boilerplate or article content.
_BOILERPLATE_NAMES = set(
    "ad ads adsbygoogle adv advert adverts advertisement advertising alert banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer discussion foot footer gdpr header legal login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
_ARTICLE_NAMES = set("article entry post story".split())
_MAIN_NAMES = {"content", "main"}

# A block's position relative to a page region. UNKNOWN means the region was not found.
OUTSIDE, UNKNOWN, INSIDE = 0, 1, 2

# Block features derived from the markup:
BLOCK_FLAGS = (
    "heading",  # the heading level, or 0
    "prose",  # 1 in a paragraph, list item or table cell, or for unlinked text in an unnamed element
    "furniture",  # 1 inside an element whose tag or name indicates boilerplate (menu, advert, etc.)
    "marked",  # 2 inside an element marked as an article, 1 inside one marked as main content
    "core",  # position relative to the main content element, which contains the most prose
    "sibling",  # 1 if the block is in that element's main sequence of paragraphs
    "signed",  # 1 in a small group that starts or ends with a byline, such as a user comment
)
BLOCK_SCHEMA = (
    f"struct<text:string,words:int,link_density:double,{':int,'.join(BLOCK_FLAGS)}:int>"
)


def page_blocks(page: str) -> list[tuple]:
    """Return the visible text blocks in document order, as tuples matching ``BLOCK_SCHEMA``."""
    parser = _BlockParser()
    parser.read(page)
    blocks, container_cache = parser.blocks, {}
    if not blocks:
        return []
    _propagate_flags(parser.elements, blocks)
    for block in blocks:
        block.holder = _find_container(block.box, container_cache)
    main_element, main_block = _find_main_content(blocks)

    def to_row(index: int, block: _Block) -> tuple:
        element = block.box
        position = (
            UNKNOWN
            if main_element is None
            else INSIDE if main_element.start <= index < main_element.end else OUTSIDE
        )
        in_main_text = element.kind == main_block.box.kind or element.run in (
            main_block.box.run,
            main_block.holder.run,
        )
        is_sibling = in_main_text and position != OUTSIDE and not element.furniture
        has_byline = block.holder is not main_block.holder and _has_byline(
            block.holder, blocks
        )
        is_prose = (
            element.tag in _PROSE_TAGS
            or element.tag in _TABLE_TAGS
            or not (element.names or block.linked)
        )
        flags = (
            element.heading,
            is_prose,
            element.furniture,
            element.marked,
            position,
            is_sibling,
            has_byline,
        )
        return block.text, block.words, block.linked, *map(int, flags)

    return [to_row(index, block) for index, block in enumerate(blocks)]


@dataclass(eq=False, repr=False)
class _Element:
    """An HTML element that contains the blocks from ``start`` (inclusive) to ``end`` (exclusive).

    ``run`` is the nearest ancestor, or the element itself, that is not a prose element.
    """

    tag: str
    parent: "_Element | None" = None
    names: frozenset[str] = frozenset()
    is_box: bool = True
    linked: bool = False
    unseen: bool = False
    start: int = 0
    end: int = 0
    run: "_Element | None" = None
    heading: int = 0
    furniture: int = 0
    marked: int = 0

    @property
    def kind(self) -> tuple:
        """The grouping key shared by paragraphs of the same text."""
        return self.parent, self.tag, self.names


@dataclass
class _Block:
    text: str
    words: int
    linked: float
    box: _Element
    holder: _Element | None = None

    @property
    def plain_words(self) -> float:
        return self.words * (1 - self.linked)

    @property
    def weight(self) -> float:
        """The block's contribution to its container's main content score."""
        return 0 if self.box.furniture else self.plain_words * 8**self.box.marked


@dataclass
class _BlockParser:
    """Splits a page at block element boundaries, tolerating missing and unmatched end tags.

    ``open`` is the stack of all open elements. ``elements`` and ``boxes`` contain only elements
    that delimit blocks, and an element's parent is always one of those.
    """

    elements: list[_Element] = field(default_factory=list)
    blocks: list[_Block] = field(default_factory=list)
    open: list[_Element] = field(default_factory=list)
    boxes: list[_Element] = field(default_factory=list)
    open_tags: Counter = field(default_factory=Counter)
    pieces: list[str] = field(default_factory=list)
    linked_chars: int = 0

    def read(self, page: str) -> None:
        self._push(_Element(""))
        offset = 1 if page.startswith("\N{BYTE ORDER MARK}") else 0
        for markup in _MARKUP.finditer(page):
            self._add_text(page[offset : markup.start()])
            offset = markup.end()
            _, is_end_tag, tag, attributes = markup.groups()
            if tag and is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(page[offset:])
        self._end("")

    def _add_text(self, text: str) -> None:
        if text and not self.open[-1].unseen:
            if "&" in text:
                text = html.unescape(_LONG_NUMBER.sub(r"&#\1", text))
            self.pieces.append(text)
            self.linked_chars += len(text.strip()) if self.open[-1].linked else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _NON_TEXT_TAGS and attributes.endswith("/"):
            self._add_text("" if tag in _INLINE_TAGS else " ")
            return
        if tag == "a" and self.open[-1].tag == "a":
            self._end("a")
        if (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self.open[-1].unseen
        ):
            while self.boxes[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._end(self.boxes[-1].tag)
        attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
        raw_names = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        names = frozenset(part.lower() for part in _NAME_PART.findall(raw_names))
        hides_content = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attrs
            or _INVISIBLE.search(attrs.get("style", ""))
        )
        # An inline element with a boilerplate name gets its own block, unless it is inside prose.
        is_standalone = self.boxes[-1].tag not in _PROSE_TAGS and bool(
            names & _BOILERPLATE_NAMES
        )
        is_hidden = self.open[-1].unseen or bool(hides_content)
        in_link = self.open[-1].linked or tag == "a" and "href" in attrs
        is_block_level = not is_hidden and (tag not in _INLINE_TAGS or is_standalone)
        self._push(
            _Element(tag, self.boxes[-1], names, is_block_level, in_link, is_hidden)
        )

    def _push(self, element: _Element) -> None:
        if element.is_box:
            self._end_block()
            element.start = len(self.blocks)
            self.boxes.append(element)
            self.elements.append(element)
        self.open.append(element)
        self.open_tags[element.tag] += 1

    def _end(self, tag: str) -> None:
        if not self.open_tags[tag]:
            self._add_text("" if tag in _INLINE_TAGS else " ")
            return
        while True:
            element = self.open.pop()
            self.open_tags[element.tag] -= 1
            if element.is_box:
                self._end_block()
                self.boxes.pop().end = len(self.blocks)
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if words := "".join(self.pieces).split():
            text = " ".join(words)
            # Fall back to a length-based estimate for languages written without spaces.
            word_count = max(len(words), len(text) // 12)
            link_density = min(1.0, self.linked_chars / len(text))
            self.blocks.append(_Block(text, word_count, link_density, self.boxes[-1]))
        self.pieces, self.linked_chars = [], 0


def _propagate_flags(elements: list[_Element], blocks: list[_Block]) -> None:
    """Derive flags from each element's tag and names, and propagate them to its descendants.

    An article wrapper with a name such as "has-sidebar", or a form around the whole page, is not
    flagged as boilerplate. Neither is the headline inside an article's header.
    """
    cumulative_words = [0, *accumulate(block.plain_words for block in blocks)]
    article_ancestors = set()
    for element in reversed(elements):
        if element.tag in ("h1", "main") or element in article_ancestors:
            article_ancestors |= {element, element.parent}
    header_elements = set()
    for element in elements[1:]:
        parent = element.parent
        tag = element.tag
        names = element.names | {element.tag}
        word_fraction = (
            cumulative_words[element.end] - cumulative_words[element.start]
        ) / (cumulative_words[-1] or 1)
        is_wrapper = (
            tag in ("html", "body", "main")
            or element in article_ancestors
            and word_fraction > 0.5
        )
        boilerplate_hints = names & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS
        if is_wrapper and tag not in _BOILERPLATE_TAGS - {"form"}:
            boilerplate_hints = set()
        if boilerplate_hints <= {"header"} and (
            parent in header_elements or boilerplate_hints and not parent.furniture
        ):
            header_elements.add(element)
        element.marked = max(parent.marked, 2 if names & _ARTICLE_NAMES else 0)
        element.marked = element.marked or int(bool(names & _MAIN_NAMES))
        element.run = parent.run if tag in _PROSE_TAGS else element
        element.heading = int(tag[1]) if tag in _HEADING_TAGS else 0
        is_headline = element.heading and element.marked and element in header_elements
        element.furniture = int(
            bool(boilerplate_hints or parent.furniture) and not is_headline
        )


def _find_main_content(blocks: list[_Block]) -> tuple[_Element | None, _Block]:
    """Return the element with the most prose, and a long block representative of that prose.

    The element is expanded to its enclosing article or, failing that, to include its headline. It
    is None if it is unmarked and spans the whole page, since it would not distinguish any blocks.
    """
    headline_indices = [
        i for i in range(len(blocks)) if _starts_with_headline(blocks[i : i + 4])
    ]
    headline_containers = {blocks[i].holder for i in headline_indices}
    scores = Counter()
    for block in blocks:
        has_byline = _has_byline(block.holder, blocks)
        multiplier = (
            4 if block.holder in headline_containers else 0.4 if has_byline else 1
        )
        scores[block.holder] += multiplier * block.weight
    best_container = max(scores, key=scores.get)
    container_blocks = [block for block in blocks if block.holder is best_container]
    kind_counts = Counter(block.box.kind for block in container_blocks if block.weight)
    main_block = max(
        container_blocks,
        key=lambda b: b.weight
        * (kind_counts[b.box.kind] + 2 * (b.box.run is best_container.run)),
    )
    ancestors = [best_container]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    headline_index = max(
        (i for i in headline_indices if i < best_container.end),
        default=best_container.start,
    )
    articles = [element for element in ancestors if element.marked == 2]
    headline_ancestors = [
        element for element in ancestors if element.start <= headline_index
    ]
    for candidate in (*articles[-1:], *headline_ancestors[:1], best_container):
        if candidate.marked or candidate.end - candidate.start < len(blocks):
            return candidate, main_block
    return None, main_block


def _starts_with_headline(blocks: list[_Block]) -> bool:
    """Return whether the first block is a top-level heading, excluding a site name above a menu."""
    first, *following = blocks
    is_above_menu = sum(b.words * b.linked for b in following) > sum(
        b.plain_words for b in following
    )
    is_top_heading = (
        first.box.heading == 1 and not first.box.furniture and first.linked < 0.5
    )
    return is_top_heading and (first.box.marked > 0 or not is_above_menu)


def _has_byline(container: _Element, blocks: list[_Block]) -> bool:
    if not 2 <= container.end - container.start <= 4 or container.tag in _TABLE_TAGS:
        return False
    container_blocks = blocks[container.start : container.end]
    body = max(container_blocks, key=lambda block: block.words).box

    def is_byline(block: _Block) -> bool:
        differs_from_body = block.linked > 0 or (block.box.tag, block.box.names) != (
            body.tag,
            body.names,
        )
        return block.words <= 7 and differs_from_body and block.box.tag != "li"

    return not 0 < container_blocks[0].box.heading < 4 and (
        is_byline(container_blocks[0]) or is_byline(container_blocks[-1])
    )


def _find_container(element: _Element, cache: dict[_Element, _Element]) -> _Element:
    """Return the nearest ancestor, or ``element`` itself, that groups blocks or is an article."""
    visited = []
    while (
        element not in cache
        and element.parent
        and element.marked == element.parent.marked
    ):
        if element.tag not in _PROSE_TAGS and element.end - element.start > 1:
            break
        visited.append(element)
        element = element.parent
    container = cache.get(element, element)
    cache.update(dict.fromkeys(visited, container))
    return container
