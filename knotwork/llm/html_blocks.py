"""Parse possibly malformed HTML into text blocks and compute features for classifying them."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import accumulate
from typing import NamedTuple

FEATURES = (
    "link_density",
    "words",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading",
    "paragraph",
    "under_title",
    "region",
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Matches a typical-length word in scripts without spaces: Thai, Lao, Burmese, Khmer, kana, Chinese.
_UNSPACED_WORD_PATTERN = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]{4}|[\u3040-\u30ff\u3400-\u9fff]{2}"
)

# Bit flags that text inherits from its enclosing elements. _FURNITURE marks boilerplate tags.
(
    _HIDDEN,
    _LINK,
    _FURNITURE,
    _FORM,
    _CONTAINER,
    _ARTICLE,
    _TITLE,
    _HEADING,
    _PARAGRAPH,
) = (1 << bit for bit in range(9))
_TAGS_BY_FLAG = {
    _HIDDEN: "audio button canvas iframe noscript object select svg template video",
    _LINK: "a",
    _FURNITURE: "aside dialog footer menu nav",
    _FORM: "form",
    _CONTAINER: "main",
    _ARTICLE: "article",
    _TITLE: "h1",
    _HEADING: "h2 h3 h4 h5 h6",
    _PARAGRAPH: "blockquote p pre",
}
_FLAG_BY_TAG = {
    tag: flag for flag, tags in _TAGS_BY_FLAG.items() for tag in tags.split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th", "tr"}),
}
# Tokens commonly used in class names, ids and roles to label page regions.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disclaimer discussion foot footer
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply responses search share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_CONTAINER_NAMES = frozenset("article content entry main post story".split())


class Block(NamedTuple):
    """A run of text between block-level tags.

    ``marks`` holds the flags shared by all of its text. ``named`` is the number of enclosing
    elements whose class or id suggests boilerplate.
    """

    text: str
    words: int
    link_density: float
    marks: int
    named: int


class Element(NamedTuple):
    """An element's range of block indices. ``named`` is true if it has a boilerplate name."""

    first: int
    stop: int
    named: bool


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible, non-empty blocks in order, with entities decoded and whitespace collapsed."""
    return flatten(html)[0]


def flatten(html: str) -> tuple[list[Block], list[Element]]:
    """Parse a page into its text blocks and the elements containing them, children before parents."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.text(html[position:])
    parser.finish()
    return parser.blocks, parser.elements


def compute_block_features(
    blocks: list[Block], elements: list[Element]
) -> list[tuple[float, ...]]:
    """Compute the ``FEATURES`` for each block of a page.

    ``region`` is -2 for boilerplate. Otherwise it is 1 inside and -1 outside the content region
    indicated by the markup, or 0 if there is no such region. ``heading`` is 2 for the page's main
    heading, and every heading also counts as a ``paragraph``. ``under_title`` is 1 from the main
    heading to the end of the element it introduces, 0 in the rest of the content region or if there
    is no main heading, and -1 elsewhere.
    """
    is_boilerplate = _flag_boilerplate_blocks(blocks, elements)
    padding = Block("", 0, 0.0, 0, 0)
    candidate_indices = [
        i
        for i, block in enumerate(blocks)
        if not is_boilerplate[i] and block.link_density < 1
    ]
    content_flag = _choose_content_flag([blocks[i] for i in candidate_indices])
    title_range = _find_headed_range(blocks, elements, candidate_indices)
    rows = []
    for prev_block, block, next_block in zip(
        [padding, *blocks], blocks, [*blocks[1:], padding]
    ):
        index = len(rows)
        region = (
            -2
            if is_boilerplate[index]
            else 0 if not content_flag else 1 if block.marks & content_flag else -1
        )
        under_title = (
            1 if index in title_range else -1 if title_range and region < 1 else 0
        )
        heading = (
            2 if index in title_range[:1] else bool(block.marks & (_TITLE | _HEADING))
        )
        markup_features = (
            heading,
            bool(heading or block.marks & _PARAGRAPH),
            under_title,
            region,
        )
        context_features = (
            prev_block.words,
            prev_block.link_density,
            next_block.words,
            next_block.link_density,
        )
        rows.append(
            (block.link_density, block.words, *context_features, *markup_features)
        )
    return rows


def _flag_boilerplate_blocks(
    blocks: list[Block], elements: list[Element]
) -> list[bool]:
    """Return whether each block is inside a boilerplate element.

    Layout wrappers and articles are often named after something they contain, such as a sidebar or
    comments, so a boilerplate name is ignored on the element that holds the page's main text.
    """
    in_boilerplate_tag = [bool(block.marks & (_FURNITURE | _FORM)) for block in blocks]
    weights = [
        0 if excluded else b.words * (1 - b.link_density)
        for b, excluded in zip(blocks, in_boilerplate_tag)
    ]
    cum_words, cum_title_words, cum_article_words = (
        [
            0,
            *accumulate(
                weight * (b.marks & flag == flag) for b, weight in zip(blocks, weights)
            ),
        ]
        for flag in (0, _TITLE, _ARTICLE)
    )
    candidate_flags = [
        block.marks
        for block, weight in zip(blocks, weights)
        if weight and not block.named
    ]
    no_other_content = not any(flags & (_TITLE | _ARTICLE) for flags in candidate_flags)
    ignored_name_deltas = [0] * (len(blocks) + 1)
    for start, stop, _ in (element for element in elements if element.named):
        has_most_words = 2 * (cum_words[stop] - cum_words[start]) > cum_words[-1]
        has_title = cum_title_words[stop] > cum_title_words[start]
        if (
            has_title
            and cum_article_words[stop] > cum_article_words[start]
            or has_most_words
            and (has_title or no_other_content)
        ):
            ignored_name_deltas[start] += 1
            ignored_name_deltas[stop] -= 1
    return [
        excluded or b.named > n_ignored
        for b, excluded, n_ignored in zip(
            blocks, in_boilerplate_tag, accumulate(ignored_name_deltas)
        )
    ]


def _find_headed_range(
    blocks: list[Block], elements: list[Element], candidate_indices: list[int]
) -> range:
    """Return the blocks from the first ``h1`` followed by substantial text to their container's end."""
    words_by_title = {
        block_index: sum(blocks[j].words for j in candidate_indices[i : i + 4])
        for i, block_index in enumerate(candidate_indices)
        if blocks[block_index].marks & _TITLE
    }
    max_words = max(words_by_title.values(), default=0)
    if not (
        title_indices := [
            block_index
            for block_index, words in words_by_title.items()
            if 4 * words >= max_words
        ]
    ):
        return range(0)
    start = title_indices[0]
    cum_words = [
        0,
        *accumulate(block.words * (1 - block.link_density) for block in blocks[start:]),
    ]
    ancestor_stops = (
        stop
        for first, stop, _ in elements
        if first <= start and title_indices[-1] < stop - 1
    )
    return range(
        start,
        next(
            (s for s in ancestor_stops if 3 * cum_words[s - start] > cum_words[-1]),
            len(blocks),
        ),
    )


def _choose_content_flag(candidates: list[Block]) -> int:
    """Return the most specific flag that identifies the content region, or 0 if there is none.

    A flag qualifies if it is set on an ``h1``, on the block after one, or on over 25% of the words.
    """
    total_words = sum(block.words for block in candidates)
    lead_blocks = [
        b
        for i, block in enumerate(candidates)
        if block.marks & _TITLE
        for b in candidates[i : i + 2]
    ]
    for flag in (_ARTICLE, _CONTAINER):
        flagged_words = sum(block.words for block in candidates if block.marks & flag)
        if 4 * flagged_words > total_words or any(
            block.marks & flag for block in lead_blocks
        ):
            return flag
    return 0


class _PageParser:
    """Tracks open elements and accumulates text blocks, in amortized constant time per tag."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        # One entry per open element: its tag, its effective flags, the nearest block-level tag, the
        # number of boilerplate names on its path from the root, and the index of its first block.
        self._stack = [("", 0, "", 0, 0)]
        self._open: Counter[str] = Counter()
        self._parts: list[tuple[str, int, int]] = []

    def text(self, raw_text: str) -> None:
        if not (flags := self._stack[-1][1]) & _HIDDEN:
            self._parts.append((unescape(raw_text), flags, self._stack[-1][3]))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1][2], ()):
                self.close(self._stack[-1][2])
            self.end_block()
        elif tag == "br":
            self.text(" ")
        elif tag == "a":
            self.close("a")
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        _, parent_flags, block_tag, name_count, _ = self._stack[-1]
        block_tag = tag if tag in _BLOCK_TAGS else block_tag
        flags, has_boilerplate_name = _compute_element_flags(
            tag, attributes, parent_flags
        )
        self._stack.append(
            (
                tag,
                flags,
                block_tag,
                (name_count + has_boilerplate_name) * (tag != "main"),
                len(self.blocks),
            )
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None if self._open[tag] else tag
        while closed_tag != tag:
            closed_tag, _, _, name_count, first_block = self._stack.pop()
            self._open[closed_tag] -= 1
            if first_block < len(self.blocks):
                self.elements.append(
                    Element(
                        first_block, len(self.blocks), name_count > self._stack[-1][3]
                    )
                )

    def finish(self) -> None:
        self.end_block()
        while len(self._stack) > 1:
            self.close(self._stack[-1][0])

    def end_block(self) -> None:
        parts, self._parts = self._parts, []
        if not parts or not (words := "".join(part[0] for part in parts).split()):
            return
        shared_flags, name_counts, link_words = -1, [], 0
        for text, flags, name_count in parts:
            if text.strip():
                shared_flags &= flags
                name_counts.append(name_count)
                link_words += _count_words(text) if flags & _LINK else 0
        word_count = _count_words(text := " ".join(words))
        self.blocks.append(
            Block(
                text,
                word_count,
                min(1, link_words / word_count),
                shared_flags,
                min(name_counts),
            )
        )


def _count_words(text: str) -> int:
    return len(text.split()) + (
        0 if text.isascii() else len(_UNSPACED_WORD_PATTERN.findall(text))
    )


def _compute_element_flags(
    tag: str, attributes: str, parent_flags: int
) -> tuple[int, bool]:
    """Return an element's effective flags and whether it has a boilerplate name."""
    own_flags = _FLAG_BY_TAG.get(tag, 0)
    has_boilerplate_name = False
    if tag == "header" and not parent_flags & (_ARTICLE | _CONTAINER):
        own_flags = _FURNITURE
    for name, value in (
        _ATTRIBUTE_PATTERN.findall(attributes) if tag not in ("html", "body") else ()
    ):
        name = name.lower()
        if name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            own_flags |= _HIDDEN
        elif name in ("class", "id", "role", "itemprop"):
            tokens = {token.lower() for token in _NAME_PART_PATTERN.findall(value)}
            # Section and heading ids are slugs of their titles, so they can contain arbitrary words.
            is_title_slug = name == "id" and (
                tag == "section" or own_flags & (_TITLE | _HEADING)
            )
            if not is_title_slug or tokens <= _BOILERPLATE_NAMES:
                has_boilerplate_name |= bool(tokens & _BOILERPLATE_NAMES)
            own_flags |= _CONTAINER if tokens & _CONTAINER_NAMES else 0
    # Some sites wrap the whole page in a form.
    if tag == "main":
        return (parent_flags | own_flags) & ~(_FURNITURE | _FORM), False
    return (
        parent_flags & ~_FORM if own_flags & (_ARTICLE | _CONTAINER) else parent_flags
    ) | own_flags, has_boilerplate_name
