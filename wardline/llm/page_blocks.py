"""Split a possibly malformed HTML page into text blocks and extract classifier features for each block."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from html import unescape
from itertools import pairwise
from typing import NamedTuple, Self

# Tags grouped by their role in the page layout.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rb ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
PAGE_TAGS = frozenset("html head body".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = frozenset("p pre blockquote".split())
TABLE_HEAD_TAGS = frozenset("caption thead tr th".split())
PART_TAGS = (
    HEADING_TAGS
    | PARAGRAPH_TAGS
    | frozenset("ul ol li dl dt dd figure figcaption header hgroup".split())
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Tags and class, id and role keywords that indicate an element's purpose.
CONTENT_TAGS = frozenset("article main".split())
CONTENT_WORDS = frozenset("article articlebody main post entry story".split())
PAGE_CHROME_TAGS = frozenset("aside dialog footer menu nav".split())
COMMENT_SECTION_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alertdialog banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related search "
    "share sharing side sidebar signup skip social sponsor sponsored subscribe toolbar topbar widget".split()
)
HEADER_WORDS = frozenset("head header".split())
# Class prefixes that describe a state or topic, as in "has-sidebar" and "tag-social".
MODIFIER_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
# Minimum length for a single block without a heading to count as an article.
MIN_UNTITLED_CHARS = 500

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) [^>]*+ (?:(?<=/)>|.*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""\s(class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|\S+)""", re.IGNORECASE
)
_HIDING_ATTRIBUTE = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""",
    re.IGNORECASE,
)
# Python rejects integer strings with thousands of digits. Eight digits already exceed the maximum code point.
_NUMERIC_CHAR_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_COMMENT_HEADING = re.compile(
    r"(?:\d[\d,.]*|no|one) (?:comments?|responses?|repl(?:y|ies))(?: (?:on|to) .*)?|leave a (?:comment|reply)"
    r"|(?:\d+ |reader |user )?(?:comments|kommentare|commentaires|comentarios)\W*\d*\W*",
    re.IGNORECASE,
)


class MarkupHint(Enum):
    """An element's role as inferred from its markup. This is a heuristic classifier input and may be wrong."""

    NONE = auto()
    CONTENT = auto()
    # Boilerplate hints, in order: page chrome, comment threads, and forms or elements with boilerplate keywords.
    FURNITURE = auto()
    THREAD = auto()
    NAMED = auto()

    @property
    def is_against(self) -> bool:
        return self not in (MarkupHint.NONE, MarkupHint.CONTENT)


class Block(NamedTuple):
    """A run of text between block-level tags.

    ``distance`` is the tree distance from the previous block. ``sibling`` is the index of the previous block in the
    same container, or -1. The fields from ``log_words`` onward are classifier features.
    """

    text: str
    distance: int
    sibling: int
    log_words: float
    link_share: float
    is_link_item: float
    ends_sentence: float
    is_paragraph: float
    is_title: float
    in_densest_part: float
    in_marked_content: float
    beside_marked_content: float
    in_furniture: float
    in_thread: float
    has_boilerplate_name: float


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    names: tuple[str, ...] = ()
    parent: Self | None = None
    depth: int = 0
    mark: MarkupHint = MarkupHint.NONE
    is_marked_by_id: bool = False
    is_header: bool = False
    is_unseen: bool = False
    has_title: bool = False
    has_heading: bool = False
    has_form: bool = False
    chars: float = 0.0
    paragraphs: int = 0
    density: float = 0.0
    in_densest_part: bool = False
    part_of: Self | None = None

    def container(self) -> Self:
        """Return the enclosing container of a paragraph, heading or list; otherwise return the element itself."""
        return self.part_of or self


class _TextRun(NamedTuple):
    text: str
    link_share: float
    element: _Element
    distance: int


def extract_blocks(html: str | None) -> list[Block]:
    """Extract text blocks in document order, skipping scripts, styles and other non-visible content."""
    elements, runs = _parse(html or "")
    _compute_element_stats(elements, runs)
    comment_indices = _find_comment_runs(runs)
    body_runs = [run for idx, run in enumerate(runs) if idx not in comment_indices]
    _clear_false_boilerplate_hints(elements, _find_densest_subtree(elements, body_runs))
    _propagate_hints(elements)
    blocks = []
    last_block_idx = {}
    has_content_hint = any(run.element.mark is MarkupHint.CONTENT for run in body_runs)
    for idx, (text, link_share, element, distance) in enumerate(runs):
        container = element.container()
        hint = MarkupHint.THREAD if idx in comment_indices else element.mark
        blocks.append(
            Block(
                text,
                distance,
                last_block_idx.get(container, -1),
                log_words=math.log(text.count(" ") + 1),
                link_share=link_share,
                is_link_item=element.tag == "li" and link_share > 0.8,
                ends_sentence=text[-1] in ".!?…。",
                is_paragraph=element.tag in PARAGRAPH_TAGS,
                is_title=element.tag == "h1",
                in_densest_part=element.in_densest_part,
                in_marked_content=hint is MarkupHint.CONTENT,
                beside_marked_content=hint is MarkupHint.NONE and has_content_hint,
                in_furniture=hint is MarkupHint.FURNITURE,
                in_thread=hint is MarkupHint.THREAD,
                has_boilerplate_name=hint is MarkupHint.NAMED,
            )
        )
        last_block_idx[container] = len(blocks) - 1
    return blocks


def _parse(html: str) -> tuple[list[_Element], list[_TextRun]]:
    """Parse HTML into block-level elements (parents first) and the text runs between their tags."""
    current = _Element("")
    elements = [current]
    runs = []
    open_tags = Counter()
    fragments = []
    link_chars = 0
    in_link = False
    previous_depth = 0
    min_depth = 0
    parts = [*_MARKUP.split(html.removeprefix("\ufeff")), None, "/", "html", ""]
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5], strict=True
    ):
        if text and not current.is_unseen:
            fragments.append(
                unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            link_chars += in_link * len(fragments[-1].strip())
        if not tag:
            continue
        tag, new_element = tag.lower(), None
        if tag == "br":
            fragments.append(" ")
            continue
        if tag == "a":
            in_link = not slash and "href" in attributes.lower()
        if not (
            slash
            or tag in VOID_TAGS
            or tag in PAGE_TAGS
            or tag == "svg"
            and attributes.endswith("/")
        ):
            new_element = _create_element(tag, attributes)
        if tag in INLINE_TAGS:
            # An inline element starts a block only if it is hidden, or is boilerplate outside a paragraph or heading.
            in_sentence = current.tag in PARAGRAPH_TAGS or current.tag in HEADING_TAGS
            starts_block = new_element and (
                new_element.is_unseen or new_element.mark.is_against and not in_sentence
            )
            if not (starts_block or open_tags[tag]):
                continue

        if fragments and (text := " ".join("".join(fragments).split())):
            distance = previous_depth + current.depth - 2 * min_depth
            runs.append(
                _TextRun(text, min(link_chars / len(text), 1.0), current, distance)
            )
            previous_depth = min_depth = current.depth
        fragments, link_chars = [], 0

        needs_close = slash and open_tags[tag]
        auto_close_tags = (
            ("p", *CLOSED_BY.get(tag, ()))
            if new_element and tag not in INLINE_TAGS
            else ()
        )
        while needs_close or current.tag in auto_close_tags:
            needs_close = needs_close and current.tag != tag
            open_tags[current.tag] -= 1
            current = current.parent
        min_depth = min(min_depth, current.depth)
        if new_element:
            new_element.parent, new_element.depth = current, current.depth + 1
            new_element.is_unseen |= current.is_unseen
            new_element.part_of = current.container() if tag in PART_TAGS else None
            open_tags[tag] += 1
            elements.append(current := new_element)
    return elements, runs


def _create_element(tag: str, attributes: str) -> _Element:
    """Create an element with hints inferred from its tag and attributes. Heading ids are anchors and give no hint."""
    element = _Element(tag)
    words = set()
    id_words = set()
    for attribute, value in _NAMING_ATTRIBUTE.findall(attributes):
        element.names += (names := tuple(value.lstrip("\"'").split()))
        hint_text = " ".join(
            name for name in names if not name.startswith(MODIFIER_PREFIXES)
        )
        (id_words if attribute.lower() == "id" else words).update(
            map(str.lower, _NAME_PART.findall(hint_text))
        )
    element.is_marked_by_id = words.isdisjoint(BOILERPLATE_WORDS)
    if tag not in HEADING_TAGS:
        words |= id_words
    if tag in PAGE_CHROME_TAGS:
        element.mark = MarkupHint.FURNITURE
    elif words & COMMENT_SECTION_WORDS:
        element.mark = MarkupHint.THREAD
    elif tag == "form" or words & BOILERPLATE_WORDS:
        element.mark = MarkupHint.NAMED
    elif tag in CONTENT_TAGS or words & CONTENT_WORDS:
        element.mark = MarkupHint.CONTENT
    element.is_header = (
        tag == "header"
        or tag not in TABLE_HEAD_TAGS
        and not words.isdisjoint(HEADER_WORDS)
    )
    may_be_hidden = "hidden" in attributes or "none" in attributes
    element.is_unseen = (
        tag in NON_TEXT_TAGS
        or may_be_hidden
        and bool(_HIDING_ATTRIBUTE.search(attributes))
    )
    element.has_title, element.has_heading, element.has_form = (
        tag in ("h1", "main"),
        tag in HEADING_TAGS,
        tag == "form",
    )
    return element


def _compute_element_stats(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Aggregate text statistics and flags over each element's subtree.

    Boilerplate hints are overridden on articles that contain the title, and on wrappers with the title and most text.
    """
    for text, link_share, element, _ in runs:
        element.chars += len(text) * (1 - link_share)
        element.paragraphs += element.tag in PARAGRAPH_TAGS and link_share < 0.5
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.chars += element.chars
        parent.paragraphs += element.paragraphs
        parent.has_title |= element.has_title
        parent.has_heading |= element.has_heading
        parent.has_form |= element.has_form
    for element in elements[1:]:
        if element.has_title and element.tag in CONTENT_TAGS:
            element.mark, element.is_header = MarkupHint.CONTENT, False
        elif (
            element.has_title
            and element.tag != "header"
            and 2 * element.chars > elements[0].chars
        ):
            element.mark, element.is_header = (
                MarkupHint.NONE if element.mark.is_against else element.mark
            ), False


def _find_comment_runs(runs: list[_TextRun]) -> set[int]:
    """Return the indices of runs from a heading such as "3 Comments" to the end of its container or section."""
    indices, heading, container_depth = set(), None, 0
    for idx, (previous, run) in enumerate(pairwise(runs), start=1):
        element = run.element
        ancestor_depth = (
            previous.element.depth + run.element.depth - run.distance
        ) // 2
        if heading and previous.element is heading:
            container_depth = ancestor_depth
        is_next_section = (
            heading
            and element.parent is heading.parent
            and "h1" <= element.tag <= heading.tag
        )
        if is_next_section or ancestor_depth < container_depth:
            heading = None
        if (
            element.tag in HEADING_TAGS - {"h1"}
            and run.link_share < 0.5
            and _COMMENT_HEADING.fullmatch(run.text)
        ):
            heading = heading or element
        if heading:
            indices.add(idx)
    return indices


def _find_densest_subtree(elements: list[_Element], runs: list[_TextRun]) -> _Element:
    """Flag the subtree with the most non-link text near its root, which favours an article over nested comments.

    Text is weighted by ``_compute_text_weights``, and paragraphs that share a container with a heading are boosted.
    Matching siblings, such as an article's other sections, and an immediately preceding title are also flagged.
    """
    weights = _compute_text_weights(elements)
    boosts = {}
    for element in (run.element for run in runs if run.element.tag in HEADING_TAGS):
        boosts[element.container()] = max(
            boosts.get(element.container(), 1), 3 if element.tag == "h1" else 2
        )
    for text, link_share, element, _ in runs:
        container = element.container()
        chars = len(text) * (1 - link_share) * weights[element]
        container.density += chars * (
            boosts.get(container, 1) if element.tag in PARAGRAPH_TAGS else 1
        )
        if container.parent:
            container.parent.density += chars * (0.6 if container is element else 0.4)

    densest = max(reversed(elements), key=lambda element: element.density)
    parent = densest.parent
    is_subsection = densest.tag == "section" and not densest.has_title
    if parent in boosts and parent.parent and (is_subsection or not densest.paragraphs):
        densest = parent
    densest.in_densest_part = densest.density > 0
    sibling_key = (
        (densest.parent, densest.tag, densest.names)
        if densest.names or densest.tag == "section"
        else None
    )
    for element in elements[1:]:
        is_matching_sibling = (
            densest.in_densest_part
            and (element.parent, element.tag, element.names) == sibling_key
        )
        element.in_densest_part |= is_matching_sibling or element.parent.in_densest_part
    for (_, _, element, _), (_, _, next_element, distance) in pairwise(runs):
        is_nearby_heading = (
            element.tag in HEADING_TAGS
            and next_element.tag not in HEADING_TAGS
            and distance <= 4
        )
        if (
            (element.tag == "h1" or is_nearby_heading)
            and next_element.in_densest_part
            and not densest.has_title
        ):
            element.in_densest_part = True
    return densest


def _compute_text_weights(elements: list[_Element]) -> dict[_Element, float]:
    """Compute the weight of each element's text for main content detection.

    Content hints raise the weight and boilerplate keywords lower it. Page chrome and comments get zero weight. If an
    article contains the title, elements with boilerplate keywords outside marked content also get zero weight.
    """
    has_titled_article = any(
        element.tag == "article" and element.has_title for element in elements
    )
    inherited_hints, weights = {None: frozenset()}, {}
    for element in elements:
        hints = inherited_hints[element.parent]
        hints = inherited_hints[element] = (
            hints if element.mark in hints else hints | {element.mark}
        )
        is_content = MarkupHint.CONTENT in hints
        is_boilerplate = MarkupHint.NAMED in hints
        is_excluded = (
            MarkupHint.FURNITURE in hints
            or MarkupHint.THREAD in hints
            or is_boilerplate
            and has_titled_article
            and not is_content
        )
        weights[element] = (
            0
            if is_excluded
            else (5 if is_content else 1) * (0.25 if is_boilerplate else 1)
        )
    return weights


def _clear_false_boilerplate_hints(elements: list[_Element], densest: _Element) -> None:
    """Clear keyword-based boilerplate hints that the page structure contradicts.

    This applies to wrappers around an article-like subtree, elements that contain most of its text, and sections
    flagged only by their id, since section ids are anchors that name a topic.
    """
    is_article_like = (
        densest.paragraphs > 1
        or densest.has_heading
        or densest.mark is MarkupHint.CONTENT
    )
    if not densest.in_densest_part or not (
        is_article_like or densest.chars >= MIN_UNTITLED_CHARS
    ):
        return
    wrapper = densest
    while wrapper:
        wrapper.mark = (
            MarkupHint.NONE if wrapper.mark is MarkupHint.NAMED else wrapper.mark
        )
        wrapper = wrapper.parent
    for element in elements:
        if (
            element.in_densest_part
            and element.mark is MarkupHint.NAMED
            and element.paragraphs
            and not element.has_form
        ):
            is_section = (
                element.tag == "section"
                or element.has_heading
                and densest.tag == "article"
            )
            is_body = element.paragraphs > 1 and 3 * element.chars > 2 * densest.chars
            element.mark = (
                MarkupHint.NONE
                if is_body or is_section and element.is_marked_by_id
                else MarkupHint.NAMED
            )


def _propagate_hints(elements: list[_Element]) -> None:
    """Propagate hints to descendants, giving boilerplate precedence. Mark headers as chrome, except article headings."""
    for element in elements[1:]:
        parent = element.parent
        if parent.mark.is_against or element.mark is MarkupHint.NONE:
            element.mark = parent.mark
        if (
            element.is_header
            and element.mark is MarkupHint.NONE
            and not (parent.in_densest_part and parent.parent)
        ):
            element.mark = MarkupHint.FURNITURE
        element.is_header |= parent.is_header
    for element in elements:
        if element.is_header and element.tag not in HEADING_TAGS:
            element.mark = MarkupHint.FURNITURE
