"""Parse a web page's visible text into blocks, annotated with features from the surrounding markup."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import islice

# HTML tags by category: block-level, void, non-text, boilerplate, heading and root.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ROOT_TAGS = frozenset(["html", "body"])
# Maps a start tag to the tags it implicitly closes when one of them is the innermost open block element.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in class, id, role and itemprop attributes that indicate boilerplate, comments and main content.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline complementary
    consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion replies reply respond responses".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())

MAX_LABEL_CHARS = 60

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_UNCLOSED_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element that contains text blocks.

    ``role`` is ``furniture`` (boilerplate), ``comments``, ``suspect`` (likely boilerplate), ``header``, ``content``
    or empty. ``start`` is the index of its first block. ``n_blocks`` and ``n_chars`` include its descendants.
    """

    tag: str
    names: str = ""
    parent: Element | None = None
    depth: int = 0
    role: str = ""
    start: int = 0
    n_blocks: int = 0
    n_chars: int = 0
    is_headline: bool = False
    holds_headline: bool = False
    in_furniture: bool = False
    in_header: bool = False
    in_content: bool = False
    in_article: bool = False
    prose: float = 0.0

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element is not None:
            yield element
            element = element.parent


@dataclass(slots=True)
class Block:
    """The text between two block boundaries. ``link_share`` is its link density: the fraction inside links."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Return the page's blocks in order, with entities decoded and whitespace collapsed. Accepts any input."""
    parser = _BlockParser()
    # HTMLParser raises on unknown marked sections, whereas browsers treat them as comments.
    parser.feed(html.replace("<![", "<! ["))
    if not _UNCLOSED_MARKUP_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    has_title_match = _mark_headline(
        parser.elements, parser.blocks, " ".join(parser.title.split())
    )
    _mark_comment_threads(parser.elements, parser.blocks)
    _mark_boilerplate(parser.elements, has_title_match)
    _mark_article(parser.elements, parser.blocks)
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("html")]
        self.title = ""
        # Stack of open tags, as (tag, element that owns its text, whether that text is hidden).
        self._open: list[tuple[str, Element, bool]] = [("", self.elements[0], False)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.handle_endtag("a")
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self.handle_data(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS and not self._open[-1][2]:
            self.end_block()
            while (
                innermost := self._open[-1][1].tag
            ) == "p" or innermost in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(innermost)
        if tag in VOID_TAGS:
            return
        _, element, is_hidden = self._open[-1]
        names = ""
        for name, value in attrs:
            if name in _NAMING_ATTRIBUTES:
                names += f" {value}"
            elif name == "hidden" or (
                name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                is_hidden = True
        is_hidden = is_hidden or tag in NON_TEXT_TAGS
        if tag in BLOCK_TAGS and not is_hidden:
            element = Element(
                tag,
                names,
                element,
                element.depth + 1,
                _classify_role(tag, names),
                len(self.blocks),
            )
            self.elements.append(element)
        self._open.append((tag, element, is_hidden))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._n_open.get(tag):
            closed_tag, element, _ = self._open[-1]
            if element is not self._open[-2][1]:
                self.end_block()
            self._open.pop()
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._n_open.get("a"):
                self._link_chars += len(data.strip())
        elif self._open[-1][0] == "title" and not self.blocks:
            self.title += data

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                element = self._open[-1][1]
                element.n_blocks += 1
                element.n_chars += len(text)
                self.blocks.append(
                    Block(text, min(self._link_chars / len(text), 1), element)
                )
            self._parts, self._link_chars = [], 0


@lru_cache(maxsize=4096)
def _classify_role(tag: str, names: str) -> str:
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
    if tag in ROOT_TAGS:
        return ""
    if tag in BOILERPLATE_TAGS:
        return "furniture"
    if words & COMMENT_WORDS:
        return "comments"
    if tag in ("article", "main"):
        return "content"
    if tag == "form" or words & BOILERPLATE_WORDS:
        return "suspect"
    if tag == "header" or "header" in words:
        return "header"
    return "content" if words & CONTENT_WORDS else ""


def _mark_headline(elements: list[Element], blocks: list[Block], title: str) -> bool:
    """Mark the last heading that makes up most of the page title as the headline, falling back to every ``h1``.

    Also rolls up block and character counts to each element's ancestors. Returns whether a heading matched the title.
    """
    headings = [block for block in blocks if block.element.tag in HEADING_TAGS]
    title_matches = [
        block
        for block in headings
        if 2 * len(block.text) > len(title) and block.text in title
    ]
    for block in title_matches[-1:] or [
        block for block in headings if block.element.tag == "h1"
    ]:
        block.element.is_headline = True
    for element in reversed(elements[1:]):
        element.holds_headline |= element.is_headline or element.tag == "main"
        element.parent.holds_headline |= element.holds_headline
        element.parent.n_blocks += element.n_blocks
        element.parent.n_chars += element.n_chars
    return bool(title_matches)


def _mark_comment_threads(elements: list[Element], blocks: list[Block]) -> None:
    """Mark similar siblings as comments if each starts with a short label, such as an author and a date.

    This detects comment threads even when their attributes contain no comment keywords.
    """
    sibling_groups = defaultdict(list)
    for element in elements:
        if element.n_blocks > 1 and element.tag in ("div", "li", "section"):
            sibling_groups[element.parent, _element_signature(element)].append(element)
    for siblings in sibling_groups.values():
        if len(siblings) > 1 and all(
            _starts_with_label(sibling, blocks) for sibling in siblings
        ):
            for sibling in siblings:
                sibling.role = "comments"


def _starts_with_label(element: Element, blocks: list[Block]) -> bool:
    label, body = blocks[element.start : element.start + 2]
    is_label = (
        len(label.text) <= MAX_LABEL_CHARS
        and label.text[-1] not in ".!?"
        and label.element.tag not in HEADING_TAGS
    )
    return is_label and body.element.tag != "li" and not element.holds_headline


def _element_signature(element: Element) -> tuple[str, ...]:
    return element.tag, *_NAME_WORD_PATTERN.findall(element.names)


def _mark_boilerplate(elements: list[Element], has_title_match: bool) -> None:
    """Propagate roles to descendants, except from wrappers around the article, such as a form or ``with-sidebar``."""
    for element in elements[1:]:
        parent = element.parent
        role = element.role
        text_fraction = element.n_chars / max(elements[0].n_chars, 1)
        wraps_headline = element.holds_headline and (
            text_fraction > 0.5 or has_title_match and role in ("comments", "suspect")
        )
        if role != "content" and (
            wraps_headline or text_fraction > 0.9 and role == "suspect"
        ):
            role = ""
        element.in_content = parent.in_content or role == "content"
        element.in_header = parent.in_header or role == "header"
        element.in_furniture = parent.in_furniture or role in (
            "furniture",
            "comments",
            "suspect",
        )


def _ancestor_weights(element: Element) -> Iterator[tuple[Element, float]]:
    """Yield (element, weight) pairs for a block's prose score. The parent weighs most; scoring stops at an article."""
    yield element, 0.9
    if (parent := element.parent) and element.tag != "article":
        yield parent, 1.0
        if (
            parent.parent
            and parent.tag != "article"
            and parent.parent.tag not in ROOT_TAGS
        ):
            yield parent.parent, 0.5


def _mark_article(elements: list[Element], blocks: list[Block]) -> None:
    """Mark the main article: the element with the top prose score, expanded to its ``article`` or headline container.

    If it has neither, siblings with the same signature and a high enough prose score are also part of the article.
    """
    for block in blocks:
        if not (block.element.in_furniture or block.element.in_header):
            for element, weight in _ancestor_weights(block.element):
                element.prose += weight * len(block.text) * (1 - block.link_share)
    non_root_elements = [
        element for element in elements if element.tag not in ROOT_TAGS
    ]
    for element in non_root_elements:
        element.prose *= (1 + 2 * element.in_content) * (1 + 2 * element.holds_headline)
    top_candidate = max(elements, key=lambda element: element.prose)
    ancestors = [
        element for element in top_candidate.lineage() if element.tag not in ROOT_TAGS
    ]
    containers = [
        *(element for element in ancestors if element.tag == "article"),
        *(element for element in islice(ancestors, 3) if element.holds_headline),
    ]
    article = containers[0] if containers else top_candidate
    elements[0].in_article = article is elements[0]
    for element in elements[1:]:
        if element.parent is article.parent:
            is_eligible = (
                not containers
                and element.n_blocks > 1
                and element.prose > top_candidate.prose / 4
            )
            element.in_article = (
                element is article
                or is_eligible
                and _element_signature(element) == _element_signature(top_candidate)
            )
        else:
            # Per the HTML standard, a nested article is related content, such as a comment on the outer one.
            element.in_article = (
                element.parent.in_article
                and not element.tag == article.tag == "article"
            )
