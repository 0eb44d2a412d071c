"""Parse possibly malformed HTML into text blocks linked to their position in the element tree."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache

# Standard HTML tags, grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p
    pre search section summary table tbody td tfoot th thead tr ul""".split()
)
SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_NON_BOILERPLATE_TAGS = frozenset("body h1 html main".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that commonly mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies dialog footer masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sidebar social sponsor sponsored subscribe""".split()
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:\s[^>]*+)?>", re.IGNORECASE) for tag in SKIPPED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Class names like has-sidebar or tag-cookies describe the page, not the element.
_MODIFIER = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category|layout)[-_]\S*")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_PAGE_HEADER = re.compile(r"(?<!\S)(?:(?:main|page|site|top)[-_])?header(?!\S)")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
# Letters between digits, as in a generated id like 3ad7, do not count as a word.
_WORD = re.compile("(?<![a-z0-9])[a-z]++(?![0-9]++[a-z])")


class BoilerplateHint(Enum):
    """Signal in an element's own markup that it may be boilerplate rather than main content."""

    NOTHING = auto()
    FURNITURE = auto()
    NAMED_FURNITURE = auto()
    SECTION_ID = auto()
    HEADER = auto()
    FORM = auto()


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element containing the page's blocks from ``start`` to ``stop`` (exclusive).

    ``step`` is its tag path segment: the tag plus the first words of its class, id and role.
    """

    tag: str
    step: str
    claim: BoilerplateHint
    parent: "Element | None"
    depth: int
    start: int
    stop: int = 0


@dataclass(slots=True)
class Block:
    """Text between two block-level tags, with entities decoded and whitespace collapsed."""

    text: str
    link_chars: int
    element: Element

    @property
    def plain_chars(self) -> int:
        return max(0, len(self.text) - self.link_chars)

    @property
    def is_heading(self) -> bool:
        """Whether this is a heading. Excludes mostly linked headings, which name other pages."""
        return self.element.tag in HEADING_TAGS and self.plain_chars >= self.link_chars


@dataclass(slots=True)
class Page:
    """Elements and non-empty blocks, both in document order. The first element is the root."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(markup: str) -> Page:
    """The page without comments, scripts, styles, controls and inline furniture."""
    parser = _PageParser()
    pos = 0
    unclosed_tags = set()
    while match := _MARKUP.search(markup, pos):
        if match.start() > pos:
            parser.add_text(markup[pos : match.start()])
        pos = match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in BLOCK_TAGS and closing:
            parser.close(tag)
        elif tag in BLOCK_TAGS:
            parser.open(tag, attributes)
        elif tag == "br":
            parser.add_text(" ")
        elif tag == "hr":
            parser.end_block()
        elif closing:
            parser.close_inline(tag)
        elif tag not in SKIPPED_TAGS:
            parser.open_inline(tag, attributes)
        elif not (tag in unclosed_tags or attributes.endswith("/")):
            if end_match := _CLOSING_TAG_PATTERNS[tag].search(markup, pos):
                pos = end_match.end()
            elif tag in ("script", "style"):
                pos = len(markup)
            else:
                unclosed_tags.add(tag)
    parser.add_text(markup[pos:])
    return parser.finish()


class _PageParser:
    """Tracks the open elements and the current text block while a page is parsed.

    An unclosed link or inline boilerplate element ends with its enclosing block-level element.
    """

    def __init__(self):
        self._element = Element("", "", BoilerplateHint.NOTHING, None, 0, 0)
        self._page = Page([self._element], [])
        self._open = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._link_depth: int | None = None
        self._muted_tag = ""
        self._muted_depth = 0
        self._muted_levels = 0

    def add_text(self, raw: str) -> None:
        if self._muted_levels:
            return
        text = _decode(raw)
        self._pieces.append(text)
        if self._link_depth is not None:
            self._link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._page.blocks.append(Block(text, self._link_chars, self._element))
            self._pieces, self._link_chars = [], 0

    def open_inline(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._link_depth = (
                self._element.depth if "href" in attributes.lower() else None
            )
        if self._muted_levels:
            self._muted_levels += tag == self._muted_tag
        # Inside <pre>, a class like "comment" is syntax highlighting, not boilerplate.
        elif not (tag in _VOID_TAGS or attributes.endswith("/") or self._open["pre"]):
            if _classify_element(tag, attributes)[1] is not BoilerplateHint.NOTHING:
                self._muted_tag, self._muted_depth, self._muted_levels = (
                    tag,
                    self._element.depth,
                    1,
                )

    def close_inline(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        if self._muted_levels and tag == self._muted_tag:
            self._muted_levels -= 1

    def open(self, tag: str, attributes: str) -> None:
        self.end_block()
        while self._element.tag == "p" or self._element.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._leave()
        parent = self._element
        start = len(self._page.blocks)
        self._element = Element(
            tag, *_classify_element(tag, attributes), parent, parent.depth + 1, start
        )
        self._page.elements.append(self._element)
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        self.end_block()
        target_count = self._open[tag] - 1
        while self._open[tag] > target_count >= 0:
            self._leave()

    def finish(self) -> Page:
        self.end_block()
        while self._element.parent:
            self._leave()
        self._element.stop = len(self._page.blocks)
        return self._page

    def _leave(self) -> None:
        self._open[self._element.tag] -= 1
        self._element.stop = len(self._page.blocks)
        self._element = self._element.parent
        if self._link_depth is not None and self._element.depth < self._link_depth:
            self._link_depth = None
        if self._element.depth < self._muted_depth:
            self._muted_levels = 0


def _decode(raw: str) -> str:
    try:
        return html.unescape(raw)
    except (
        ValueError
    ):  # A numeric character reference exceeds Python's int conversion digit limit.
        return raw


def _to_kebab_case(names: str) -> str:
    return _CAMEL_CASE_BOUNDARY.sub("-", names).lower()


def _is_heading_anchor(identifier: str) -> bool:
    """Return whether an id is a heading slug, like ``editing-and-navigation``, not a role name."""
    words = _WORD.findall(_to_kebab_case(identifier))
    return len(words) > max(2, 2 * sum(word in BOILERPLATE_WORDS for word in words))


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, BoilerplateHint]:
    """Return an element's tag path segment and boilerplate hint."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if tag in HEADING_TAGS or _is_heading_anchor(attrs.get("id", "")):
        attrs.pop("id", None)
    names = [
        tag if "-" in tag else "",
        *(attrs.get(name, "") for name in ("class", "id", "role")),
    ]
    labels = _MODIFIER.sub("", _to_kebab_case(" ".join(names)))
    words = _WORD.findall(labels)
    is_hidden = "hidden" in attrs or _INVISIBLE_STYLE.search(
        attrs.get("style", "").lower()
    )
    if is_hidden or tag in BOILERPLATE_TAGS:
        hint = BoilerplateHint.FURNITURE
    elif tag in _NON_BOILERPLATE_TAGS:
        hint = BoilerplateHint.NOTHING
    elif BOILERPLATE_WORDS.intersection(words):
        class_role_words = _WORD.findall(
            _to_kebab_case(f"{attrs.get('class', '')} {attrs.get('role', '')}")
        )
        is_boilerplate = (
            tag != "section"
            or BOILERPLATE_WORDS.intersection(class_role_words)
            or "comment" in labels
        )
        hint = (
            BoilerplateHint.NAMED_FURNITURE
            if is_boilerplate
            else BoilerplateHint.SECTION_ID
        )
    elif tag == "header" or _PAGE_HEADER.search(labels):
        hint = BoilerplateHint.HEADER
    else:
        hint = BoilerplateHint.FORM if tag == "form" else BoilerplateHint.NOTHING
    # Use the bare tag for sections: each has its own id, but they should share one tag path.
    return tag if tag == "section" else ".".join([tag, *words[:2]]), hint
