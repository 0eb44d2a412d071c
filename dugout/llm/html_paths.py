"""Assign a root-to-leaf tag path to each element of a page.

With tags alone, a cookie notice, an article and a user comment would share the path ``div/p``. Each
path step therefore also encodes structural features: whether the element is suspected boilerplate,
part of a repeated record, or in the core content (the headline and its text). These features only
weight a path's score. Among boilerplate, only elements that HTML itself marks as such, like ``nav``
or a hidden element, get no path.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

from dugout.llm.html_blocks import HEADING_TAGS, Block, BoilerplateHint, Element, Page

ARTICLE_TAGS = ("article", "main")

_CORE_TEXT_FRACTION = 0.6
# Minimum number of paragraphs that counts as a standalone article.
_MIN_ARTICLE_PARAGRAPHS = 3
_MAX_CAPTION_CHARS = 80
_SENTENCE_END = re.compile(r"""[.!?:。！？]["'”’)]?$""")
_YEAR_OR_TIME = re.compile(r"\b(?:19|20)\d\d\b|\d:\d\d")
_RECORD_TAGS = ("article", "div", "li", "section")


@dataclass(slots=True, eq=False)
class TagPath:
    """A tag path. Elements with the same steps from the root share one instance."""

    in_article: bool = False
    in_core: bool = False
    in_record: bool = False
    in_doubt: bool = False
    is_inset: bool = False


def build_tag_paths(page: Page) -> dict[Element, TagPath]:
    """Map elements to tag paths, excluding boilerplate and attributed comments below the article."""
    boilerplate = set(
        _find_hinted_ancestors(
            page, lambda element: element.claim is BoilerplateHint.FURNITURE
        )
    )
    _unlink_headlines(page)
    suspected = _find_suspected_boilerplate(page, boilerplate)
    records, attributed = _find_repeated_records(page, boilerplate | suspected)
    excluded = boilerplate | suspected | _find_elements_within(page, records)
    content_indices = [
        i for i, block in enumerate(page.blocks) if block.element not in excluded
    ]
    prose_indices = [i for i in content_indices if not _is_short(page.blocks[i])]
    if prose_indices:
        boilerplate |= _find_comments(
            page, [record for record in attributed if record.start > prose_indices[-1]]
        )
    in_core, in_scope = (
        _find_elements_within(page, containers)
        for containers in _find_core_content(page, excluded)
    )
    insets, trailing_boxes = _find_text_boxes(page, excluded)
    suspected |= _find_elements_within(page, trailing_boxes)

    paths, path_cache = {None: TagPath()}, {}
    for element in page.elements:
        parent_path = paths[element.parent]
        in_record = parent_path.in_record or element in records
        is_suspected = element in suspected or element not in in_scope
        features = (
            parent_path.in_article
            or (element.tag in ARTICLE_TAGS and element not in excluded),
            element in in_core,
            in_record,
            is_suspected,
            parent_path.is_inset or element in insets,
        )
        paths[element] = path_cache.setdefault(
            (parent_path, element.step, features), TagPath(*features)
        )
    return {
        element: paths[element]
        for element in page.elements
        if element not in boilerplate
    }


def _make_range_sum(block_values: Iterable[int]) -> Callable[[Element], int]:
    """Return a function that sums ``block_values`` over an element's blocks in constant time."""
    prefix_sums = [0, *accumulate(block_values)]
    return lambda element: prefix_sums[element.stop] - prefix_sums[element.start]


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_elements_within(page: Page, containers: Iterable[Element]) -> set[Element]:
    found = set(containers)
    for element in page.elements if found else ():
        if element.parent in found:
            found.add(element)
    return found


def _find_hinted_ancestors(
    page: Page, has_hint: Callable[[Element], bool]
) -> dict[Element, Element]:
    """Map elements to their nearest hinted ancestor or self. ``<main>`` does not inherit hints."""
    nearest = {}
    for element in page.elements:
        if has_hint(element):
            nearest[element] = element
        elif element.parent in nearest and element.tag != "main":
            nearest[element] = nearest[element.parent]
    return nearest


def _find_suspected_boilerplate(page: Page, boilerplate: set[Element]) -> set[Element]:
    """Forms, page headers and elements named like furniture, unless the page shows otherwise.

    A header inside an article is that article's own, and a section's id there is a mere anchor.
    """
    hinted = {
        elem
        for elem in page.elements
        if elem.claim not in (BoilerplateHint.NOTHING, BoilerplateHint.FURNITURE)
    }
    if not hinted:
        return set()
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    in_article = _find_elements_within(
        page, (elem for elem in page.elements if elem.tag in ARTICLE_TAGS)
    )
    hinted -= {
        elem for elem in hinted & in_article if elem.claim is BoilerplateHint.HEADER
    }

    hinted_ancestors = _find_hinted_ancestors(page, hinted.__contains__)
    if headline := _find_headline(blocks, hinted_ancestors):
        hinted -= set(
            _iter_self_and_ancestors(
                _find_misclassified_article(blocks, headline, hinted_ancestors)
            )
        )
        under_headline = _find_elements_within(
            page, [_find_heading_container(headline)]
        )
        hinted -= {
            elem
            for elem in hinted & under_headline
            if elem.claim is BoilerplateHint.SECTION_ID
        }
    hinted -= set(
        _iter_self_and_ancestors(
            _find_article_header(
                blocks, _find_hinted_ancestors(page, hinted.__contains__)
            )
        )
    )
    return set(_find_hinted_ancestors(page, hinted.__contains__))


def _find_heading_container(heading: Block) -> Element:
    """Return the element that contains a heading and the text it introduces."""
    ancestors = _iter_self_and_ancestors(heading.element.parent or heading.element)
    return next(elem for elem in ancestors if elem.tag not in ("header", "hgroup"))


def _unlink_headlines(page: Page) -> None:
    """Reset ``link_chars`` on a sole headline above paragraphs: it is a permalink, not a teaser."""
    headlines = [block for block in page.blocks if block.element.tag in ("h1", "h2")]
    if linked := [block for block in headlines if block.link_chars]:
        count_by_tag = {
            tag: _make_range_sum(b.element.tag == tag for b in page.blocks)
            for tag in ("h1", "h2")
        }
        count_paragraphs = _make_range_sum(map(_is_paragraph, page.blocks))
        for block in linked:
            container, tag = _find_heading_container(block), block.element.tag
            min_paragraphs = 1 if tag == "h1" and container.tag in ARTICLE_TAGS else 2
            if (
                count_by_tag[tag](container) == 1
                and count_paragraphs(container) >= min_paragraphs
            ):
                block.link_chars = 0


def _find_headline(
    blocks: list[Block], hinted_ancestors: dict[Element, Element]
) -> Block | None:
    """Return the highest-level heading outside page headers, preferring the first unhinted one."""
    in_header = {
        elem
        for elem, ancestor in hinted_ancestors.items()
        if ancestor.claim is BoilerplateHint.HEADER
    }
    headings = (
        block for block in blocks if block.is_heading and block.element not in in_header
    )
    return min(
        headings,
        key=lambda b: (b.element.tag, b.element in hinted_ancestors),
        default=None,
    )


def _find_misclassified_article(
    blocks: list[Block], headline: Block, hinted_ancestors: dict[Element, Element]
) -> Element | None:
    """Find an article container wrongly hinted as boilerplate by a class like ``ad-free``.

    It must hold the headline or lead paragraph, and more text than all unhinted blocks combined.
    """
    following_blocks = (
        block for block in blocks if block.element.start > headline.element.start
    )
    lead = next(filter(_is_paragraph, following_blocks), headline)
    char_counts = Counter()
    for block in blocks:
        char_counts[hinted_ancestors.get(block.element)] += block.plain_chars
    opening_blocks = (
        [headline, lead]
        if lead.element.start < _find_heading_container(headline).stop
        else [headline]
    )
    return max(
        [None, *(hinted_ancestors.get(block.element) for block in opening_blocks)],
        key=char_counts.__getitem__,
    )


def _find_article_header(
    blocks: list[Block], hinted_ancestors: dict[Element, Element]
) -> Element | None:
    """Find the header with an ``h1`` directly before content that does not start with a heading."""
    header = None
    for block in blocks:
        ancestor = hinted_ancestors.get(block.element)
        if not ancestor:
            return None if block.element.tag in HEADING_TAGS else header
        if (
            ancestor.claim is BoilerplateHint.HEADER
            and block.element.tag == "h1"
            and block.is_heading
        ):
            header = (
                ancestor if ancestor.parent.tag not in ("", "html", "body") else None
            )
        elif ancestor is not header:
            header = None
    return None


def _is_short(block: Block) -> bool:
    return len(block.text) <= _MAX_CAPTION_CHARS


def _is_paragraph(block: Block) -> bool:
    is_prose = not _is_short(block) or bool(_SENTENCE_END.search(block.text))
    return is_prose and block.plain_chars > block.link_chars and not block.is_heading


def _find_text_boxes(
    page: Page, excluded: set[Element]
) -> tuple[set[Element], set[Element]]:
    """Find plain-text divs with a class that are siblings of ``<p>`` paragraphs.

    Returns the single-block insets and the trailing boxes. Ads and user comments are embedded in
    articles this way, regardless of their class names.
    """
    classed_divs = [
        elem
        for elem in page.elements
        if elem.step.startswith("div.") and elem not in excluded
    ]
    if not classed_divs:
        return set(), set()
    paragraph_starts = defaultdict(list)
    for block in page.blocks:
        if block.element.tag == "p" and _is_paragraph(block):
            paragraph_starts[block.element.parent].append(block.element.start)
    count_structured = _make_range_sum(
        b.element.tag not in ("div", "p", *HEADING_TAGS) for b in page.blocks
    )
    boxes = [
        elem
        for elem in classed_divs
        if len(paragraph_starts[elem.parent]) > 1 and not count_structured(elem)
    ]
    trailing_boxes = {
        box
        for box in boxes
        if len(paragraph_starts[box.parent]) >= _MIN_ARTICLE_PARAGRAPHS
        and box.start == paragraph_starts[box.parent][-1] + 1
        and box.stop == box.parent.stop
        and box.step != box.parent.step
    }
    return {box for box in boxes if box.stop - box.start == 1}, trailing_boxes


def _find_repeated_records(
    page: Page, boilerplate: set[Element]
) -> tuple[set[Element], list[Element]]:
    """Find similar siblings that each have a caption and body text, such as comments and teasers.

    Returns all records, and those in groups where every member is attributed by a link or a date.
    Article sections are not records, because a plain heading does not count as a caption.
    """
    sibling_groups = defaultdict(list)
    for element in page.elements:
        has_blocks = element.stop > element.start
        if has_blocks and element.tag in _RECORD_TAGS and element not in boilerplate:
            first_element = page.blocks[element.start].element
            shape = element.tag, first_element.tag, first_element.depth - element.depth
            sibling_groups[element.parent, shape].append(element)
    repeated_groups = [
        members for members in sibling_groups.values() if len(members) > 1
    ]
    if not repeated_groups:
        return set(), []

    is_caption = [
        _is_short(block)
        and not block.is_heading
        and not _SENTENCE_END.search(block.text)
        for block in page.blocks
    ]
    count_captions = _make_range_sum(is_caption)
    count_headings = _make_range_sum(block.is_heading for block in page.blocks)
    count_attributions = _make_range_sum(
        caption
        and block.element.tag not in (*HEADING_TAGS, "figcaption")
        and bool(block.link_chars or _YEAR_OR_TIME.search(block.text))
        for caption, block in zip(is_caption, page.blocks)
    )
    records, attributed = set(), []
    for members in repeated_groups:
        if all(
            0 < count_captions(m) < m.stop - m.start and not count_headings(m)
            for m in members
        ):
            records.update(members)
            attributed += members if all(map(count_attributions, members)) else []
    return records, attributed


def _find_comments(page: Page, records: list[Element]) -> set[Element]:
    """Return the elements in ``records``, or in their whole container if it adds at most a title."""
    in_records = _find_elements_within(page, records)
    count_other = _make_range_sum(
        block.element not in in_records for block in page.blocks
    )
    count_other_long = _make_range_sum(
        not (b.element in in_records or _is_short(b)) for b in page.blocks
    )
    containers = {record.parent for record in records}
    return in_records | _find_elements_within(
        page, (c for c in containers if count_other(c) < 2 and not count_other_long(c))
    )


def _find_core_content(
    page: Page, excluded: set[Element]
) -> tuple[set[Element], set[Element]]:
    """Find the smallest container of the headline and its text, plus siblings of the same class.

    The core holds either most of the page's text or a standalone article. The second result is the
    scope in which the article may appear: the whole page in the first case, otherwise in or beside
    the core. If the page has no headings, the longest block is used as the headline.
    """
    root = page.elements[0]
    blocks = [b for b in page.blocks if b.element not in excluded]
    if not blocks:
        return {root}, {root}
    count_chars = _make_range_sum(
        0 if block.element in excluded else block.plain_chars for block in page.blocks
    )
    count_paragraphs = _make_range_sum(
        b.element not in excluded and _is_paragraph(b) for b in page.blocks
    )
    longest = max(blocks, key=lambda block: block.plain_chars)
    headings = (block for block in blocks if block.is_heading)
    headline = min(headings, key=lambda block: block.element.tag, default=longest)

    def is_standalone_article(elem: Element) -> bool:
        is_article = elem.tag == "article" and elem.stop - elem.start > 1
        return headline.is_heading and (
            is_article or count_paragraphs(elem) >= _MIN_ARTICLE_PARAGRAPHS
        )

    containers = _iter_self_and_ancestors(headline.element.parent or root)
    core = next(
        e
        for e in containers
        if is_standalone_article(e)
        or count_chars(e) >= _CORE_TEXT_FRACTION * count_chars(root)
    )
    matching_siblings = {
        elem
        for elem in page.elements
        if (elem.parent, elem.step) == (core.parent, core.step)
    }
    enclosing_articles = {
        elem for elem in _iter_self_and_ancestors(core) if elem.tag == "article"
    }
    scope = (
        matching_siblings | enclosing_articles
        if is_standalone_article(core)
        else {root}
    )
    return (
        {core} if core.step in ("div", "section", "td", "tr") else matching_siblings
    ), scope
