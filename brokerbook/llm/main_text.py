"""Extract the main text of a web page by scoring its element tree.

Each paragraph gets points for its length and commas, which propagate to its ancestors with decreasing weight.
A container's score is penalized for its link density and for every enclosing element with a boilerplate name.
The best container is kept, along with the siblings that continue it. Extraction is one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import compress, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from brokerbook.llm.arrays import to_numpy
from brokerbook.llm.batches import apply_arrow_udf, expand_struct
from brokerbook.llm.page_tree import BLOCK_TAGS, HEADINGS, Element, PageTree

# Elements that are never part of an article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav noscript object select svg template video".split()
)
# Tokens in a class, id or role that indicate boilerplate, a header, or the article.
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies dialog discussion disqus foot footer
    gdpr login masthead menu menubar modal nav navbar navigation newsletter notice overlay pager pagination popup promo
    recommended related replies reply respond responses share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
HEADER_NAMES = frozenset(["head", "header"])
ARTICLE_NAMES = frozenset(
    "article blog body content entry main post story text".split()
)
PARAGRAPH_TAGS = HEADINGS | {"blockquote", "p", "pre"}
# Lists, tables and quotations are parts of an article, not its container.
ARTICLE_PART_TAGS = frozenset("blockquote dl figure ol table tbody thead tr ul".split())

# The fraction of a paragraph's points added to its container and to each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_BONUS = 25
TITLE_FACTOR = 1.5
# Score multipliers inside an element with a boilerplate name, and inside an ambiguous element: a form, or one
# with both boilerplate and article names.
BOILERPLATE_FACTOR = 0.02
AMBIGUOUS_FACTOR = 0.2
MAX_BOILERPLATE_SCORE = 2
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_POINTS = 5
# Below this many points, a container with a boilerplate name is rejected even if the page has no other content.
MIN_BOILERPLATE_POINTS = 8
MIN_SIBLING_CHARS = 80
MAX_LINK_DENSITY = 0.5

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" describe an element's contents or topic, not its role.
_MODIFIER = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*|\bcomments[-_](?:open|closed)\b"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """A paragraph or other span of text, and the block element that contains it."""

    element: Element
    text: str


class Region(NamedTuple):
    """The page or a penalized subtree, excluding nested penalized subtrees. Its scores are scaled by ``factor``."""

    root: Element
    factor: float


Regions = dict[Element, Region]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article extracted from ``html``: one block per line in page order, whitespace collapsed.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    A null, empty or boilerplate-only page yields an empty string. Pages of any length or depth are parsed in full,
    unclosed tags end with their parent, and ties between containers go to the first. Each row is processed
    independently.
    """

    def extract_batch(html_column: pa.Array) -> list:
        return [[extract_article_text(html or "") for html in to_numpy(html_column)]]

    return expand_struct(pages, apply_arrow_udf(extract_batch, "text string", "html"))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    tree = PageTree(html)
    regions = _assign_regions(tree)
    blocks = _measure_blocks(tree, regions)
    if not blocks:
        return ""
    points = _compute_container_points(blocks, ANCESTOR_WEIGHTS, regions)
    title_parents = {
        block.element.parent for block in blocks if block.element.tag == "h1"
    }
    best = max(
        points,
        key=lambda container: _score_container(
            container,
            points[container],
            container in title_parents,
            regions[container].factor,
        ),
    )
    if _is_boilerplate(best, points[best], regions) or (
        best.link_density > MAX_LINK_DENSITY and not _is_article(best)
    ):
        return ""
    article = _expand_to_article(best, regions[best].root)
    enclosing_regions = {
        regions[ancestor] for ancestor in _iter_self_and_ancestors(best)
    }
    blocks = [block for block in blocks if regions[block.element] in enclosing_regions]
    direct_points = _compute_container_points(blocks, ANCESTOR_WEIGHTS[:1], regions)
    selected = set(
        _with_siblings(
            tree,
            article,
            direct_points,
            max(MIN_SIBLING_POINTS, SIBLING_SCORE_RATIO * points[best]),
        )
    )
    for element in tree.elements:
        if element.parent in selected and not _is_link_list(element, article):
            selected.add(element)
    return "\n".join(block.text for block in blocks if block.element in selected)


def _assign_regions(tree: PageTree) -> Regions:
    """Map each element to its region, skipping hidden elements, boilerplate tags and their descendants."""
    root, *elements = tree.elements
    regions = {root: Region(root, 1.0)}
    in_article = set()
    for element in elements:
        if (
            element.parent not in regions
            or element.tag in BOILERPLATE_TAGS
            or _is_hidden(element)
        ):
            continue
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
        parent_region = regions[element.parent]
        factor = _name_penalty_factor(element, element in in_article)
        if element.tag == "main" and parent_region.factor < 1:
            regions[element] = Region(element, 1.0)
        else:
            regions[element] = (
                Region(element, parent_region.factor * factor)
                if factor < 1
                else parent_region
            )
    return regions


def _name_penalty_factor(element: Element, in_article: bool) -> float:
    """Return the score multiplier for a block element's name. Inline elements are part of a sentence, so are exempt."""
    if element.tag not in BLOCK_TAGS or element.tag in ("body", "html", "main"):
        return 1.0
    names = _get_name_tokens(element)
    if names & BOILERPLATE_NAMES or (
        not in_article and (element.tag == "header" or names & HEADER_NAMES)
    ):
        # Check each class separately: "post sidebar-left" includes an article class; "post-comments" does not.
        class_tokens = map(_tokenize_names, element.attributes.get("class", "").split())
        has_article_class = any(
            tokens & ARTICLE_NAMES and not tokens & (BOILERPLATE_NAMES | HEADER_NAMES)
            for tokens in class_tokens
        )
        return AMBIGUOUS_FACTOR if has_article_class else BOILERPLATE_FACTOR
    return AMBIGUOUS_FACTOR if element.tag == "form" else 1.0


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    hidden_by_style = (
        "style" in attributes and _HIDDEN_STYLE.search(attributes["style"]) is not None
    )
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or hidden_by_style
    )


def _measure_blocks(tree: PageTree, regions: Regions) -> list[Block]:
    """Return the text blocks of all regions, and add their sizes in place to their ancestors within the region."""
    blocks = []
    for element, all_runs in tree.blocks:
        runs = [run for run in all_runs if run.element in regions]
        if text := " ".join("".join(run.text for run in runs).split()):
            blocks.append(Block(element, text))
            element.blocks += 1
            element.chars += len(text)
            element.link_chars += sum(
                len(" ".join(run.text.split())) for run in runs if run.in_link
            )
    for element, region in reversed(regions.items()):
        if element is not region.root:
            element.parent.blocks += element.blocks
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
    return blocks


def _compute_container_points(
    blocks: list[Block], weights: Sequence[float], regions: Regions
) -> dict[Element, float]:
    """Sum the weighted points that each container receives from the blocks in its own region."""
    points = defaultdict(float)
    for element, text in blocks:
        block_points = (
            min(len(text) / 25, 1)
            + min(len(text) // 100, 3)
            + sum(map(text.count, ",،，、"))
        )
        is_paragraph = element.tag in PARAGRAPH_TAGS or (
            element.blocks == 1 and not _is_article(element)
        )
        container = (
            element.parent
            if is_paragraph and element is not regions[element].root
            else element
        )
        for weight, ancestor in zip(
            weights, _iter_self_and_ancestors(container, regions[element].root)
        ):
            points[ancestor] += weight * block_points
    return points


def _score_container(
    element: Element, points: float, has_title: bool, factor: float
) -> float:
    points *= TITLE_FACTOR if has_title else 1
    score = (
        (points + ARTICLE_BONUS * _is_article(element))
        * (1 - element.link_density)
        * factor
    )
    # Saturate boilerplate scores so that even a long comment thread ranks below one good paragraph elsewhere.
    return (
        score / (1 + score / MAX_BOILERPLATE_SCORE)
        if factor <= BOILERPLATE_FACTOR
        else score
    )


def _is_boilerplate(best: Element, points: float, regions: Regions) -> bool:
    """Check whether ``best`` is in a boilerplate region and either has little text or the page marks another article."""
    if regions[best].factor > BOILERPLATE_FACTOR:
        return False
    article_mask = (
        element.tag in ("article", "main") and region.factor == 1
        for element, region in regions.items()
    )
    return points < MIN_BOILERPLATE_POINTS or not set(
        compress(regions, article_mask)
    ) <= set(_iter_self_and_ancestors(best))


def _expand_to_article(best: Element, root: Element) -> Element:
    """Expand a section, list or table to its enclosing article, including any wrappers that add no other text."""
    nearest_ancestors = islice(
        _iter_self_and_ancestors(best, root), len(ANCESTOR_WEIGHTS)
    )
    article = next(
        (element for element in nearest_ancestors if element.tag == "article"), best
    )
    while article is not root and (
        article.tag in ARTICLE_PART_TAGS or article.parent.chars == article.chars
    ):
        article = article.parent
    return article


def _with_siblings(
    tree: PageTree,
    best: Element,
    direct_points: dict[Element, float],
    min_points: float,
) -> list[Element]:
    """Return the best container and the siblings that continue its text.

    Only a container's direct paragraphs count towards ``min_points``, which excludes lists of teasers or replies.
    """

    def is_continuation(sibling: Element) -> bool:
        has_min_points = direct_points.get(sibling, 0) >= min_points
        same_tag_and_class = (sibling.tag, sibling.attributes.get("class")) == (
            best.tag,
            best.attributes.get("class"),
        )
        if best.tag in ("article", "main"):
            return same_tag_and_class and has_min_points
        if sibling.tag in PARAGRAPH_TAGS:
            return sibling.tag == "h1" or sibling.chars >= MIN_SIBLING_CHARS
        return has_min_points or (
            same_tag_and_class and ("class" in best.attributes or best.tag == "section")
        )

    siblings = [element for element in tree.elements if element.parent is best.parent]
    siblings = [
        element
        for element in siblings
        if element is best or element.link_density <= MAX_LINK_DENSITY / 2
    ]
    selected = {
        i
        for i, element in enumerate(siblings)
        if element is best or is_continuation(element)
    }
    # Also include headings, short paragraphs and lists that lie between two selected siblings.
    span = range(min(selected), max(selected) + 1)
    return [
        siblings[i]
        for i in span
        if i in selected or siblings[i].tag in PARAGRAPH_TAGS | ARTICLE_PART_TAGS
    ]


def _is_link_list(element: Element, article: Element) -> bool:
    is_container = element.tag in ("div", "ol", "section", "table", "ul")
    return (
        is_container
        and element.link_density > MAX_LINK_DENSITY
        and element.chars < article.chars
    )


def _is_article(element: Element) -> bool:
    if element.tag in ("body", "html"):
        return False
    return element.tag in ("article", "main") or bool(
        _get_name_tokens(element) & ARTICLE_NAMES
    )


def _get_name_tokens(element: Element) -> set[str]:
    """Tokenize an element's class, id, role and itemprop. A heading's id is ignored, as it only repeats its text."""
    if not element.attributes:
        return set()
    keys = (
        ("class", "role")
        if element.tag in HEADINGS
        else ("class", "id", "role", "itemprop")
    )
    return _tokenize_names(" ".join(element.attributes.get(key, "") for key in keys))


def _tokenize_names(names: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", names))}


def _iter_self_and_ancestors(
    element: Element | None, root: Element | None = None
) -> Iterator[Element]:
    while element:
        yield element
        element = None if element is root else element.parent
