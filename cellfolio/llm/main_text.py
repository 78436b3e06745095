"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalized by the share of link text. The container
with the largest sum of child densities is the article's core. The minimum density on the path from
the core to the body is the threshold: additional article sections must reach it, and link lists
inside the article are dropped if they fall below it.

Density cannot distinguish a long comment or cookie notice from prose, so elements that the markup
identifies as boilerplate count as tags without text. Pages are processed independently, in a single
scan with no shuffle.
"""

import math
from collections import defaultdict
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.llm.frames import limit_arrow_batch_size, to_utf8, with_struct_fields
from cellfolio.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Page,
)

_POST_TAGS = frozenset({"article", "div", "li"})
_SECTION_HEADINGS = frozenset({"h1", "h2", "h3"})
_MAX_SIGNATURE_LENGTH = 40


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add each page's article ``text`` and its length, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined in page order with a blank line. A single line break counts as whitespace,
    and two end a block.

    Null, empty and boilerplate-only pages produce an empty string. Pages of any length or depth are
    parsed in full, even if malformed. Density ties are resolved to the first container, and
    duplicate rows are preserved.
    """

    def extract_batch(values: pa.Array) -> pa.Array:
        texts = (
            extract_article_text(value.as_py().decode(errors="replace"))
            for value in values
        )
        return pa.array(texts, pa.string(), size=len(values))

    limit_arrow_batch_size(pages.sparkSession)
    text = F.arrow_udf(extract_batch, "string")(to_utf8(html_column))
    extracted = with_struct_fields(pages, F.struct(text.alias("text")))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(html)
    _mark_boilerplate(page.elements)
    _compute_densities(page.elements)
    content = _select_content_elements(page.elements)
    blocks = (
        " ".join(
            "".join(text for element, text in fragments if element in content).split()
        )
        for is_text, fragments in groupby(page.pieces, bool)
        if is_text
    )
    return "\n\n".join(filter(None, blocks))


def _mark_boilerplate(elements: list[Element]) -> None:
    """Unflag article wrappers, flag comment threads, and propagate the flag to descendants."""
    prose_chars = {
        element: 0 if element.in_link else element.own_chars for element in elements
    }
    article_containers = {element for element in elements if element.in_article}
    for element in reversed(elements[1:]):
        prose_chars[element.parent] += prose_chars[element]
        element.parent.has_headline |= element.has_headline
        element.parent.has_main |= element.has_main
        if element in article_containers:
            article_containers.add(element.parent)

    threads = _find_comment_threads(elements, prose_chars)
    for element in elements[1:]:
        is_main_content = (
            element.has_headline and 2 * prose_chars[element] > prose_chars[elements[0]]
        )
        if element.has_main or (
            is_main_content
            and (element in article_containers or not article_containers)
        ):
            element.is_furniture = False
        element.is_furniture |= element.parent.is_furniture or element in threads


def _find_comment_threads(
    elements: list[Element], prose_chars: dict[Element, int]
) -> set[Element]:
    """Find comment threads that the markup does not label, which can be longer than the article.

    A thread follows the container with the headline and paragraphs, and most of its text is in
    posts: containers that start with a short signature, such as an author name or a date.
    """
    first_text_elements = {}
    post_lengths = defaultdict(list)
    for element in reversed(elements):
        if element.own_chars:
            first_text_elements[element] = element
        if first := first_text_elements.get(element):
            first_text_elements[element.parent] = first
            has_signature = (
                first.tag not in _SECTION_HEADINGS
                and first.own_chars <= _MAX_SIGNATURE_LENGTH
            )
            if has_signature and first is not element and element.tag in _POST_TAGS:
                post_lengths[element.parent].append(prose_chars[element])

    threads, seen_article_parents = set(), set()
    for element in elements[1:]:
        lengths = post_lengths.get(element, ())
        if (
            element.parent in seen_article_parents
            and len(lengths) > 1
            and 5 * sum(lengths) > 4 * prose_chars[element]
        ):
            threads.add(element)
        if (
            element.tag == "p"
            and element.parent.has_headline
            and element.parent.tag != "header"
        ):
            seen_article_parents.add(element.parent.parent)
    return threads


def _compute_densities(elements: list[Element]) -> None:
    """Aggregate counts per subtree, then set each element's density and sum of child densities."""
    for element in reversed(elements):
        if element.in_link or not element.is_furniture:
            element.chars += element.own_chars
            element.link_chars += element.own_chars * element.in_link
        if (parent := element.parent) and not element.is_hidden:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.tags += element.tags + 1
            parent.link_tags += element.link_tags + (element.tag == "a")

    link_share = elements[0].link_chars / max(elements[0].chars, 1)
    for element in elements:
        if element.chars and not element.is_furniture:
            counts = element.chars, element.tags, element.link_chars, element.link_tags
            element.density = _composite_text_density(*counts, link_share)
            # Text directly inside a container counts as an additional child.
            element.density_sum += _composite_text_density(
                element.own_chars, 0, 0, 0, link_share
            )
            if element.parent:
                element.parent.density_sum += element.density


def _composite_text_density(
    chars: int, tags: int, link_chars: int, link_tags: int, link_share: float
) -> float:
    """Compute composite text density, clamping divisors to 1; ``link_share`` is page-wide."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    non_link_chars = max(chars - link_chars, 1)
    link_chars = max(link_chars, 1)
    base = math.log(chars / non_link_chars * link_chars + link_share * chars + math.e)
    return chars / tags * math.log(chars / link_chars * tags / max(link_tags, 1), base)


def _select_content_elements(elements: list[Element]) -> set[Element]:
    """Return the elements whose direct text belongs to the article."""
    containers = [
        e for e in elements if e.tag in CONTAINER_TAGS and e.chars > e.link_chars
    ]
    if not containers:
        return set()
    article_containers = [element for element in containers if element.in_article]
    path = [
        max(article_containers or containers, key=lambda element: element.density_sum)
    ]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(element.density for element in path)

    article = next((element for element in path if element.tag == "article"), None)
    roots = (
        {article}
        if article
        else {path[0], *_find_related_content(elements, path, threshold)}
    )
    content = set()
    for element in elements:
        is_link_list = (
            element.tag in CONTAINER_TAGS and 2 * element.link_chars > element.chars
        )
        is_noise = element.is_furniture or (
            is_link_list and element.density < threshold
        )
        if element in roots or (element.parent in content and not is_noise):
            content.add(element)
    return content


def _find_related_content(
    elements: list[Element], path: list[Element], threshold: float
) -> list[Element]:
    """Find the headline and similar high-density siblings of a core outside any ``article``."""
    core = path[0]
    path_child_by_parent = {
        element.parent: element for element in path[:2] if element.parent
    }
    related = []
    for element in elements:
        if (
            sibling := path_child_by_parent.get(element.parent, element)
        ) is element or element.is_furniture:
            continue
        in_core_wrapper = sibling is core and element.parent.tag != "body"
        has_distinct_markup = sibling.classes or sibling.tag == "section"
        is_similar = has_distinct_markup and (element.tag, element.classes) == (
            sibling.tag,
            sibling.classes,
        )
        is_title = element.has_headline and not sibling.has_headline
        is_heading = (
            in_core_wrapper and element.tag in HEADING_TAGS and not core.has_headline
        )
        is_continuation = is_similar or (
            in_core_wrapper and element.tag in PARAGRAPH_TAGS
        )
        if is_title or is_heading or (is_continuation and element.density >= threshold):
            related.append(element)
    return related
