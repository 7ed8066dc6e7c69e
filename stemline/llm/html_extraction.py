"""Extract the main text of web pages using tag-path ratios.

Text blocks with the same role on a page share a root-to-leaf tag path. Article paths contain long,
punctuated text, while boilerplate paths such as menus and notices do not. Each path's ratios are
combined into one score and smoothed over the path tree, and paths scoring near the maximum are
kept. Each page is processed independently in the scan task, so no shuffle is needed.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import partial
from itertools import filterfalse

import pyarrow as pa
from pyspark.sql import DataFrame

from stemline.llm.columns import block_udf, valid_utf8_text, with_struct_fields
from stemline.llm.html_blocks import Block, Element, Page, parse_page

# Tags, roles and class or id keywords that mark an element as boilerplate.
ASIDE_TAGS = frozenset("aside dialog footer menu nav".split())
ASIDE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disqus foot footer form gdpr modal newsletter notice pager pagination popup
    promo related replies reply search share sharing side sidebar signup social sponsor sponsored
    subscribe widget
    """.split())
# Boilerplate keywords for the page header, where an <h1> may be the site name.
HEADER_WORDS = frozenset(
    "banner header masthead menu nav navbar navigation toolbar topbar".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure an article and are never its container.
INNER_TAGS = HEADING_TAGS | frozenset("""
    blockquote caption dd dl dt figcaption figure li ol p pre table tbody td th thead tr ul
    """.split())

# Fraction of a score propagated per step out of a container, and into a nested one.
OUTWARD_DECAY = 0.25
INWARD_DECAY = 0.6
# Score multiplier applied once per signal: next to the page title, in <main>, and in an article.
ARTICLE_WEIGHT = 6.0
# Blocks above this link density are treated as links and do not contribute to their path's score.
MAX_LINK_DENSITY = 0.7

_PUNCTUATION_RE = re.compile("[.,;:!?。，、；：！？،؟।]")


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a ``text`` column with the article extracted from each page's ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in
    page order. A path is kept if its smoothed score is at least ``threshold`` times the maximum, so
    tied paths are all kept. Null HTML or a page with only boilerplate yields an empty string.
    Malformed markup never raises an error. Duplicate rows get the same text.
    """
    extractor = block_udf(partial(_extract_block, threshold), "text string")
    return with_struct_fields(pages, extractor(valid_utf8_text("html")))


def _extract_block(threshold: float, pages: pa.Array) -> tuple[list[str]]:
    return ([extract_page_text(html, threshold) for html in pages.to_pylist()],)


@dataclass
class _TagPathStats:
    """Aggregated statistics for the blocks that share a tag path."""

    n_blocks: int = 0
    n_chars: int = 0
    n_linked: int = 0
    n_marks: int = 0
    containers: set[Element] = field(default_factory=set)

    def score(self) -> float:
        """Combine text length and punctuation, each normalized by block and container counts.

        The paragraphs of an article share a container, while teasers and comments have one each.
        """
        normalizer = math.sqrt(self.n_blocks * len(self.containers))
        length_ratio = (self.n_chars - self.n_linked + 1) / normalizer
        punctuation_ratio = 1 + self.n_marks / normalizer
        n_signals = max(
            elem.has_title + elem.in_main + elem.in_article for elem in self.containers
        )
        return length_ratio**0.75 * punctuation_ratio**0.25 * ARTICLE_WEIGHT**n_signals


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Extract the article text from a single page; see :func:`extract_main_text`."""
    page = parse_page(html)
    asides = _find_asides(page)
    blocks = [block for block in page.blocks if block.element not in asides]
    containers = _find_containers(page)

    path_stats: dict[int, _TagPathStats] = defaultdict(_TagPathStats)
    for block in filterfalse(_has_high_link_density, blocks):
        stats = path_stats[block.element.path]
        stats.n_blocks += 1
        stats.n_chars += len(block.text)
        stats.n_linked += block.n_linked
        stats.n_marks += len(_PUNCTUATION_RE.findall(block.text))
        stats.containers.add(containers[block.element])

    scores = _smooth_scores(
        path_stats, page.path_parents, {elem.path for elem in containers.values()}
    )
    min_score = threshold * max(scores)
    # Within the article, linked headings and paragraphs are content; other links are navigation.
    return " ".join(
        block.text
        for block in blocks
        if scores[block.element.path] >= min_score > 0
        and (
            not _has_high_link_density(block)
            or block.element.tag == "p"
            or block.element.tag in HEADING_TAGS
        )
    )


def _has_high_link_density(block: Block) -> bool:
    return block.n_linked > MAX_LINK_DENSITY * len(block.text)


def _smooth_scores(
    path_stats: dict[int, _TagPathStats], parents: list[int], container_paths: set[int]
) -> list[float]:
    """Propagate each path's score across its container, and with decay to more distant paths.

    This preserves an article's headings, lists and short lines. ``container_paths`` holds the paths
    of all containers. Parents must precede their children in ``parents``.
    """
    scores = [0.0] * len(parents)
    for stats in path_stats.values():
        score = stats.score()
        for container in stats.containers:
            scores[container.path] = max(scores[container.path], score)
    for path in range(len(parents) - 1, 0, -1):
        scores[parents[path]] = max(scores[parents[path]], OUTWARD_DECAY * scores[path])
    for path in range(1, len(parents)):
        decay = (
            (INWARD_DECAY if parents[path] else OUTWARD_DECAY)
            if path in container_paths
            else 1.0
        )
        scores[path] = max(scores[path], decay * scores[parents[path]])
    return scores


def _find_containers(page: Page) -> dict[Element, Element]:
    """Map each element to the candidate article container for its own text."""
    root, *descendants = page.elements
    enclosing, containers = {root: root}, {root: root}
    for element in descendants:
        parent = element.parent
        # A cell with child blocks belongs to a layout table; one with plain text to a data table.
        is_inner = element.tag in INNER_TAGS and not (
            element.tag == "td" and element.has_children
        )
        # An article body often has its own wrapper element next to the title.
        is_body = (
            parent.has_title
            and parent is not root
            and 2 * element.n_chars > parent.n_chars
        )
        is_section = element.tag == "section" and (
            parent.in_article or parent.has_title
        )
        inherits_container = (
            is_inner or is_body or is_section or enclosing[parent].tag == "article"
        )
        enclosing[element] = enclosing[parent] if inherits_container else element
        is_line = (
            not element.has_children and parent is not root and element.tag != "article"
        )
        containers[element] = enclosing[parent] if is_line else enclosing[element]
    return containers


def _find_asides(page: Page) -> set[Element]:
    """Return the elements whose markup identifies them as boilerplate."""
    root, *descendants = page.elements
    asides, header_elements = set(), set()
    for element in descendants:
        # A wrapper such as <div class="with-sidebar"> or <form> may contain the whole article.
        wraps_page = element.holds_title and 2 * element.n_chars > root.n_chars
        if (
            element.parent in asides
            or element.tag in ASIDE_TAGS
            or element.hidden
            or not (element.holds_title or ASIDE_WORDS.isdisjoint(element.words))
            or not (
                wraps_page
                or element.heads_article
                or HEADER_WORDS.isdisjoint(element.words)
            )
        ):
            asides.add(element)
        elif element.heads_article or element.parent in header_elements:
            header_elements.add(element)
    # In an article's own header, only headings count as article text.
    return asides | {
        element for element in header_elements if element.tag not in HEADING_TAGS
    }
