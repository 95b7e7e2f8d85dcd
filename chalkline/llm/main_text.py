"""Main text extraction from web pages using tag-path ratios.

The method follows Wu et al., "Web News Extraction via Path Ratios" (2013). An article's paragraphs share a
root-to-leaf tag path with high text and punctuation density, while menus, teasers and comments spread little
text over many nodes. Each page is processed independently, so no shuffle is needed and a page's text does
not depend on the other pages.
"""

import re
from collections import Counter, defaultdict
from statistics import geometric_mean

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from chalkline.llm.frames import sanitize_text
from chalkline.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks

# Sentence and clause punctuation in Latin, Arabic, Indic and East Asian scripts.
_PUNCTUATION = re.compile("[.,;:!?،؛؟।。、，；：！？]")
# Tags that structure body text, and tags that may be embedded in it, as opposed to page layout tags.
_PROSE_TAGS = HEADING_TAGS | {
    "blockquote",
    "dd",
    "dl",
    "dt",
    "hgroup",
    "li",
    "ol",
    "p",
    "pre",
    "ul",
}
_WITHIN_PROSE_TAGS = _PROSE_TAGS | {
    "caption",
    "figcaption",
    "figure",
    "table",
    "tbody",
    "td",
    "tfoot",
    "th",
    "thead",
    "tr",
}

_NEIGHBOUR_WEIGHT = 0.9
_OUTSIDE_ARTICLE_WEIGHT = 0.2
# Applies to blocks outside the article whose tag path also occurs inside it.
_CONTINUED_WEIGHT = 0.7
_SINGLE_BLOCK_WEIGHT = 0.2


def extract_main_text(
    pages: DataFrame, threshold: float = 0.4, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the page's article blocks in document order, separated by blank lines.

    A block is kept if its smoothed path score is at least ``threshold`` times the page's highest. Scripts,
    hidden elements and anything marked up as a menu, advert, comment or similar are always excluded.
    Character references are decoded and whitespace inside a block is collapsed. Unclosed and unmatched tags
    are tolerated. Null, empty and article-less pages yield an empty string; duplicate rows are processed
    independently.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(page.as_py(), threshold) for page in pages),
            pa.string(),
            size=len(pages),
        )

    return pages.withColumn("text", extract(sanitize_text(html_column)))


def extract_page_text(html: str, threshold: float) -> str:
    """Select the content blocks of one page and join them."""
    elements, blocks = parse_blocks(html)
    blocks, containers = _remove_boilerplate(elements, blocks), _find_containers(
        elements
    )
    path_scores = _score_paths(
        blocks, containers, _find_article_elements(elements, blocks, containers)
    )
    scored_blocks = [
        pair
        for pair in zip(blocks, path_scores, strict=True)
        if pair[1] > 0 or pair[0].element.tag == "h1"
    ]
    blocks = [block for block, _ in scored_blocks]
    scores = _smooth_scores(containers, blocks, [score for _, score in scored_blocks])
    min_score = threshold * max(scores, default=0)
    return "\n\n".join(
        block.text
        for block, score in zip(blocks, scores, strict=True)
        if 0 < score >= min_score
    )


def _score_paths(
    blocks: list[Block],
    containers: dict[Element, Element],
    article_elements: set[Element],
) -> list[float]:
    """Score each block by the fused ratios of its tag path, down-weighting blocks outside the article.

    A path is scored separately inside and outside the article, since comments may be nested as deeply as
    paragraphs.
    """
    keys = [
        (_get_block_path(block), block.element in article_elements) for block in blocks
    ]
    blocks_by_key = defaultdict(list)
    for key, block in zip(keys, blocks, strict=True):
        blocks_by_key[key].append(block)
    path_scores = {}
    for (path, in_article), path_blocks in blocks_by_key.items():
        outside_weight = (
            _CONTINUED_WEIGHT
            if (path, True) in blocks_by_key
            else _OUTSIDE_ARTICLE_WEIGHT
        )
        path_scores[path, in_article] = _fuse_ratios(path_blocks, containers) * (
            1 if in_article else outside_weight
        )
    return [path_scores[key] for key in keys]


def _find_article_elements(
    elements: list[Element], blocks: list[Block], containers: dict[Element, Element]
) -> set[Element]:
    """Return the elements marked up as the article, falling back to those around the longest headline.

    The fallback is the smallest enclosing subtree whose body text reaches the effective length of every
    container on the page, so an element with just the headline and a byline is skipped.
    """
    headlines = [block for block in blocks if block.element.tag == "h1"]
    if not headlines or any(block.element.in_article for block in blocks):
        return {element for element in elements if element.in_article}
    subtree_chars = Counter()
    lengths_by_container = defaultdict(list)
    for block in blocks:
        chars = (
            0
            if block.element.tag in HEADING_TAGS
            else max(0, len(block.text) - block.link_chars)
        )
        subtree_chars[block.element] += chars
        lengths_by_container[containers[block.element]].append(chars)
    for element in reversed(elements[1:]):
        subtree_chars[element.parent] += subtree_chars[element]
    min_chars = max(map(_effective_text_length, lengths_by_container.values()))
    article_root = max(headlines, key=lambda block: len(block.text)).element
    while subtree_chars[article_root] < min_chars:
        article_root = article_root.parent
    subtree = {article_root}
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _effective_text_length(lengths: list[int]) -> float:
    """Sum a container's block lengths, capping the longest relative to the rest as it may be a notice."""
    max_length = max(lengths)
    remaining_length = sum(lengths) - max_length
    return remaining_length + min(
        max_length, remaining_length + _SINGLE_BLOCK_WEIGHT * max_length
    )


def _get_block_path(block: Block) -> tuple[int, bool]:
    """Return a block's tag path, and whether it is a non-paragraph block that is at least half link text."""
    return block.element.path, block.element.tag != "p" and 2 * block.link_chars >= len(
        block.text
    )


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop blocks in boilerplate elements (``is_frame`` or ``is_insert``), except for article wrappers.

    A wrapper has multiple blocks and contains at least two of: the whole marked-up article, the last
    headline, and most of the text. An ``is_frame`` element that contains every block of a multi-block page
    is also a wrapper.
    """
    headline = next(
        (block for block in reversed(blocks) if block.element.tag == "h1"), None
    )
    subtree_stats = defaultdict(Counter)
    for block in blocks:
        chars = len(block.text) - block.link_chars
        in_article = int(block.element.in_article)
        subtree_stats[block.element].update(
            chars=chars, blocks=1, marked=in_article, headline=int(block is headline)
        )
    for element in reversed(elements[1:]):
        if element in subtree_stats:
            subtree_stats[element.parent].update(subtree_stats[element])
    page_stats = subtree_stats[elements[0]]
    dropped = set()
    for element in elements:
        if element.parent in dropped:
            dropped.add(element)
        elif element.is_frame or element.is_insert:
            stats = subtree_stats[element]
            wrapper_signals = (
                (0 < stats["marked"] == page_stats["marked"])
                + stats["headline"]
                + (stats["chars"] > 0.7 * page_stats["chars"])
            )
            wraps_page = element.is_frame and stats["blocks"] == page_stats["blocks"]
            if stats["blocks"] < 2 or not (wrapper_signals >= 2 or wraps_page):
                dropped.add(element)
    return [block for block in blocks if block.element not in dropped]


def _find_containers(elements: list[Element]) -> dict[Element, Element]:
    """Map each element, in document order, to the layout element whose body text it belongs to."""
    containers = {}
    for element in elements:
        is_wrapper = element.tag == "div" and element.children == 1
        inherits_container = (
            element.tag in _PROSE_TAGS or is_wrapper or _is_article_part(element)
        )
        containers[element] = (
            containers[element.parent] if inherits_container else element
        )
    return containers


def _is_article_part(element: Element) -> bool:
    return (
        element.tag == "section"
        and element.parent.tag in ("article", "section")
        and element.in_article
    )


def _fuse_ratios(blocks: list[Block], containers: dict[Element, Element]) -> float:
    """Return the geometric mean of a path's text and punctuation counts per block and per container.

    A path that is at least half link text scores 0.
    """
    link_chars = sum(block.link_chars for block in blocks)
    text_chars = sum(len(block.text) for block in blocks) - link_chars
    if text_chars <= link_chars:
        return 0.0
    punctuation_count = 1 + sum(
        len(_PUNCTUATION.findall(block.text)) for block in blocks
    )
    # Adding 1 to the block count ranks a single notice below a sequence of paragraphs. Squaring the container
    # count does the same for teasers and comments.
    denominators = (
        len(blocks) + 1,
        len({containers[block.element] for block in blocks}) ** 2,
    )
    return geometric_mean(
        [
            total / count
            for total in (text_chars, punctuation_count)
            for count in denominators
        ]
    )


def _smooth_scores(
    containers: dict[Element, Element], blocks: list[Block], scores: list[float]
) -> list[float]:
    """Propagate scores from neighbouring paths to short blocks.

    Lists, quotes and tables inherit the score of the surrounding body text, decayed at each nesting level.
    A heading inherits from the blocks that follow it in its container.
    """
    context_scores = defaultdict(float)
    for block, score in zip(blocks, scores, strict=True):
        container = containers[block.element]
        context_scores[container] = max(context_scores[container], score)
    for element in containers:
        if element.tag in _WITHIN_PROSE_TAGS or _is_article_part(element):
            context_scores[element] = max(
                context_scores[element],
                _NEIGHBOUR_WEIGHT * context_scores[element.parent],
            )
    following_scores = defaultdict(float)
    smoothed = []
    for block, score in zip(reversed(blocks), reversed(scores), strict=True):
        element = block.element
        if element.tag in HEADING_TAGS:
            container = containers[element]
            inherited_score = (
                _NEIGHBOUR_WEIGHT
                * following_scores[
                    container.parent if container.tag == "header" else container
                ]
            )
        else:
            inherited_score = context_scores[element]
        smoothed.append(max(score, inherited_score))
        while element is not None and following_scores[element] < smoothed[-1]:
            following_scores[element], element = smoothed[-1], element.parent
    return smoothed[::-1]
