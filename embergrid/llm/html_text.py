"""Main text extraction from web pages using two-pass, rule-based block classification (after Pomikálek 2011).

The first pass classifies each block independently by link density, length and stop word density, with looser
thresholds for blocks inside the article. The second pass resolves blocks that are too short to classify using their
nearest classified neighbors. Both passes cover every block not marked as boilerplate, inside or outside the article.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from embergrid.llm.batches import with_arrow_columns, to_python_list, sanitize_text
from embergrid.llm.html_blocks import parse_blocks
from embergrid.llm.page_layout import ARTICLE, INSERT, SURROUNDINGS, Block

GOOD = "good"
NEARLY_GOOD = "nearly good"
SHORT = "short"
BAD = "bad"

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we with
    auch auf aus bei das dem den der des die ein eine er es für im ist mit nach nicht sich sie und von war wie zu
    au aux avec ce dans de du elle en est et il la le les ne par pas pour qui que se sont sur un une
    al como con del el las lo los más no para pero por su sus una y
    """.split())


class BlockRules(NamedTuple):
    """First-pass thresholds. Lengths are in characters; densities are fractions of characters or words."""

    stop_words: frozenset[str] = STOP_WORDS
    max_link_density: float = 0.33
    max_article_link_density: float = 0.6
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add `text`, the main content blocks of the full `html` in document order, separated by blank lines.

    The text is empty if the page is null, is empty or has no main content. Unclosed, misnested and truncated markup
    of any length or depth is parsed on a best-effort basis. No other column is read, duplicate rows get the same
    text, and empty input produces empty output.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        return (
            [[main_text(html, rules) for html in to_python_list(batch)]]
            for batch in batches
        )

    return with_arrow_columns(
        pages, sanitize_text("html"), "text string", extract_batches
    )


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single page."""
    blocks = _drop_inline_boilerplate(parse_blocks(html))
    keep_mask = propagate_labels(
        blocks, [classify_block(block, rules) for block in blocks]
    )
    return "\n\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def classify_block(block: Block, rules: BlockRules) -> str:
    """Classify a block independently of its neighbors."""
    in_article = block.place == ARTICLE
    max_link_density = (
        rules.max_article_link_density if in_article else rules.max_link_density
    )
    if block.place in (SURROUNDINGS, INSERT):
        return BAD
    if block.link_density > max_link_density and not (in_article and block.is_heading):
        return BAD
    if len(block.text) < rules.short_length:
        return BAD if block.link_density and not in_article else SHORT
    words = block.text.lower().split()
    stop_density = sum(
        word.rstrip(".,;:!?") in rules.stop_words for word in words
    ) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return GOOD
    if stop_density >= rules.low_stop_density:
        return GOOD if in_article else NEARLY_GOOD
    return SHORT if block.is_heading else NEARLY_GOOD if in_article else BAD


def propagate_labels(blocks: list[Block], labels: list[str]) -> list[bool]:
    """Resolve ambiguous labels from the nearest good or bad neighbors and return a keep flag for each block.

    A nearly good block needs one good neighbor, unless the article (or the page, for blocks outside the article)
    has no good block. A short block then needs two good neighbors, or one inside the article, whose boundaries
    count as good. A heading is kept if the content it introduces is kept.
    """
    article_indices = [i for i, block in enumerate(blocks) if block.place == ARTICLE]
    article_lacks_good = all(labels[i] != GOOD for i in article_indices)
    page_lacks_good = GOOD not in labels
    labels = list(labels)
    for i, neighbors in enumerate(_find_neighbor_labels(labels, BAD)):
        if labels[i] == NEARLY_GOOD:
            lenient = (
                article_lacks_good if blocks[i].place == ARTICLE else page_lacks_good
            )
            labels[i] = GOOD if lenient or GOOD in neighbors else BAD
    article_neighbors = dict(
        zip(
            article_indices,
            _find_neighbor_labels([labels[i] for i in article_indices], GOOD),
        )
    )
    keep_mask, article_started = [], False
    for i, neighbors in enumerate(_find_neighbor_labels(labels, BAD)):
        prev_label, next_label = article_neighbors.get(i, neighbors)
        if labels[i] != SHORT:
            keep_mask.append(labels[i] == GOOD)
        elif blocks[i].is_heading:
            keep_mask.append(
                next_label == GOOD or i in article_neighbors and not article_started
            )
        else:
            keep_mask.append(
                GOOD in (prev_label, next_label)
                if i in article_neighbors
                else prev_label == next_label == GOOD
            )
        article_started |= keep_mask[i] and i in article_neighbors
    return keep_mask


def _drop_inline_boilerplate(blocks: list[Block]) -> list[Block]:
    """Drop ads, credits and any boilerplate within the article, as they carry no signal about adjacent blocks."""
    article_indices = [i for i, block in enumerate(blocks) if block.place == ARTICLE]
    article_span = (
        range(article_indices[0], article_indices[-1]) if article_indices else ()
    )
    return [
        block
        for i, block in enumerate(blocks)
        if not (
            block.place == INSERT or block.place == SURROUNDINGS and i in article_span
        )
    ]


def _find_neighbor_labels(labels: list[str], default: str) -> Iterator[tuple[str, str]]:
    """Return the nearest good or bad label before and after each block, or `default` if there is none."""

    def forward_fill(ordered_labels: Iterable[str]) -> list[str]:
        return list(
            accumulate(
                ordered_labels,
                lambda acc, label: label if label in (GOOD, BAD) else acc,
                initial=default,
            )
        )[:-1]

    return zip(forward_fill(labels), reversed(forward_fill(reversed(labels))))
