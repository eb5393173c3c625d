"""Classify a web page's blocks as article content or boilerplate using markup names and text distribution."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

# Block regions: the article, the surrounding boilerplate, an inline ad or credit, or unclassified.
ARTICLE = "article"
SURROUNDINGS = "surroundings"
INSERT = "insert"
UNKNOWN = "unknown"

# Tag names and class, id or role keywords that identify the parts of a page.
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
_WHOLE_ARTICLE_NAMES = frozenset("article post".split())
_HEADER_NAMES = frozenset("head header masthead".split())
_COMMENT_NAMES = frozenset(
    "comment commentlist comments discussion disqus replies reply respond".split()
)
_CREDIT_NAMES = frozenset("bio byline meta share sharing social tags".split())
AD_NAMES = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts promo sponsor sponsored".split()
)
_PAGE_CHROME_NAMES = frozenset(
    "alert aside banner branding breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer foot footer form gdpr login logo menu modal nav navbar navigation newsletter notice pager "
    "pagination popup rail recommended related side sidebar signup subscribe toolbar topbar widget".split()
)
_INLINE_BOILERPLATE_NAMES = _CREDIT_NAMES | AD_NAMES
BOILERPLATE_NAMES = _COMMENT_NAMES | _INLINE_BOILERPLATE_NAMES | _PAGE_CHROME_NAMES

# Patterns for comment section headings and comment author lines in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\d ]*(readers?'? )?(comments|kommentare|commentaires|comentarios)[\d ():]*", re.I
)
_AUTHOR_LINE = re.compile(
    r".{1,60} (says|said|writes|wrote|ago|sagt|schrieb|dit|écrit|dice|escribió) ?:?"
)
_ABOUT_HEADING = re.compile(r"about us|über uns|à propos de nous|sobre nosotros", re.I)

# Longer prose next to a headline is treated as an article rather than a site tagline.
_MAX_TAGLINE_CHARS = 200


class Block(NamedTuple):
    text: str
    link_density: float
    is_heading: bool
    place: str = UNKNOWN


@dataclass(eq=False)
class Part:
    """A container element for blocks. `prose` counts characters outside links, headings and boilerplate.

    `opening` is its first block at any depth. `paragraphs` counts its direct blocks and its single-paragraph
    children. `set_aside_as` holds the names that caused it, or an ancestor, to be marked as boilerplate.
    """

    parent: "Part | None" = None
    tag: str = ""
    classes: str = ""
    names: frozenset[str] = frozenset()
    depth: int = 0
    opening: Block | None = None
    owns_headline: bool = False
    has_headline: bool = False
    own_prose: int = 0
    paragraphs: int = 0
    paragraph_prose: int = 0
    prose: int = 0
    set_aside_as: frozenset[str] = frozenset()
    place: str = UNKNOWN

    def add(self, block: Block, prose_chars: int, is_headline: bool) -> None:
        """Record a block that is a direct child of this part."""
        for part in takewhile(lambda part: part.opening is None, self.outwards()):
            part.opening = block
        self.owns_headline |= is_headline
        if not block.is_heading:
            self.own_prose += prose_chars
            self.paragraphs += 1

    def outwards(self) -> Iterator["Part"]:
        """Yield this part and its ancestors, innermost first."""
        part = self
        while part:
            yield part
            part = part.parent


def assign_block_regions(
    blocks: list[Block], containers: list[Part], parts: list[Part]
) -> list[Block]:
    """Return the blocks labeled with their regions, given each block's container and all `parts` in page order."""
    if not blocks:
        return []
    parts = [part for part in parts if part.opening]
    _tag_comment_sections(parts[1:])
    _mark_boilerplate(parts)
    if article_parts := _find_article_parts(parts):
        boilerplate = _find_mastheads(parts, article_parts) | _find_sidebars(
            parts, article_parts
        )
        for part in parts[1:]:
            if part.place == UNKNOWN:
                if part in article_parts or part.parent.place == ARTICLE:
                    part.place = ARTICLE
                elif part in boilerplate or part.parent in boilerplate:
                    part.place = SURROUNDINGS
                    boilerplate.add(part)
    regions = [
        (
            INSERT
            if frozenset() < container.set_aside_as <= _INLINE_BOILERPLATE_NAMES
            else container.place
        )
        for container in containers
    ]
    if ARTICLE in regions:
        _reassign_boundary_headings(blocks, containers, regions)
    return [block._replace(place=region) for block, region in zip(blocks, regions)]


def _tag_comment_sections(parts: list[Part]) -> None:
    """Tag comments that are unlabeled in the markup, by their heading or as siblings that start with author lines."""
    attributed = [
        part
        for part in parts
        if _AUTHOR_LINE.fullmatch(part.opening.text) and not part.opening.is_heading
    ]
    sibling_counts = Counter(part.parent for part in attributed)
    comment_sections = [
        part
        for part in parts
        if part.opening.is_heading and _COMMENTS_HEADING.fullmatch(part.opening.text)
    ]
    for part in comment_sections + [
        part for part in attributed if sibling_counts[part.parent] > 1
    ]:
        part.names |= {"comment"}


def _mark_boilerplate(parts: list[Part]) -> None:
    page = parts[0]
    _aggregate_subtree_stats(parts)
    wrappers = {part.parent for part in parts if part.names & BOILERPLATE_NAMES}
    inherited_names = {page: frozenset()}
    for part in parts[1:]:
        inherited_names[part] = (
            inherited_names[part.parent] | part.names & _ARTICLE_NAMES
        )
        is_article_header = (
            inherited_names[part]
            and part.has_headline
            or "article" in inherited_names[part]
            and part.opening.is_heading
        )
        if part.names & _HEADER_NAMES and not is_article_header:
            part.set_aside_as = part.names & _HEADER_NAMES
        elif names := part.names & BOILERPLATE_NAMES:
            # A form, or a container named after its sidebar, may wrap the whole page.
            wraps_page = (
                part in wrappers
                and part.prose == page.prose > _MAX_TAGLINE_CHARS
                and not names & _COMMENT_NAMES
            )
            if not (wraps_page or part.has_headline and 2 * part.prose > page.prose):
                part.set_aside_as = names
        elif not (
            part.names & _ARTICLE_NAMES
            and part.has_headline
            and 4 * part.prose > page.prose
        ):
            part.set_aside_as = part.parent.set_aside_as
        part.place = SURROUNDINGS if part.set_aside_as else UNKNOWN


def _aggregate_subtree_stats(parts: list[Part]) -> None:
    for part in parts:
        is_content = part.place != SURROUNDINGS
        part.prose, part.has_headline = (
            is_content * part.own_prose,
            is_content and part.owns_headline,
        )
    for part in reversed(parts[1:]):
        part.parent.prose += part.prose
        part.parent.has_headline |= part.has_headline


def _find_article_parts(parts: list[Part]) -> set[Part]:
    """Return the top-ranked parts plus the enclosing article element or, failing that, any continuation siblings."""
    page, descendants = parts[0], parts[1:]
    _aggregate_subtree_stats(parts)
    for part in reversed(descendants):
        part.paragraph_prose += part.own_prose
        if part.paragraphs == 1 and part.prose == part.own_prose:
            part.parent.paragraphs += 1
            part.parent.paragraph_prose += part.prose
    ranks = {
        part: rank
        for part in descendants
        if part.place == UNKNOWN and (rank := _rank_article_candidate(part, page))
    }
    if not ranks:
        return set()
    main_part = max(ranks, key=ranks.get)
    top_ranked = {part for part, rank in ranks.items() if rank == ranks[main_part]}
    ancestors = takewhile(lambda part: part.place == UNKNOWN, main_part.outwards())
    if article_element := next(
        (part for part in ancestors if part.tag == "article"), None
    ):
        return top_ranked | {article_element}
    return top_ranked | {
        part for part in descendants if _is_continuation(part, main_part)
    }


def _rank_article_candidate(part: Part, page: Part) -> tuple | None:
    """Return a sort key, or None if ineligible. The deepest part with a title and an article name ranks highest."""
    has_article_name = (
        bool(part.names & _ARTICLE_NAMES) and not part.names & _HEADER_NAMES
    )
    if has_article_name and (
        3 * part.prose >= page.prose or part.has_headline and "article" in part.names
    ):
        starts_with_title = (
            part.tag == "article"
            and part.opening.is_heading
            and not part.opening.link_density
        )
        return (
            part.has_headline or starts_with_title and 2 * part.prose > page.prose,
            True,
            part.depth,
        )
    min_prose_chars = (
        min(page.prose / 3, _MAX_TAGLINE_CHARS)
        if part.has_headline
        else page.prose * 2 / 3
    )
    if part.paragraphs > 1 and part.paragraph_prose >= max(
        min_prose_chars, part.prose / 2, 1
    ):
        return part.has_headline, part.has_headline, part.depth
    return None


def _is_continuation(part: Part, main_part: Part) -> bool:
    """Return whether `part` is a sibling that continues `main_part`, which must come first in their parent."""
    parent = main_part.parent
    if (
        part.parent is not parent
        or not parent.parent
        or parent.opening is not main_part.opening
    ):
        return False
    has_same_markup = (part.tag, part.classes) == (main_part.tag, main_part.classes)
    if part.opening.is_heading:
        return has_same_markup and part.tag == "section"
    is_body_text = part.paragraphs > 1 and part.own_prose > 2 * _MAX_TAGLINE_CHARS
    return is_body_text and (
        has_same_markup or bool((part.names | parent.names) & _ARTICLE_NAMES)
    )


def _find_mastheads(parts: list[Part], article_parts: set[Part]) -> set[Part]:
    """Find headers with at most a tagline. Outside a labeled article with its own title, these are site mastheads."""
    if not any(
        part.names & _WHOLE_ARTICLE_NAMES and part.opening.is_heading
        for part in article_parts
    ):
        return set()
    ancestors = {ancestor for part in article_parts for ancestor in part.outwards()}
    return {
        part
        for part in parts
        if part.names & _HEADER_NAMES and part.prose < _MAX_TAGLINE_CHARS
    } - ancestors


def _find_sidebars(parts: list[Part], article_parts: set[Part]) -> set[Part]:
    """Find sidebars that are unlabeled in the markup: smaller siblings that follow an article with its own title.

    One more signal is required: the article is labeled as one, a sibling is a menu, or the heading is "About us".
    """
    sidebars = set()
    article_by_parent = {}
    parents_with_menu = set()
    for part in parts[1:]:
        if part in article_parts:
            if part.opening.is_heading:
                article_by_parent[part.parent] = part
        elif main_part := article_by_parent.get(part.parent):
            is_about = part.opening.is_heading and _ABOUT_HEADING.fullmatch(
                part.opening.text
            )
            is_separate = (
                main_part.names & _WHOLE_ARTICLE_NAMES
                or part.parent in parents_with_menu
            )
            may_continue = part.tag == "section" or part.names & _ARTICLE_NAMES
            if part.prose < main_part.prose and (
                is_about or is_separate and not may_continue
            ):
                sidebars.add(part)
        elif part.place == UNKNOWN and part.opening.link_density and not part.prose:
            parents_with_menu.add(part.parent)
    return sidebars


def _reassign_boundary_headings(
    blocks: list[Block], containers: list[Part], regions: list[str]
) -> None:
    """Include a title separated from the article only by credits; exclude a trailing heading for other content."""
    first = regions.index(ARTICLE)
    last = len(regions) - 1 - regions[::-1].index(ARTICLE)
    title_index = next(
        (
            i
            for i in reversed(range(first))
            if not containers[i].set_aside_as & _CREDIT_NAMES
        ),
        first,
    )
    if (
        blocks[title_index].is_heading
        and not blocks[first].is_heading
        and not containers[title_index].set_aside_as
    ):
        regions[title_index] = ARTICLE
    if (
        first < last < len(blocks) - 1
        and blocks[last].is_heading
        and containers[last] in containers[last + 1].outwards()
    ):
        regions[last] = UNKNOWN
