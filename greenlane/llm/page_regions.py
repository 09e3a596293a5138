"""Detect page regions from markup hints, text patterns and text density."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterator

from greenlane.llm.html_blocks import HEADING_TAGS, Block, MarkupHint, Element, Page

# Text counts fully towards its container's score and decays by this factor per ancestor level.
DENSITY_DECAY = 0.6
TREE_REACH = 5

# Score multiplier for the section after a title, higher if the heading matches the page's <title>.
TITLE_FACTOR, CONFIRMED_TITLE_FACTOR = 3, 12

MAX_BYLINE_CHARS = 60

_CONTAINER_TAGS = ("", "article", "body", "div", "html", "main", "section", "td")
_WRAPPER_TAGS = ("div", "form", "section", "table")
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader |leave an? )?(?:comments?|repl(?:y|ies)|responses|related (?:articles|posts)"
    r"|comentarios|commentaires|kommentare)[\W\d]*",
    re.IGNORECASE,
)


class Regions:
    """A page's elements, grouped by region.

    Attributes:
        titles: Headings that match the page's ``<title>``, falling back to all ``h1`` headings.
        furniture: Boilerplate around the article, including user comments.
        article: Elements marked up as the article; empty if there is no plausible candidate.
        densest: The region with the highest text density.
    """

    def __init__(self, page: Page) -> None:
        self._page = page
        headings = [block for block in page.blocks if block.box.tag in HEADING_TAGS]
        confirmed = {
            block.box
            for block in headings
            if _matches_window_title(page.title, block.text)
        }
        self._title_factor = CONFIRMED_TITLE_FACTOR if confirmed else TITLE_FACTOR
        self.titles = confirmed or {
            block.box for block in headings if block.box.tag == "h1"
        }
        self._titled = page.around(self.titles)
        self.furniture = self._find_furniture()
        self._sizes = self._prose_under(self.furniture)
        self.densest = self._find_densest()
        self.article = self._find_article()

    def _prose_under(self, excluded: Container[Element]) -> dict[Element, int]:
        sizes = dict.fromkeys(self._page.elements, 0)
        for block in self._page.blocks:
            sizes[block.box] += block.prose(excluded)
        for element in reversed(self._page.elements[1:]):
            sizes[element.parent] += sizes[element]
        return sizes

    def _find_furniture(self) -> set[Element]:
        """Return comments and elements marked up as boilerplate, except article wrappers."""
        page = self._page
        comments = page.within(
            [*page.with_cue(MarkupHint.COMMENTS), *self._unmarked_comments()]
        )
        sizes = self._prose_under(comments)
        landmarks = page.with_cue(
            MarkupHint.ARTICLE, MarkupHint.MAIN, MarkupHint.CONTENT
        )
        in_landmark = page.within(landmarks)
        content_ancestors = page.around(landmarks) | self._titled
        main_ancestors = page.around(page.with_cue(MarkupHint.MAIN))

        def is_boilerplate(element: Element) -> bool:
            if element.cue is MarkupHint.HEADER:
                return element not in in_landmark
            has_most_prose = (
                element in content_ancestors
                and 2 * sizes[element] > sizes[page.elements[0]]
            )
            return not (
                element.tag in _WRAPPER_TAGS
                and (has_most_prose or element in main_ancestors)
            )

        candidates = page.with_cue(MarkupHint.HEADER, MarkupHint.FURNITURE)
        return comments | page.within(filter(is_boilerplate, candidates))

    def _unmarked_comments(self) -> Iterator[Element]:
        """Yield elements after the title that look like comments from text or structure alone.

        An element matches if it starts with a comments heading, ends with a reply link, is a nested
        article, or is one of several siblings that each start with a byline.
        """
        page = self._page
        in_article = page.within(page.with_cue(MarkupHint.ARTICLE))
        byline_groups = defaultdict(list)
        for element, (first, *rest) in self._first_and_last_blocks().items():
            if element in self._titled:
                continue
            is_nested = (
                element.cue is MarkupHint.ARTICLE and element.parent in in_article
            )
            if is_nested or (rest and rest[-1].text.lower() == "reply"):
                yield element
            elif rest and _COMMENTS_HEADING.fullmatch(first.text):
                yield element
            elif rest and _is_byline(first, rest[0]) and element not in in_article:
                byline_groups[element.parent, element.tag].append(element)
        yield from (
            element
            for group in byline_groups.values()
            if len(group) > 1
            for element in group
        )

    def _first_and_last_blocks(self) -> dict[Element, list[Block]]:
        """Map each element after the lead paragraph to its first two blocks and its last block."""
        lead_index = self._opening(())
        boundary_blocks: dict[Element, list[Block]] = defaultdict(list)
        preceding = self._page.around(
            block.box for block in self._page.blocks[: lead_index + 1]
        )
        for block in self._page.blocks[lead_index + 1 :]:
            for element in _self_and_ancestors(block.box):
                if element not in preceding:
                    boundary_blocks[element][2:] = [block]
        return boundary_blocks

    def _opening(self, excluded: Container[Element]) -> int:
        """Return the index of the first prose block after a title, or the block count if none."""
        is_past_title = not self.titles
        for index, block in enumerate(self._page.blocks):
            if is_past_title and 2 * block.prose(excluded) > len(block.text):
                return index
            is_past_title |= block.box in self.titles and block.box not in excluded
        return len(self._page.blocks)

    def _find_densest(self) -> set[Element]:
        """Return the most text-dense subtree, dropping bare ``div`` text if it is a minority."""
        blocks, scores = self._page.blocks, Counter()
        for block in blocks:
            if size := block.prose(self.furniture):
                for level, element in enumerate(
                    _self_and_ancestors(_find_container(block))
                ):
                    scores[element] += size * DENSITY_DECAY**level
        if self.titles and (lead_index := self._opening(self.furniture)) < len(blocks):
            region = _find_container(blocks[lead_index])
            if region not in self._titled and region.parent in {
                title.parent for title in self.titles
            }:
                region = (
                    region
                    if region.parent.tag in ("", "html", "body")
                    else region.parent
                )
            scores[region] *= self._title_factor

        region = self._page.within(element for element, _ in scores.most_common(1))
        region_blocks = [block for block in blocks if block.box in region]
        div_blocks = [block for block in region_blocks if block.box.tag == "div"]
        if 2 * sum(block.prose() for block in div_blocks) < sum(
            block.prose() for block in region_blocks
        ):
            region -= {block.box for block in div_blocks if block.box.parent in region}
        return region

    def _find_article(self) -> set[Element]:
        """Return the largest plausible subtree with the strongest markup hint, plus the title."""
        page, sizes = self._page, self._sizes
        titles = self.titles - self.furniture
        for hint in (MarkupHint.ARTICLE, MarkupHint.MAIN, MarkupHint.CONTENT):
            candidates = [element for element in page.with_cue(hint) if sizes[element]]
            # Only the ARTICLE hint is trusted when the element extends beyond the densest region.
            titled = [
                e
                for e in candidates
                if e in self._titled and hint is MarkupHint.ARTICLE
            ]
            if titles & self.densest:
                candidates = [
                    element for element in candidates if element in self.densest
                ]
            large = [
                element
                for element in candidates
                if 4 * sizes[element] >= sizes[page.elements[0]]
            ]
            if eligible := titled or large:
                return page.within([max(eligible, key=sizes.get)]) | (
                    set() if titled else titles
                )
        return set()


def _matches_window_title(window_title: str, heading: str) -> bool:
    return 2 * len(heading) >= len(window_title) and heading in window_title


def _is_byline(block: Block, next_block: Block) -> bool:
    """Return whether a block is a short label followed by a block with a different tag."""
    is_label = len(block.text) <= MAX_BYLINE_CHARS and block.box.tag in (
        "div",
        "header",
        "li",
    )
    return is_label and next_block.box.tag != block.box.tag


def _find_container(block: Block) -> Element:
    """Return the block's own element if it is a container, otherwise its parent."""
    return block.box if block.box.tag in _CONTAINER_TAGS else block.box.parent


def _self_and_ancestors(element: Element) -> Iterator[Element]:
    """Yield the element and its nearest ancestors, up to ``TREE_REACH`` elements in total."""
    for _ in range(min(TREE_REACH, element.depth + 1)):
        yield element
        element = element.parent
