"""Block features and pairwise edge weights for separating main content from boilerplate."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

from greenlane.llm.html_blocks import HEADING_TAGS, Block, Element, parse_page
from greenlane.llm.page_regions import TREE_REACH, Regions

# Edge weights, on the same scale as the classifier's log odds.
ADJACENCY_WEIGHT = 1.5
SIBLING_WEIGHT = 0.75

LONG_BLOCK_CHARS = 400
NOTICE_CHARS = 250

_SENTENCE_ENDS = tuple('.!?:"”。')
_NOTICE = re.compile(
    r"©|all rights reserved|cookies|privacy policy|terms of (?:use|service)|newsletter"
    r"|^(?:advertisement|sponsored|sign (?:in|up)|log in|subscribe|share this|read more)"
)


class BlockFeatures(NamedTuple):
    """A block's feature values in [0, 1], or the corresponding classifier weights."""

    constant: float
    link_density: float
    length: float
    is_paragraph: float
    is_title: float
    ends_sentence: float
    reads_as_notice: float
    in_densest_part: float
    in_article: float
    beside_article: float
    in_furniture: float


MARKUP_FEATURES = ("in_article", "beside_article", "in_furniture")


class PageLayout:
    """A page's text blocks and the DOM regions that contain them."""

    def __init__(self, html: str) -> None:
        page = parse_page(html)
        self.blocks = page.blocks
        self._regions = Regions(page)

    def features(self) -> list[BlockFeatures]:
        """Extract the features of each block."""
        return [self._describe(block) for block in self.blocks]

    def ties(self) -> Iterator[tuple[int, int, float]]:
        """Yield edges between related blocks, weighted by the penalty for differing labels.

        Each block is linked to the previous block, with a weight that decreases with DOM distance,
        and to its previous sibling with the same tag, skipping over any intervening blocks.
        """
        last_sibling: dict[tuple[Element | None, str], int] = {}
        for index, block in enumerate(self.blocks):
            if index:
                distance = _tree_distance(self.blocks[index - 1].box, block.box)
                yield index - 1, index, ADJACENCY_WEIGHT / max(distance - 1, 1)
            sibling_key = block.box.parent, block.box.tag
            if last_sibling.get(sibling_key, index) < index - 1:
                yield last_sibling[sibling_key], index, SIBLING_WEIGHT
            last_sibling[sibling_key] = index

    def _describe(self, block: Block) -> BlockFeatures:
        text = block.text
        box = block.box
        regions = self._regions
        total_chars = sum(count for _, count in block.parts)
        link_chars = sum(count for element, count in block.parts if element.in_link)
        boilerplate_chars = sum(
            count for element, count in block.parts if element in regions.furniture
        )
        return BlockFeatures(
            constant=1,
            link_density=(link_chars / total_chars) ** 2,
            length=min(math.log(len(text), LONG_BLOCK_CHARS), 1),
            is_paragraph=box.tag == "p" or box.tag in HEADING_TAGS,
            is_title=box in regions.titles,
            ends_sentence=text.endswith(_SENTENCE_ENDS),
            reads_as_notice=len(text) <= NOTICE_CHARS
            and bool(_NOTICE.search(text.lower())),
            in_densest_part=box in regions.densest,
            in_article=box in regions.article,
            beside_article=bool(regions.article) and box not in regions.article,
            in_furniture=2 * boilerplate_chars > total_chars,
        )


def _tree_distance(left: Element, right: Element) -> int:
    """Return the path length between two elements, capped at twice ``TREE_REACH``."""
    distance = 0
    while left is not right and distance < 2 * TREE_REACH:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
