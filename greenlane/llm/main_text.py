"""Main text extraction from web pages, using a minimum cut over their text blocks.

A logistic classifier gives each block's log odds of being content. These become source or sink
capacities, and the pairwise costs between blocks become edges. After computing the maximum flow,
the blocks on the source side of the cut are the content (Greig, Porteous and Seheult, 1989).
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline

from greenlane.llm.arrays import list_array, lengths_to_offsets, struct_array
from greenlane.llm.corpus import sample_by_key
from greenlane.llm.min_cut import solve_min_cut
from greenlane.llm.page_layout import MARKUP_FEATURES, BlockFeatures, PageLayout
from greenlane.llm.texts import text_column, sanitize_text

# Default classifier weights, also used as the prior mean and starting point for training.
PRIOR_WEIGHTS = BlockFeatures(
    constant=-4.0,
    link_density=-9.0,
    length=2.0,
    is_paragraph=0.5,
    is_title=4.0,
    ends_sentence=0.5,
    reads_as_notice=-3.0,
    in_densest_part=4.0,
    in_article=5.5,
    beside_article=-4.0,
    in_furniture=-25.0,
)
PRIOR_STRENGTH = 0.1
MAX_TRAINING_PAGES = 2_000

_CAPACITY_PER_NAT = 1_000
_FEATURE_STEPS = 4


def main_text_column(
    html: Column | str, weights: BlockFeatures = PRIOR_WEIGHTS
) -> Column:
    """Return a column with each page's content blocks in document order, one per line.

    Character references are decoded. Within a block, whitespace and single ``<br>`` tags collapse
    to one space. The HTML may be malformed, of any length and nested to any depth. Null pages and
    pages without content produce an empty string.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page, weights) for page in pages.to_pylist()],
            pa.string(),
        )

    return text_column(extract_batch, "string", html)


def extract_main_text(html: str, weights: BlockFeatures = PRIOR_WEIGHTS) -> str:
    """Extract the main text of a single page. See ``main_text_column``."""
    page = PageLayout(html)
    log_odds = _feature_matrix(page.features()) @ np.array(weights)
    edges = ((u, v, round(cost * _CAPACITY_PER_NAT)) for u, v, cost in page.ties())
    is_content = solve_min_cut(
        np.rint(log_odds * _CAPACITY_PER_NAT).astype(int).tolist(), edges
    )
    return "\n".join(
        block.text for block in itertools.compress(page.blocks, is_content)
    )


def train_block_classifier(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> BlockFeatures:
    """Fit the weights on the ``html`` of up to ``max_pages`` pages, sampled by ``page_id``.

    Pages with article markup supply the block labels. The non-markup feature weights are fitted to
    those labels to help with pages that lack such markup. Returns the prior if there are no labels.
    """

    def extract_features(batch: pa.Array) -> pa.Array:
        by_page = [
            _feature_matrix(PageLayout(html).features()) for html in batch.to_pylist()
        ]
        quantised = np.rint(np.concatenate(by_page) * _FEATURE_STEPS) / _FEATURE_STEPS
        blocks = struct_array(
            **dict(zip(BlockFeatures._fields, quantised.T, strict=True))
        )
        return list_array(
            blocks, lengths_to_offsets(np.array([len(page) for page in by_page]))
        )

    page_ids = pages.select("page_id").dropna().distinct()
    html_df = pages.select("page_id", sanitize_text("html").alias("html"))
    fields = ", ".join(f"{name}: double" for name in BlockFeatures._fields)
    features = text_column(extract_features, f"array<struct<{fields}>>", "html")
    blocks = sample_by_key(html_df, page_ids, "page_id", max_pages).select(
        inline(features)
    )
    # Quantisation bounds the number of feature combinations to collect, whatever the block count.
    counts = (
        blocks.filter("in_article + beside_article > 0")
        .groupBy(*blocks.columns)
        .count()
    )
    table = np.array(sorted(counts.collect()), float).reshape(-1, len(counts.columns))
    return _fit_weights(table[:, :-1], table[:, -1] / max(table[:, -1].sum(), 1))


def _feature_matrix(features: list[BlockFeatures]) -> np.ndarray:
    return np.array(features, float).reshape(-1, len(BlockFeatures._fields))


def _fit_weights(features: np.ndarray, sample_weights: np.ndarray) -> BlockFeatures:
    """Fit a logistic regression with a Gaussian prior (MAP) to labels derived from the markup.

    Each step maximises a quadratic lower bound (Böhning and Lindsay, 1988), ensuring convergence.
    """
    columns = BlockFeatures(*features.T)
    labels = columns.in_article * (1 - columns.in_furniture)
    inputs = features * [name not in MARKUP_FEATURES for name in BlockFeatures._fields]
    curvature = inputs.T * sample_weights @ inputs / 4 + PRIOR_STRENGTH * np.eye(
        inputs.shape[1]
    )
    weights = prior = np.array(PRIOR_WEIGHTS)
    while True:
        errors = 1 / (1 + np.exp(-inputs @ weights)) - labels
        gradient = inputs.T @ (sample_weights * errors) + PRIOR_STRENGTH * (
            weights - prior
        )
        if np.abs(gradient).max() < 1e-6:
            return BlockFeatures(*weights.tolist())
        weights = weights - np.linalg.solve(curvature, gradient)
