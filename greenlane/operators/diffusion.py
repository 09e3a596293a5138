"""Personalised PageRank on a bipartite graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from greenlane.operators.copies import count_duplicates
from greenlane.operators.joins import spread_join
from greenlane.sources.scratch import checkpoint

HOPS_PER_CHECKPOINT = 5


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, iterations: int, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Propagate a total score of 1, split equally among the seeds, along undirected edges.

    In each iteration, every node distributes a ``damping`` fraction of its score equally among
    its neighbours, and the remainder returns to the seeds.

    Scores only move between the two sides, so even and odd iterations form two independent
    sequences. Computing them together, as ``ahead`` and ``behind``, lets each iteration join the
    edges once instead of once per direction.

    Args:
        edges: Distinct pairs of non-null nodes, with the seed side in the first column.
        seeds: A single column of nodes from the first side. Seeds without an edge are ignored.
        iterations: Number of iterations. Must be positive and even.
        damping: Damping factor, from 0 to 1.

    Returns:
        One DataFrame per side, seed side first, with ``node``, ``links`` (degree) and ``score``.
    """
    if iterations <= 0 or iterations % 2:
        raise ValueError("iterations must be positive and even")
    edges = checkpoint(edges.toDF("near", "far"))
    seeds = seeds.toDF("near").distinct().withColumn("is_seed", lit(1))
    seed_side = count_duplicates(edges, "near", name="links").join(
        seeds, "near", "left"
    )
    seed_side = checkpoint(seed_side.fillna({"is_seed": 0}))
    initial_score = col("is_seed") / max(
        seed_side.filter(col("is_seed") == 1).count(), 1
    )
    restart = initial_score * (1 - damping)
    restart_rows = seed_side.filter(col("is_seed") == 1).select(
        "near", lit(0), restart, restart
    )

    def propagate_scores(scores: DataFrame, src: str, dst: str) -> DataFrame:
        shares = (
            col(column) * damping / col("links") for column in ("behind", "ahead")
        )
        contribs = spread_join(edges, scores, [src]).select(dst, lit(1), *shares)
        contribs = contribs.union(restart_rows) if dst == "near" else contribs
        sum_cols = ("links", "behind", "ahead")
        return (
            contribs.toDF(dst, *sum_cols)
            .groupBy(dst)
            .agg(*(F.sum(c).alias(c) for c in sum_cols))
        )

    # After n hops, ``behind`` holds the current side's scores at iteration n, and ``ahead`` holds
    # its scores at iteration n + 1.
    scores = seed_side.select(
        "near", "links", initial_score.alias("behind"), restart.alias("ahead")
    )
    for hop in range(1, iterations):
        scores = propagate_scores(
            scores, *(("near", "far") if hop % 2 else ("far", "near"))
        )
        if hop % HOPS_PER_CHECKPOINT == 0 or hop == iterations - 1:
            scores = checkpoint(scores)
    sides = (
        propagate_scores(scores, "far", "near").select("near", "links", "behind"),
        scores.select("far", "links", "ahead"),
    )
    return tuple(side.toDF("node", "links", "score") for side in sides)
