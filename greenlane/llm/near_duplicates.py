"""Near-duplicate detection using ProbMinHash LSH banding and exact verification.

Identical texts collapse into one node. Nodes that match on a band share a bucket, and buckets with
the same minimum node (the ``leader``) form a neighbourhood. Any two similar nodes in a
neighbourhood end up in the same duplicate class, without materialising candidate pairs:

1. Each neighbourhood is partitioned into cells of bounded size. A task verifies the texts in one
   cell and emits only an edge from each node to the minimum node of its connected component.
2. This resolves all single-cell neighbourhoods. In the others, unmatched nodes (``is_stray``:
   those outside the largest component) are then compared against every cell.

The cost of a group of near duplicates is therefore linear in its size, except for unmatched nodes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from greenlane.functions.logic import nulls_last_key, unique_column_name, total
from greenlane.llm.arrays import list_array, struct_array
from greenlane.llm.probminhash import (
    Shingles,
    band_hashes,
    merge_similar,
    compute_signatures,
)
from greenlane.llm.texts import text_column, sanitize_text
from greenlane.operators.components import connected_components
from greenlane.operators.joins import semi_join, spread_join
from greenlane.operators.ordering import top_per_group
from greenlane.operators.presence import bitmap_filtered_join, split_by_presence
from greenlane.sources.scratch import materialise

# Minimum number of texts that fit in a cell, regardless of their length.
MIN_CELL_TEXTS = 4

# One in this many nodes is replicated to a second cell to connect a group's cells.
REPRESENTATIVE_ONE_IN = 16

# When unmatched nodes fill more cells than this, it is cheaper to prune isolated nodes first.
UNMATCHED_CELLS_THRESHOLD = 4


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 17,000 at the threshold and 1 in 3
    million at a similarity of 0.85. Cell size affects work and memory per task, not the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    cell_texts: int = 512
    cell_bytes: int = 2 << 20


def mark_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Add or replace ``class_id`` and ``class_size`` on documents with ``doc_id`` and ``text``.

    A class is a connected component of similar documents. Its id is their minimum ``doc_id``, or
    null if all are null. All rows are kept and counted, including duplicates. Texts are compared
    in full. Null text is treated as empty, and all texts without words form one class.
    """
    key = unique_column_name(documents, "digest")
    class_col = unique_column_name(documents, "class")
    classes = _find_duplicate_classes(documents, settings)
    lookup = classes.select("digest", struct("class_id", "class_size")).toDF(
        key, class_col
    )
    joined = bitmap_filtered_join(
        documents.withColumn(key, _digest()), lookup, [key], "left"
    )
    columns = {
        "class_id": coalesce(col(class_col)["class_id"], "doc_id"),
        "class_size": coalesce(col(class_col)["class_size"], lit(1)),
    }
    return joined.withColumns(columns).drop(key, class_col)


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one unchanged row with the lowest ``doc_id`` per ``mark_near_duplicates`` class."""
    key, kept_key, rank_col = (
        unique_column_name(documents, name) for name in ("digest", "kept", "place")
    )
    classes = (
        _find_duplicate_classes(documents, settings)
        .select("digest", "kept_digest")
        .toDF(key, kept_key)
    )
    candidates, singletons = split_by_presence(
        documents.withColumn(key, _digest()), classes, [key]
    )
    canonical = spread_join(
        candidates, classes.filter(col(key) != col(kept_key)), [key], "left_anti"
    )
    deduplicated = top_per_group(
        canonical, [key], [asc_nulls_last("doc_id")], 1, rank_col
    )
    return deduplicated.drop(rank_col).unionByName(singletons).drop(key)


def _digest() -> Column:
    return unhex(substring(sha2(sanitize_text("text"), 256), 1, 32))


def _find_duplicate_classes(
    documents: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return one row per distinct text in each class with more than one document."""
    corpus = documents.select(
        "doc_id", _digest().alias("digest"), sanitize_text("text").alias("text")
    )
    nodes = materialise(_build_lsh_nodes(corpus, settings))
    members = _build_neighbourhoods(nodes, settings)
    texts = _get_candidate_texts(members, nodes, corpus)

    roots = connected_components(
        _verify_candidates(_assign_initial_cells(members), texts, settings)
    )
    multi_cell = members.filter("cells > 1")
    if not multi_cell.isEmpty():
        assignments = _assign_unmatched_cells(multi_cell, roots, texts, settings)
        roots = _merge_roots(
            roots,
            connected_components(_verify_candidates(assignments, texts, settings)),
        )

    with_roots = nodes.drop("buckets").join(roots, "node", "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "node"))
    class_stats = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min(nulls_last_key("doc_id", "digest"))["digest"].alias("kept_digest"),
    )
    duplicates = class_stats.filter("class_size > 1")
    return materialise(
        spread_join(with_roots.select("digest", "root"), duplicates, ["root"]).drop(
            "root"
        )
    )


def _build_lsh_nodes(corpus: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Build one node per distinct text, with its LSH buckets and ``load`` (clamped byte size)."""
    bands = settings.bands
    signature_size = settings.bands * settings.band_size

    def compute_buckets(strings: pa.Array) -> pa.Array:
        sketches = compute_signatures(
            Shingles.of(strings, settings.shingle_words), signature_size
        )
        return list_array(
            band_hashes(sketches, bands).ravel(), np.arange(len(strings) + 1) * bands
        )

    load = greatest(
        octet_length("text"), lit(settings.cell_bytes // settings.cell_texts)
    )
    hashed = corpus.select(
        "doc_id",
        "digest",
        least(load, lit(settings.cell_bytes // MIN_CELL_TEXTS)).alias("load"),
        text_column(compute_buckets, "array<long>", "text").alias("buckets"),
    )
    deduplicated = hashed.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("load", "buckets")),
    )
    return deduplicated.withColumn("node", monotonically_increasing_id())


def _build_neighbourhoods(nodes: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return one row per ``leader`` and ``node``, with the neighbourhood's number of ``cells``."""
    entries = nodes.select("node", "load", explode("buckets").alias("bucket"))
    bounds = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    shared = materialise(bounds.filter("leader < last").drop("last"))
    members = bitmap_filtered_join(entries, shared, ["bucket"]).select(
        "leader", "node", "load"
    )
    members = materialise(members.distinct())
    sizes = members.groupBy("leader").agg(
        _required_cell_count(F.sum("load"), settings).alias("cells")
    )
    return materialise(spread_join(members, sizes, ["leader"]))


def _get_candidate_texts(
    members: DataFrame, nodes: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Return one ``text`` per ``node`` with a neighbour, prefiltering to avoid shuffling others."""
    candidates = materialise(
        semi_join(nodes.select("digest", "node"), members, ["node"])
    )
    filtered, _ = split_by_presence(corpus.drop("doc_id"), candidates, ["digest"])
    return materialise(
        filtered.dropDuplicates(["digest"]).join(candidates, "digest").drop("digest")
    )


def _required_cell_count(load: Column, settings: SimilaritySettings) -> Column:
    return ceil(load / settings.cell_bytes)


def _salted_bucket(salt: str, num_buckets: Column | str) -> Column:
    return pmod(xxhash64("leader", "node", lit(salt)), num_buckets)


def _assign_initial_cells(members: DataFrame) -> DataFrame:
    primary = _salted_bucket("home", "cells")
    is_replicated = _salted_bucket("envoy", lit(REPRESENTATIVE_ONE_IN)) == 0
    secondary = when(is_replicated, _salted_bucket("visit", "cells")).otherwise(primary)
    cells = explode(array_distinct(array(primary, secondary))).alias("cell")
    return members.select("leader", cells, "node", col("node").alias("root"))


def _assign_unmatched_cells(
    multi_cell: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame:
    """Assign cells so that each unmatched node shares one with every node in its neighbourhood."""
    with_roots = multi_cell.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    members = _mark_unmatched_nodes(with_roots, settings)
    over_threshold = members.filter(col("stray_cells") > UNMATCHED_CELLS_THRESHOLD)
    if not over_threshold.isEmpty():
        isolated = _find_isolated_nodes(
            texts.join(over_threshold, "node", "left_semi"), settings
        )
        within_threshold = members.filter(
            col("stray_cells") <= UNMATCHED_CELLS_THRESHOLD
        )
        candidates = over_threshold.join(isolated, "node", "left_anti")
        members = _mark_unmatched_nodes(
            within_threshold.unionByName(candidates), settings
        )

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    all_nodes = members.withColumn("host", _salted_bucket("host", "cells"))
    unmatched = members.filter("is_stray").withColumn(
        "party", _salted_bucket("party", "stray_cells")
    )
    assignments = all_nodes.withColumn(
        "party", explode_range("stray_cells")
    ).unionByName(unmatched.withColumn("host", explode_range("cells")))
    cell = col("party") * col("cells") + col("host")
    return assignments.select("leader", cell.alias("cell"), "node", "root")


def _mark_unmatched_nodes(
    with_roots: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Flag unmatched nodes and count the cells they need, dropping neighbourhoods without any."""
    components = with_roots.groupBy("leader", "root").agg(F.sum("load").alias("load"))
    stats = components.groupBy("leader").agg(
        F.max(struct("load", "root"))["root"].alias("largest"),
        _required_cell_count(F.sum("load"), settings).alias("cells"),
        _required_cell_count(F.sum("load") - F.max("load"), settings).alias(
            "stray_cells"
        ),
    )
    members = with_roots.select("leader", "node", "root", "load")
    unresolved = spread_join(members, stats.filter("stray_cells > 0"), ["leader"])
    return materialise(unresolved.withColumn("is_stray", col("root") != col("largest")))


def _find_isolated_nodes(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return nodes with too much weight on unique shingles to match any other node.

    These documents share a bucket only because they quote a common passage.
    """

    def weigh_shingles(strings: pa.Array) -> pa.Array:
        shingles = Shingles.of(strings, settings.shingle_words)
        entries = struct_array(
            shingle=shingles.hashes.view(np.int64), share=shingles.shares()
        )
        return list_array(entries, shingles.bounds)

    weights = text_column(
        weigh_shingles, "array<struct<shingle: long, share: double>>", "text"
    )
    stats = (
        texts.select("node", inline(weights))
        .groupBy("shingle")
        .agg(
            F.min("node").alias("node"),
            F.sum("share").alias("share"),
            count("*").alias("holders"),
        )
    )
    unique_shares = (
        stats.filter("holders = 1").groupBy("node").agg(total("share").alias("share"))
    )
    return unique_shares.filter(col("share") > 1 - settings.threshold + 1e-6).select(
        "node"
    )


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Compare the texts in each cell and return edges between the ``root`` values of matches."""

    def find_edges(cell: pa.Table) -> pa.Table:
        old_roots = cell["root"].to_numpy()
        shingles = Shingles.of(cell["text"].combine_chunks(), settings.shingle_words)
        new_roots = merge_similar(shingles, old_roots, settings.threshold)
        roots, first_idx = np.unique(old_roots, return_index=True)
        is_merged = roots != new_roots[first_idx]
        return pa.table(
            {"high": roots[is_merged], "low": new_roots[first_idx][is_merged]}
        )

    cells = (
        spread_join(assignments, texts, ["node"]).drop("node").groupBy("leader", "cell")
    )
    return cells.applyInArrow(find_edges, "high long, low long")


def _merge_roots(roots: DataFrame, merges: DataFrame) -> DataFrame:
    """Reassign each merged root, and all of its nodes, to the new root."""
    joined = spread_join(roots, merges.toDF("root", "new_root"), ["root"], "left")
    return joined.select("node", coalesce("new_root", "root").alias("root")).union(
        merges
    )
