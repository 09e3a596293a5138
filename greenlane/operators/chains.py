"""Multi-source shortest paths over chains of adjacent periods.

A period's predecessors have the same key and a lower identifier, and end the day before it starts.
Edges are never materialised, since a hot key has quadratically many of them. Instead, the periods
that share a boundary day are sorted by identifier, and each starting period takes the shortest
chain among the ending periods that precede it.

The first iteration resolves the direct successors of origins and drops every period without a
predecessor. Later iterations process only the keys that have not converged. Each period also keeps
an ancestor pointer whose span doubles every iteration (pointer jumping), so long chains converge
quickly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    isnull,
    least,
    lit,
    struct,
    when,
)

from greenlane.functions.logic import all_not_null
from greenlane.operators.joins import anti_join, semi_join, spread_join
from greenlane.operators.ordering import with_preceding_min
from greenlane.sources.scratch import materialise


def compute_chain_distances(
    periods: DataFrame,
    key: str,
    identifier: str,
    start: str,
    end: str,
    is_origin: Column,
    split: bool = True,
) -> DataFrame:
    """Return the identifier and key of each period reachable from an origin other than itself.

    ``distance`` is the number of hops from the nearest origin, and ``origin`` is its identifier,
    with ties going to the lowest. Identifiers must be unique integers, and nulls never match.
    ``split`` is needed only if one key has very many periods that start or end on the same day.
    """
    nodes = periods.filter(all_not_null(key)).select(
        col(key).alias("key"),
        col(identifier).alias("id"),
        col(start).alias("start_day"),
        date_add(end, 1).alias("next_day"),
        when(is_origin, _chain_struct(lit(0), col(identifier))).alias("chain"),
    )
    # After this step an origin cannot improve its successors further, so drop its outgoing edges.
    successors = (
        _with_best_predecessor(nodes, split)
        .filter(all_not_null("pointer"))
        .withColumns(
            {
                "next_day": when(isnull("chain"), col("next_day")),
                "chain": col("offered"),
            }
        )
    )
    nodes = materialise(successors.select(*nodes.columns, "pointer"))
    converged = []
    while True:
        relaxed = materialise(_relax_distances(nodes, split))
        active_keys = relaxed.filter("improved").select("key")
        if active_keys.isEmpty():
            break
        converged.append(anti_join(relaxed, active_keys, ["key"]))
        nodes = semi_join(relaxed, active_keys, ["key"])
    reachable = reduce(DataFrame.union, converged, relaxed).filter(
        all_not_null("chain")
    )
    return reachable.select("id", "key", "chain.*").toDF(
        identifier, key, "distance", "origin"
    )


def _chain_struct(distance: Column, origin: Column) -> Column:
    return struct(distance.alias("distance"), origin.alias("origin"))


def _extend_chain(chain: Column, hops: Column | int) -> Column:
    """Add ``hops`` to the chain's distance, or return null if the chain is null."""
    return when(
        chain.isNotNull(), _chain_struct(chain["distance"] + hops, chain["origin"])
    )


def _relax_distances(nodes: DataFrame, split: bool) -> DataFrame:
    """Apply pointer jumping, then relax predecessor edges. Only the latter sets ``improved``."""
    pointer = col("pointer")
    targets = nodes.select("id", "chain", "pointer").toDF(
        "target", "its_chain", "its_pointer"
    )
    nodes_with_target = nodes.withColumn("target", coalesce(pointer["origin"], "id"))
    hops = coalesce(pointer["distance"], lit(0))
    jumped = spread_join(nodes_with_target, targets, ["target"], "left").select(
        "key",
        "id",
        "start_day",
        "next_day",
        least("chain", _extend_chain(col("its_chain"), hops)).alias("chain"),
        _extend_chain(col("its_pointer"), hops).alias("doubled"),
    )
    shortest_chain = least("chain", "offered")
    updates = {
        "improved": ~shortest_chain.eqNullSafe(col("chain")),
        "chain": shortest_chain,
        "pointer": coalesce("doubled", "pointer"),
    }
    return (
        _with_best_predecessor(jumped, split)
        .withColumns(updates)
        .drop("doubled", "offered")
    )


def _with_best_predecessor(nodes: DataFrame, split: bool) -> DataFrame:
    """Add a ``pointer`` to the predecessor with the shortest chain, dropping nodes with no start.

    ``offered`` is that chain extended to the node. A pointer uses the same struct as a chain, but
    can start from any period.
    """
    candidate = struct(isnull("chain").alias("is_unreached"), "chain", "id").alias(
        "offer"
    )
    end_events = nodes.select(
        "key", col("next_day").alias("start_day"), "id", candidate
    )
    events = nodes.unionByName(end_events, allowMissingColumns=True).filter(
        all_not_null("start_day")
    )
    keys = ["key", "start_day"]
    order_by = ["id", all_not_null("offer")]
    matched = with_preceding_min(events, keys, order_by, {"best": col("offer")}, split)
    return matched.filter(isnull("offer")).select(
        *nodes.columns,
        _extend_chain(col("best.chain"), 1).alias("offered"),
        when(all_not_null("best"), _chain_struct(lit(1), col("best.id"))).alias(
            "pointer"
        ),
    )
