"""Graph analytics on leave chains and doctor-member relationships for fraud review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, date_add, lit

from greenlane import codes
from greenlane.functions.claims import CLAIM_KEY
from greenlane.functions.leaves import is_adverse
from greenlane.functions.logic import all_not_null
from greenlane.operators.chains import compute_chain_distances
from greenlane.operators.components import connected_components
from greenlane.operators.diffusion import personalized_pagerank
from greenlane.operators.joins import spread_join
from greenlane.operators.skew import has_hot_key
from greenlane.plans.members import blocking_actions
from greenlane.policy import STANDARD_POLICY, Policy
from greenlane.sources.inputs import Source, load_inputs
from greenlane.sources.scratch import checkpoint


def adverse_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Find all leaves reachable from an adverse leave through a chain of adjacent leaves.

    The ``no_adverse_predecessor`` rule only detects those at ``distance`` 1.
    """
    leaves = load_inputs(spark, source).leaves
    predecessors = leaves.withColumn("start_date", date_add("approved_to", 1))
    chain_distances = compute_chain_distances(
        leaves,
        key="member_id",
        identifier="leave_id",
        start="start_date",
        end="approved_to",
        is_origin=is_adverse(),
        split=has_hot_key(["member_id", "start_date"], leaves, predecessors),
    )
    return chain_distances.withColumnRenamed("origin", "origin_leave_id")


def doctor_member_rings(
    spark: SparkSession, source: Source, min_claims: int = 2
) -> DataFrame:
    """Find connected components of doctors and members linked by repeated red-scored claims.

    ``ring_id`` is the lowest doctor id in the component. Each member's doctors are linked to the
    one with the lowest id, so connected components runs on a much smaller doctor-only graph.
    """
    predictions = load_inputs(spark, source).predictions
    edges = checkpoint(
        predictions.filter(
            (col("model_signal") == codes.RED) & all_not_null(*CLAIM_KEY, "doctor_id")
        )
        .groupBy("doctor_id", "member_id")
        .agg(count_distinct("folio_no").alias("claims"))
        .filter(col("claims") >= min_claims)
    )
    min_doctor_by_member = edges.groupBy("member_id").agg(
        F.min("doctor_id").alias("node")
    )
    doctor_edges = spread_join(edges, min_doctor_by_member, ["member_id"]).select(
        "doctor_id", "node"
    )

    doctors = edges.select(lit("doctor"), "doctor_id", col("doctor_id").alias("node"))
    vertices = doctors.distinct().union(
        min_doctor_by_member.select(lit("member"), "member_id", "node")
    )
    vertices = vertices.toDF("person_role", "person_id", "node")
    ring_assignments = spread_join(
        vertices, connected_components(doctor_edges), ["node"], "left"
    ).select("person_role", "person_id", coalesce("root", "node").alias("ring_id"))
    ring_sizes = ring_assignments.groupBy("ring_id").agg(
        count_if(col("person_role") == "doctor").alias("ring_doctors"),
        count_if(col("person_role") == "member").alias("ring_members"),
    )
    return spread_join(ring_assignments, ring_sizes, ["ring_id"])


def blocked_risk_spread(
    spark: SparkSession,
    source: Source,
    policy: Policy = STANDARD_POLICY,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Run personalized PageRank on the doctor-member graph, seeded with blocked members.

    The ``exposure`` scores sum to 1, or are all 0 if no blocked member has a claim.
    """
    inputs = load_inputs(spark, source)
    edge_cols = ("member_id", "doctor_id")
    edges = (
        inputs.predictions.filter(all_not_null(*edge_cols))
        .select(*edge_cols)
        .distinct()
    )
    seeds = blocking_actions(inputs.actions, policy).select("member_id")
    members, doctors = personalized_pagerank(edges, seeds, iterations, damping)
    scores = members.select(lit("member"), "*").union(
        doctors.select(lit("doctor"), "*")
    )
    return scores.toDF("person_role", "person_id", "links", "exposure")
