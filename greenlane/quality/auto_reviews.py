"""Select auto-reviewed claims for manual audit."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from greenlane.functions.claims import CLAIM_KEY, is_auto_reviewed
from greenlane.functions.dates import month_start, seconds_between
from greenlane.functions.logic import all_not_null
from greenlane.operators.asof import asof_join
from greenlane.operators.copies import count_duplicates
from greenlane.operators.ordering import top_per_group
from greenlane.operators.skew import has_hot_key
from greenlane.plans.members import blocking_actions
from greenlane.policy import STANDARD_POLICY, Policy
from greenlane.sources.inputs import Source, load_inputs


def auto_reviewed(intake: DataFrame) -> DataFrame:
    """Filter to auto-reviewed intake rows with a non-null claim key and ``received_at``."""
    return intake.filter(all_not_null(*CLAIM_KEY, "received_at") & is_auto_reviewed())


def auto_approval_recalls(
    spark: SparkSession,
    source: Source,
    policy: Policy = STANDARD_POLICY,
    within: timedelta = timedelta(days=90),
) -> DataFrame:
    """Find auto-reviewed claims whose member was blocked within the given period after receipt.

    Each claim is joined to the earliest such blocking action, with ties broken by lowest code.
    """
    inputs = load_inputs(spark, source)
    reviewed = auto_reviewed(inputs.intake)
    blocking = blocking_actions(inputs.actions, policy)
    joined = asof_join(
        reviewed.groupBy(*CLAIM_KEY).agg(F.min("received_at").alias("received_at")),
        blocking.groupBy("member_id", "recorded_at").agg(
            F.min("action_code").alias("action_code")
        ),
        ["member_id"],
        at="received_at",
        event_at="recorded_at",
        forward=True,
        strict=True,
        split=has_hot_key(["member_id"], reviewed, blocking),
    )
    return joined.filter(
        seconds_between("received_at", "recorded_at") <= within.total_seconds()
    )


def audit_sample(
    spark: SparkSession, source: Source, size: int = 20, seed: int = 0
) -> DataFrame:
    """Take a stratified random sample of ``size`` auto-reviewed claims per month and operator.

    Claims are deduplicated and ordered by a hash of the seed, stratum and claim key, so duplicates
    do not bias the sample and the result is independent of row order and partitioning.
    """
    stratum = struct(
        month_start("received_at").alias("received_month"), "operator_name"
    )
    reviewed = auto_reviewed(load_inputs(spark, source).intake)
    claims = reviewed.select(stratum.alias("stratum"), *CLAIM_KEY).distinct()
    sort_hash = xxhash64(lit(seed), "stratum", *CLAIM_KEY)
    sampled = top_per_group(
        claims, ["stratum"], [sort_hash, *CLAIM_KEY], size, "pick_no"
    )
    with_counts = sampled.join(
        count_duplicates(claims, "stratum", name="stratum_claims"), "stratum"
    )
    return with_counts.select("stratum.*", "pick_no", *CLAIM_KEY, "stratum_claims")
