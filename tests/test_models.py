"""Tests for the models on holdout data, missing and unseen values, and injected patterns."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col, lit, when

from greenlane.models.adverse_decisions import (
    NUM_FEATURES,
    TOLERANCE,
    adverse_decision_model,
    build_decision_examples,
    score_with_challenger,
    train_challenger,
)
from greenlane.models.causes import justification_cause_model
from greenlane.models.features import TRAINING_CUTOFF
from greenlane.models.fitting import fit_ridge, term
from greenlane.models.granted_days import approved_days_model
from greenlane.models.rule_discovery import screening_rule_discovery
from greenlane.models.segments import SHARE_COLUMNS, doctor_segments, fit_segments
from greenlane.models.unusual_claims import unusual_claim_scores
from greenlane.sources.inputs import load_inputs
from tests.claims import make_claim, january, member_id_for, merge_tables
from tests.support import (
    assert_same_table,
    make_dataframe,
    make_inputs,
    run_duckdb,
    to_tuples,
    write_tables,
)

HOLDOUT_LEAVES_SQL = """
    SELECT
        leave_id,
        decision_code IN (2, 4) AS adverse,
        max(days_requested) FILTER (days_requested BETWEEN 1 AND 120) AS days_requested,
        CASE
            WHEN decision_code = 2 THEN 0
            WHEN decision_code <> 2 AND approved_to - approved_from BETWEEN 0 AND 119
                THEN approved_to - approved_from + 1
        END AS granted
    FROM leaves
    JOIN intake ON first_leave_id = leave_id
    WHERE issue_date >= DATE '2023-12-01'
    GROUP BY ALL
"""


def with_later_leaves_rejected(inputs):
    decision = when(col("issue_date") >= TRAINING_CUTOFF, 2).otherwise(
        col("decision_code")
    )
    return inputs.replace(leaves=inputs.leaves.withColumn("decision_code", decision))


def test_challenger_holdout_auc_exceeds_threshold(spark, sample_tables):
    predictions = adverse_decision_model(spark, sample_tables).toPandas()
    labels = run_duckdb(HOLDOUT_LEAVES_SQL, sample_tables).to_pandas()
    assert sorted(predictions.leave_id) == sorted(labels.leave_id)
    assert predictions.p_adverse.between(0, 1).all()

    labeled = predictions.merge(
        labels.dropna(subset="adverse").astype({"adverse": bool})
    )
    pos_scores, neg_scores = (
        labeled.p_adverse[labeled.adverse == label].values for label in (True, False)
    )
    assert np.mean(np.sign(pos_scores[:, None] - neg_scores) / 2 + 0.5) > 0.75


def test_saved_challenger_has_no_holdout_label_leakage(spark, messy, tmp_path):
    inputs = load_inputs(spark, messy)
    path = str(tmp_path / "model")
    expected = dict(to_tuples(adverse_decision_model(spark, inputs)))
    adverse_decision_model(spark, with_later_leaves_rejected(inputs), model_path=path)
    holdout_df = build_decision_examples(inputs).where(
        col("issue_date") >= TRAINING_CUTOFF
    )
    assert dict(to_tuples(score_with_challenger(holdout_df, path))) == pytest.approx(
        expected, abs=1e-12
    )


def test_predicted_days_have_lower_rmse_than_requested_days(spark, sample_tables):
    predictions = approved_days_model(spark, sample_tables).toPandas()
    labels = (
        run_duckdb(HOLDOUT_LEAVES_SQL, sample_tables)
        .to_pandas()
        .dropna(subset="days_requested")
    )
    joined = predictions.merge(labels, on=["leave_id", "days_requested"])
    assert len(joined) == len(predictions) == len(labels)
    assert (joined.predicted_days >= 0).all()

    def rmse(estimates):
        return math.sqrt(((estimates - joined.granted) ** 2).mean())

    assert rmse(joined.predicted_days) < 0.9 * rmse(joined.days_requested)


def test_cold_start_claim_gets_baseline_predictions(spark):
    leaves = [{"leave_id": 1, "issue_date": TRAINING_CUTOFF, "decision_code": 2}]
    inputs = make_inputs(
        spark, leaves=leaves, intake=[{"first_leave_id": 1, "days_requested": 5}]
    )
    assert to_tuples(adverse_decision_model(spark, inputs)) == [(1, pytest.approx(0.5))]
    assert to_tuples(approved_days_model(spark, inputs)) == [(1, 5, pytest.approx(5.0))]


def test_cause_model_holdout_accuracy_exceeds_threshold(spark, sample_tables):
    query = """
        SELECT justification, cause_code
        FROM (SELECT DISTINCT * FROM revisions WHERE justification <> '')
        WHERE (cause_code IS NOT NULL AND entered_at < TIMESTAMP '2023-10-01') IS NOT TRUE
    """
    holdout_rows = to_tuples(run_duckdb(query, sample_tables))
    predictions = to_tuples(justification_cause_model(spark, sample_tables))
    assert sorted(text for text, _ in predictions) == sorted(
        {text for text, _ in holdout_rows}
    )
    predicted_codes = dict(predictions)
    assert (
        np.mean(
            [
                predicted_codes[text] == code
                for text, code in holdout_rows
                if code is not None
            ]
        )
        > 0.7
    )


def test_cause_model_ignores_case_and_does_not_truncate_text(spark):
    large_code = 2**62 + 1
    training_rows = [
        ("anexo dañado", large_code),
        ("plazo vencido", 5),
        ("plazo parcial", 5),
    ]
    long_text = "relleno " * 5000 + "anexo dañado"
    revisions = [
        {"justification": text, "cause_code": code, "entered_at": datetime(2023, 1, 1)}
        for text, code in training_rows
    ]
    holdout_texts = ["ANEXO DAÑADO", "Anexo dañado", long_text, "?!", "", None]
    revisions += [{"justification": text, "cause_code": 9} for text in holdout_texts]
    predictions = justification_cause_model(
        spark, make_inputs(spark, revisions=revisions)
    )
    assert dict(to_tuples(predictions)) == dict.fromkeys(
        holdout_texts[:3], large_code
    ) | {"?!": 5}


def test_segments_have_low_within_cluster_variance(spark, sample_tables):
    doctors = doctor_segments(spark, sample_tables).toPandas()
    points = doctors[list(SHARE_COLUMNS)].values
    centroids = doctors.groupby("segment")[list(SHARE_COLUMNS)].mean().values
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), doctors.segment]
    assert set(doctors.segment) == {0, 1, 2, 3}
    assert assigned_distances.sum() < 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
    assert np.mean(assigned_distances == distances.min(axis=1)) > 0.98


def test_doctor_profiles_count_each_claim_once(spark, messy):
    query = """
        SELECT doctor_id, count(*) AS claims, avg(COLUMNS('share')::INT)
        FROM (
            SELECT
                doctor_id,
                bool_or(dx_group = 'PSIQUIATRICAS') IS TRUE AS psychiatric_share,
                bool_or(dx_group = 'OSTEOMUSCULARES') IS TRUE AS musculoskeletal_share,
                bool_or(days_requested > 15) IS TRUE AS long_share
            FROM predictions
            JOIN intake USING (folio_no, member_id)
            WHERE doctor_id IS NOT NULL
            GROUP BY doctor_id, folio_no, member_id
        )
        GROUP BY doctor_id
        HAVING claims >= 10
    """
    profiles_df = doctor_segments(spark, messy, starts=1).drop("segment")
    assert_same_table(profiles_df.toArrow(), run_duckdb(query, messy))


def test_rule_discovery_finds_injected_rule_among_passing_claims(spark, tmp_path):
    def make_labeled_claim(index):
        features = {
            "dx_code": ("Z01", "Z02")[index % 2],
            "days_requested": (2, 5, 12)[index % 3],
        }
        fails_existing_rules = index % 7 == 0
        is_adverse = fails_existing_rules or features == {
            "dx_code": "Z02",
            "days_requested": 12,
        }
        issue_date = date(2023, 6, 1) if index < 420 else TRAINING_CUTOFF
        return make_claim(
            index,
            intake=features | {"continuation": "S" if fails_existing_rules else "N"},
            leave={"decision_code": 2 if is_adverse else 1, "issue_date": issue_date},
        )

    input_dir = write_tables(
        tmp_path, **merge_tables(*map(make_labeled_claim, range(630)))
    )
    (rule,) = screening_rule_discovery(spark, input_dir).collect()
    assert rule.rule_text == "dx_code = 'Z02' AND days_requested >= 11"
    assert (rule.training_claims, rule.held_out_claims, rule.held_out_rate) == (
        60,
        30,
        1.0,
    )
    assert rule.held_out_lift == pytest.approx(6)
    assert rule.claims_stopped_so_far == pytest.approx(1 / 6)
    assert rule.adverse_caught_so_far == 1.0


def test_injected_anomalies_rank_first_with_reasons(spark):
    anomalies = {0: {"days_requested": 90}, 1: {"dx_group": "ONCOLOGICAS"}}
    claims = [make_claim(index, intake=anomalies.get(index)) for index in range(200)]
    red_claim = make_claim(
        200, intake={"days_requested": 300}, predictions=({"model_signal": "ROJO"},)
    )
    ranked_df = unusual_claim_scores(
        spark, make_inputs(spark, **merge_tables(*claims, red_claim))
    )
    rows = sorted(ranked_df.collect())
    assert [row.place for row in rows] == list(range(1, 201))
    assert (rows[0].member_id, rows[0].long_for_diagnosis) == (
        member_id_for(0),
        math.log(200),
    )
    assert (rows[1].member_id, rows[1].main_reason) == (
        member_id_for(1),
        "rare_for_doctor",
    )
    assert {row.score for row in rows[2:]} == {0.0}


def test_every_green_claim_is_ranked_despite_missing_values(spark, messy):
    query = """
        SELECT DISTINCT folio_no, member_id
        FROM predictions
        JOIN intake USING (folio_no, member_id)
        WHERE model_signal = 'VERDE'
    """
    rows = sorted(unusual_claim_scores(spark, messy).collect())
    assert sorted(row[1:3] for row in rows) == sorted(
        to_tuples(run_duckdb(query, messy))
    )
    scores = [row.score for row in rows]
    assert scores == sorted(scores, reverse=True) and all(map(math.isfinite, scores))


def test_abuse_ranks_above_data_entry_error_and_catch_all_account(spark):
    def make_leave_history(index, num_leaves):
        prior_leave = {"member_id": member_id_for(index), "issue_date": january(2)}
        return {
            "leaves": [
                prior_leave | {"leave_id": -1_000 * index - n}
                for n in range(num_leaves)
            ]
        }

    anomalies = {1: {"days_requested": 20}, 2: {"days_requested": 300}}
    claims = [make_claim(index, intake=anomalies.get(index)) for index in range(50)]
    inputs = make_inputs(
        spark,
        **merge_tables(*claims, make_leave_history(1, 12), make_leave_history(3, 500)),
    )
    rows_by_member = {
        row.member_id: row for row in unusual_claim_scores(spark, inputs).collect()
    }
    abuse_row, typo_row, catch_all_row = (
        rows_by_member[member_id_for(index)] for index in (1, 2, 3)
    )
    assert (abuse_row.place, abuse_row.data_faults) == (1, "")
    assert (typo_row.score, typo_row.data_faults) == (0, "implausible_request")
    assert (catch_all_row.score, catch_all_row.data_faults) == (0, "catch_all_account")


def test_challenger_converges_with_fixed_feature_count(
    spark, messy, sample_tables, tmp_path
):
    for index, input_dir in enumerate((messy, sample_tables)):
        examples_df = build_decision_examples(load_inputs(spark, input_dir))
        regression = train_challenger(examples_df, f"{tmp_path}/{index}").stages[-1]
        *_, previous_loss, final_loss = regression.summary.objectiveHistory
        assert regression.numFeatures == NUM_FEATURES
        assert previous_loss - final_loss < TOLERANCE * final_loss


def test_k_means_runs_until_convergence(spark):
    points_df = spark.range(3_000).select(
        array_to_vector(array(col("id") / 3)).alias("features")
    )
    model = fit_segments(points_df, segments=12, starts=1)
    clustered_df = model.transform(
        points_df.withColumn("x", vector_to_array("features")[0])
    )
    means = [
        mean for _, mean in sorted(to_tuples(clustered_df.groupBy("segment").avg("x")))
    ]
    assert model.summary.numIter > 20
    assert np.ravel(model.clusterCenters()) == pytest.approx(means, abs=1e-3)


def test_ridge_regression_matches_closed_form_solution(spark):
    rng = np.random.default_rng(0)
    a, b, weight, label = rng.integers([0, 2, 1, -9], [4, 6, 9, 9], (200, 4)).T
    rows = np.column_stack([a, b, weight, weight * label]).tolist()
    df = make_dataframe(spark, rows, "a int, b int, weight long, weighted_label long")
    terms = array(term(col("a")), term(col("b"), col("a") / 2), term(lit(6)))
    model = fit_ridge(df, terms, shrinkage=3.0, unshrunk=[6])

    design = np.eye(7)[a] + np.eye(7)[b] * a[:, None] / 2 + np.eye(7)[6]
    gram = design.T * weight @ design + np.diag([3.0] * 6 + [0.0])
    expected = design @ np.linalg.solve(gram, design.T @ (weight * label))
    assert np.ravel(to_tuples(df.select(model.prediction()))) == pytest.approx(expected)


def test_cause_model_predicts_null_without_training_data(spark):
    inputs = make_inputs(spark, revisions=[{"justification": "a", "cause_code": 1}] * 2)
    assert to_tuples(justification_cause_model(spark, inputs)) == [("a", None)]
