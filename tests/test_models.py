"""Tests that evaluate the models on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.sample_data import to_dataframes, build_source_tables, create_df
from vouchline.crosscheck import crosscheck_sql
from vouchline.plans.models.anomalies import referrer_anomaly_scores
from vouchline.plans.models.classifier import FeatureSpec, OutcomeModel, area_under_roc
from vouchline.plans.models.predictions import (
    invalid_referral_model,
    referral_success_model,
)
from vouchline.schema import REFERRALS
from vouchline.sources.exports import load_tables


def pairwise_auc(rows, label_col: str) -> float:
    positives, negatives = (
        np.array([row.score for row in rows if row[label_col] is label])
        for label in (True, False)
    )
    return float((np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2)


@pytest.fixture(scope="module")
def success_scores(spark, medium):
    return referral_success_model(spark, medium)


def test_invalid_referral_model_meets_auc_threshold(spark, medium, tmp_path):
    scored_df = invalid_referral_model(spark, medium, str(tmp_path))
    assert_matches_sql(
        scored_df.drop("score"), crosscheck_sql("held_out_verdicts"), medium
    )
    rows = scored_df.collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert pairwise_auc(rows, "is_invalid") >= 0.63
    reported_auc = spark.read.parquet(str(tmp_path / "metrics")).first().area_under_roc
    assert reported_auc == pytest.approx(pairwise_auc(rows, "is_invalid"), abs=1e-3)


def test_success_model_meets_auc_and_calibration_thresholds(medium, success_scores):
    assert_matches_sql(
        success_scores.drop("score"), crosscheck_sql("held_out_statuses"), medium
    )
    holdout_rows = success_scores.filter("role = 'holdout'").collect()
    assert pairwise_auc(holdout_rows, "succeeded") >= 0.70
    assert abs(np.mean([row.score - row.succeeded for row in holdout_rows])) <= 0.15


def test_success_scores_have_no_label_leakage(spark, medium, success_scores):
    tables = load_tables(spark, medium)
    flipped_status_sql = "if(referral_at LIKE '2026-04%', translate(user_referral_status_id, '23', '32'), user_referral_status_id)"
    tables[REFERRALS] = tables[REFERRALS].withColumn(
        "user_referral_status_id", expr(flipped_status_sql)
    )
    rescored_df = referral_success_model(spark, tables)
    assert (
        not rescored_df.drop("score").exceptAll(success_scores.drop("score")).isEmpty()
    )
    before, after = (
        dict(df.select("referral_id", "score").collect())
        for df in (success_scores, rescored_df)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_saved_model_scores_new_rows_using_categorical_features_and_key_history(
    spark, tmp_path
):
    features = FeatureSpec("referral_id", traits=["colour"], keys=["member"])
    training_df = spark.range(600).selectExpr(
        "id AS referral_id",
        "string(id % 2) AS colour",
        "id % 3 AS member",
        "id % 2 = 0 OR id % 3 = 0 AS label",
    )
    rows = [(1, "0", 1), (2, "1", 0), (3, "1", 1), (4, None, None)]
    unseen_df = create_df(spark, rows, "referral_id int, colour string, member int")
    scored_rows = (
        OutcomeModel.train(training_df, features, str(tmp_path))
        .score(unseen_df)
        .collect()
    )
    scores = [row.score for row in sorted(scored_rows)]
    assert min(scores[:2]) > 0.5 > scores[2] and 0 < scores[3] < 1
    assert_same_rows(
        OutcomeModel.load(spark, features, str(tmp_path)).score(unseen_df).collect(),
        scored_rows,
    )


def test_area_under_roc_counts_ties_as_half(spark):
    rows = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (None, 1.0)]
    scored_df = create_df(spark, rows, "label boolean, score double")
    assert area_under_roc(scored_df) == 3.5 / 4
    assert area_under_roc(scored_df.filter("label")) is None


@pytest.mark.parametrize("model", [invalid_referral_model, referral_success_model])
def test_dirty_data_produces_valid_scores(spark, awkward, model):
    scores = [row.score for row in model(spark, awkward).collect()]
    assert scores and all(0 <= score <= 1 for score in scores)


def test_injected_fraudsters_rank_above_legitimate_referrers(spark):
    # Synthetic referrers: many legitimate members, a high-volume front desk that occasionally triggers every fraud
    # signal, and one fraudster per signal.
    referral_counts = {f"honest{index}": 6 for index in range(60)} | {"desk": 300}
    fraudsters = ("rapid", "night", "reused_phone", "irregular_grant")
    referrals, logs = [], []
    for referrer_id, referral_count in (
        referral_counts | dict.fromkeys(fraudsters, 10)
    ).items():
        for index in range(referral_count):
            signals = (
                set(fraudsters)
                if referrer_id == "desk" and index < 12
                else {referrer_id}
            )
            day = 0 if "rapid" in signals else index
            referral_at = f"2025-{1 + day // 28:02}-{1 + day % 28:02}T{2 if 'night' in signals else 14:02}:00:00Z"
            referral_id = f"{referrer_id}-{index}"
            phone = referrer_id if "reused_phone" in signals else referral_id
            referrals.append(
                {
                    "referral_id": referral_id,
                    "referrer_id": referrer_id,
                    "referral_at": referral_at,
                    "referee_phone": phone,
                }
            )
            logs += [
                {
                    "user_referral_id": referral_id,
                    "created_at": f"2026-01-0{grant_day}",
                    "is_reward_granted": "true",
                }
                for grant_day in ((1, 2) if "irregular_grant" in signals else (1, 1))
            ]
    users = [
        {"user_id": user_id, "timezone_homeclub": "UTC"}
        for user_id in (*referral_counts, *fraudsters)
    ]
    source = to_dataframes(
        spark,
        build_source_tables(
            user_referrals=referrals, user_referral_logs=logs, user_logs=users
        ),
    )

    ranked = (
        referrer_anomaly_scores(spark, source).orderBy(desc("anomaly_score")).collect()
    )
    assert {row.referrer_id: row.main_sign for row in ranked[:4]} == {
        fraudster: fraudster for fraudster in fraudsters
    }
    assert (
        ranked[4].referrer_id == "desk"
        and ranked[4].anomaly_score < ranked[3].anomaly_score / 5
    )
    assert {(row.anomaly_score, row.main_sign) for row in ranked[5:]} == {(0, None)}
