"""Predict referral outcomes from the features available at creation time."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr

from vouchline.functions.labels import tidy
from vouchline.functions.times import is_known_zone
from vouchline.operators.frames import create_literal_df
from vouchline.operators.joins import broadcast_if_small
from vouchline.operators.reduction import drop_duplicate_rows
from vouchline.plans.current import get_current_referrals, latest_lead, latest_user
from vouchline.plans.models.classifier import (
    LABEL_COLUMN,
    FeatureSpec,
    OutcomeModel,
    area_under_roc,
)
from vouchline.plans.report.enrichment import (
    join_lead,
    join_referrer,
    join_status,
    measure_referrals,
)
from vouchline.plans.report.validation import (
    REPORT_ID,
    VERDICT_COLUMN,
    ValidationPipeline,
)
from vouchline.schema import (
    FAILED,
    LEADS,
    PENDING,
    REFERRALS,
    STATUSES,
    SUCCESSFUL,
    USERS,
)
from vouchline.sources.exports import Exports, Source
from vouchline.sources.tables import replace_table
from vouchline.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)

# Referrals created before this UTC date form the training set; the rest form the holdout set.
TRAINING_CUTOFF = date(2026, 3, 1)

_BASE_FEATURE_COLUMNS = (
    "source",
    "channel",
    "referrer_homeclub",
    "referrer_is_deleted",
    "has_referrer",
    "is_member",
    "has_known_zone",
    "near_month_end",
)
INVALID_FEATURES = FeatureSpec(
    REPORT_ID,
    (*_BASE_FEATURE_COLUMNS, "own_phone"),
    keys=("referrer_id", "referee_phone"),
)
SUCCESS_FEATURES = FeatureSpec(
    "referral_id", _BASE_FEATURE_COLUMNS, keys=("referrer_id",)
)


def build_referral_features() -> list[Column]:
    """Return the feature columns shared by both models, for referrals joined with their referrer and lead."""
    source = tidy("referral_source")
    return [
        source.alias("source"),
        concat_ws("/", source, tidy("lead_source_category")).alias("channel"),
        col("referrer_homeclub"),
        col("referrer_is_deleted"),
        expr("referrer_id IS NOT NULL AS has_referrer"),
        expr("referrer_membership_expired >= date(referral_at) AS is_member"),
        is_known_zone("timezone_referrer").alias("has_known_zone"),
        # Payment for a referral created near month end can easily fall in the next month.
        expr(
            "datediff(last_day(date(referral_at)), date(referral_at)) < 4 AS near_month_end"
        ),
    ]


def invalid_referral_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on verdicts before ``cutoff`` and predict the probability that each holdout report row is invalid.

    The model and its ROC AUC are saved under ``target``.
    """
    features_df = ValidationPipeline(spark, source).numbered(
        "referral_id",
        *INVALID_FEATURES.keys,
        *build_referral_features(),
        expr("referee_phone = referrer_phone_number AS own_phone"),
        expr(f"NOT {VERDICT_COLUMN} AS {LABEL_COLUMN}"),
        expr(f"date(referral_at) < DATE '{cutoff}' AS is_example"),
        wide=True,
    )
    scored_df = _train_and_score(
        features_df, INVALID_FEATURES, target or scratch_folder(spark, "invalid-model")
    )
    return scored_df.selectExpr(REPORT_ID, f"{LABEL_COLUMN} AS is_invalid", "score")


def referral_success_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on successful and failed referrals, and predict the success probability of pending and holdout ones.

    The model and its ROC AUC are saved under ``target``.
    """
    exports = Exports(spark, source, REFERRALS, STATUSES, USERS, LEADS)
    hot_keys = measure_referrals(exports.text(REFERRALS)).hot
    columns = (
        "referral_at",
        "referral_source",
        "referrer_id",
        "referee_id",
        "user_referral_status_id",
    )
    statuses = drop_duplicate_rows(exports.typed(STATUSES, "id", "description"), ["id"])
    features_df = (
        get_current_referrals(exports, *columns)
        .transform(join_status, broadcast_if_small(statuses))
        .withColumn("status", tidy("referral_status"))
        .filter(
            f"referral_at IS NOT NULL AND status IN ('{PENDING}', '{SUCCESSFUL}', '{FAILED}')"
        )
        .transform(join_lead, latest_lead(exports.typed(LEADS)), hot_keys["referee_id"])
        .transform(
            join_referrer, latest_user(exports.typed(USERS)), hot_keys["referrer_id"]
        )
        .select(
            "referral_id",
            *SUCCESS_FEATURES.keys,
            *build_referral_features(),
            expr(f"nullif(status, '{PENDING}') = '{SUCCESSFUL}' AS {LABEL_COLUMN}"),
            expr(
                f"status <> '{PENDING}' AND date(referral_at) < DATE '{cutoff}' AS is_example"
            ),
        )
    )
    scored_df = _train_and_score(
        features_df, SUCCESS_FEATURES, target or scratch_folder(spark, "success-model")
    )
    role_expr = f"if({LABEL_COLUMN} IS NULL, 'pending', 'holdout') AS role"
    return scored_df.selectExpr(
        "referral_id", role_expr, f"{LABEL_COLUMN} AS succeeded", "score"
    )


def _train_and_score(df: DataFrame, features: FeatureSpec, folder: str) -> DataFrame:
    """Train on the rows where ``is_example`` is true and score those where it is false."""
    df = materialize(df)
    model = OutcomeModel.train(df.filter("is_example"), features, folder)
    scored_df = materialize(
        model.score(df.filter("NOT is_example")).select(
            features.row_id, LABEL_COLUMN, "score"
        )
    )
    auc = area_under_roc(scored_df)
    log.info(
        "Saved a model to %s; area under the ROC curve on held-out rows: %s",
        folder,
        auc,
    )
    metrics = create_literal_df(
        df.sparkSession, [{"area_under_roc": auc}], "area_under_roc double"
    )
    replace_table(metrics, f"{folder}/metrics")
    return scored_df
