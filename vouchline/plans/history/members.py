"""Build a current snapshot and a type 2 slowly changing dimension (SCD) from the member audit log."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.operators.reduction import drop_duplicate_rows
from vouchline.operators.windows import (
    lead_measure,
    with_window_measures,
    lag_measure,
    reverse_cumulative,
    cumulative,
)
from vouchline.plans.current import latest_user
from vouchline.schema import ROW_POS, USERS
from vouchline.sources.exports import Exports, Source
from vouchline.sources.tables import replace_table

MEMBER_DETAIL_COLUMNS = (
    "name",
    "phone_number",
    "homeclub",
    "timezone_homeclub",
    "membership_expired_date",
    "is_deleted",
)


def current_users(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the latest typed record for each member, with its history row count. Deleted members are included."""
    users_df = latest_user(
        Exports(spark, source, USERS).typed(USERS), count_as="history_rows"
    )
    return replace_table(
        users_df.select(
            "user_id", ROW_POS, "id", *MEMBER_DETAIL_COLUMNS, "history_rows"
        ),
        target,
        "users",
    )


def user_history_versions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write each member's SCD type 2 versions, with the range of log ids over which each was effective.

    Log records with no changes are counted but do not start a new version. Reverting to earlier values does.
    """
    user_logs_df = (
        Exports(spark, source, USERS)
        .typed(USERS)
        .filter("user_id IS NOT NULL AND id IS NOT NULL")
    )
    details_expr = f"struct({', '.join(MEMBER_DETAIL_COLUMNS)})"
    lagged_df = with_window_measures(
        drop_duplicate_rows(user_logs_df, ["user_id", "id"]).drop(ROW_POS),
        ["user_id"],
        ["id"],
        before=lag_measure(details_expr),
        saves_left=reverse_cumulative("sum", "1"),
    )
    versions_df = with_window_measures(
        lagged_df.filter(f"before IS DISTINCT FROM {details_expr}").drop("before"),
        ["user_id"],
        ["id"],
        version_no=cumulative("sum", "1"),
        next=lead_measure("struct(id, saves_left)"),
    ).selectExpr(
        "user_id",
        "int(version_no) AS version_no",
        "id AS from_id",
        "next.id AS to_id",
        "next IS NULL AS is_current",
        "saves_left - coalesce(next.saves_left, 0) AS saves",
        *MEMBER_DETAIL_COLUMNS,
    )
    return replace_table(versions_df, target, "user-versions")
