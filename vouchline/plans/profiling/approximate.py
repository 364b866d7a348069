"""Approximate profiles for very large exports: each scans the data once and shuffles only fixed-size sketches."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vouchline.operators.cells import COLUMN, UnpivotedCells
from vouchline.operators.profiles import unpivot_raw_tables
from vouchline.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    sketch_merge_key,
)
from vouchline.schema import (
    EXPORT_SCHEMAS,
    LEADS,
    REFERRALS,
    REWARD_LOGS,
    TRANSACTIONS,
    USERS,
)
from vouchline.sources.exports import Exports, Source, load_tables

# Keys the report uses to join or deduplicate the tables that grow over time.
JOIN_KEYS = {
    REFERRALS: ("referrer_id", "referee_id", "transaction_id"),
    REWARD_LOGS: ("user_referral_id",),
    TRANSACTIONS: ("transaction_id",),
    USERS: ("user_id",),
    LEADS: ("lead_id",),
}

# A frequent-items sketch of this size has a count error below 0.2% of the rows, for any distribution.
_MAX_TRACKED_VALUES = 1_500
_HOT_SHARE_THRESHOLD = 0.0075
_MAX_HOT_VALUES = 200


def approx_dataset_profile(
    spark: SparkSession, source: Source, tables: Iterable[str] = EXPORT_SCHEMAS
) -> DataFrame:
    """Profile every column with exact counts, min and max, and a distinct count accurate to a few percent."""
    cells = unpivot_raw_tables(load_tables(spark, source, tables))
    partial_aggregates = cells.rows.groupBy(sketch_merge_key(), COLUMN).agg(
        expr("count(*) AS rows"),
        expr("count(value) AS filled"),
        distinct_sketch("value").alias("sketch"),
        expr("min(value) AS least"),
        expr("max(value) AS greatest"),
    )
    return cells.named(
        cells.padded(partial_aggregates)
        .groupBy(COLUMN)
        .agg(
            expr("coalesce(sum(rows), 0) AS total_rows"),
            expr("coalesce(sum(rows - filled), 0) AS null_count"),
            distinct_estimate("sketch").alias("approx_distinct"),
            expr("min(least) AS min_value"),
            expr("max(greatest) AS max_value"),
        )
    )


def approx_hot_join_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find skewed join key values: all that occur in at least 1% of a table's rows, and none below 0.5%.

    Missing values are counted together and reported as null.
    """
    exports = Exports(spark, source, *JOIN_KEYS)
    cells = UnpivotedCells(
        {table: exports.text(table, *keys) for table, keys in JOIN_KEYS.items()}
    )
    # The empty string already counts as missing, so it is a safe sentinel for null in the sketch.
    hot_keys = (
        cells.rows.groupBy(sketch_merge_key(), COLUMN)
        .agg(
            expr("count(*) AS rows"),
            expr(
                f"approx_top_k_accumulate(coalesce(value, ''), {_MAX_TRACKED_VALUES}) AS sketch"
            ),
        )
        .groupBy(COLUMN)
        .agg(
            expr("sum(rows) AS total_rows"),
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES}) AS sketch"),
        )
        .selectExpr(
            COLUMN,
            "total_rows",
            f"inline(approx_top_k_estimate(sketch, {_MAX_HOT_VALUES}))",
        )
        .filter(f"count >= {_HOT_SHARE_THRESHOLD} * total_rows")
    )
    return cells.named(
        hot_keys.selectExpr(
            COLUMN,
            "nullif(item, '') AS key_value",
            "count AS approx_rows",
            "total_rows",
        )
    )
