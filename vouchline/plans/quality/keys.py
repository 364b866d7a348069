"""Audits of the report's join keys: coverage, uniqueness and deduplication ties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from vouchline.functions.columns import concat_matching_names
from vouchline.functions.times import epoch_micros
from vouchline.operators.cleaning import apply_types
from vouchline.operators.frames import create_literal_df, union_all
from vouchline.operators.key_filter import KeyFilter
from vouchline.plans.current import VERSION_ORDER
from vouchline.plans.report.enrichment import HISTORY_DEDUPLICATORS
from vouchline.schema import (
    EXPORT_SCHEMAS,
    LEADS,
    FOREIGN_KEYS,
    REFERRALS,
    REWARD_LOGS,
    REWARDS,
    ROW_POS,
    STATUSES,
    TRANSACTIONS,
    USERS,
    ColumnKind,
)
from vouchline.sources.exports import Exports, Source

JOIN_TABLES = {
    "status": STATUSES,
    "reward": REWARDS,
    "log": REWARD_LOGS,
    "transaction": TRANSACTIONS,
    "referrer": USERS,
    "lead": LEADS,
}

UNIQUE_KEYS = dict.fromkeys(EXPORT_SCHEMAS, "id") | {
    REFERRALS: "referral_id",
    TRANSACTIONS: "transaction_id",
}


def join_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count null-key, matched, unmatched and fanned-out referrals, and unused lookup keys, for each report join.

    The joins are not executed: both sides are counted per key in one aggregation, which is robust to key skew.
    """
    exports = Exports(spark, source)
    fk_columns = [FOREIGN_KEYS[table].column for table in JOIN_TABLES.values()]
    keys_sql = ", ".join(f"string({column})" for column in fk_columns)
    key_dfs = [
        exports.typed(REFERRALS, *fk_columns).selectExpr(
            f"posexplode(array({keys_sql})) AS (join_no, key)",
            "1 AS asked",
            "0 AS offered",
        )
    ]
    for join_no, table in enumerate(JOIN_TABLES.values()):
        key = FOREIGN_KEYS[table].key
        lookup_keys = exports.typed(table, key).filter(f"{key} IS NOT NULL")
        key_dfs.append(
            lookup_keys.selectExpr(
                f"{join_no} AS join_no",
                f"string({key}) AS key",
                "0 AS asked",
                "1 AS offered",
            )
        )

    # History tables are deduplicated to one current row per key, so their joins cannot fan out.
    fanout_joins = ", ".join(
        str(join_no)
        for join_no, table in enumerate(JOIN_TABLES.values())
        if table not in HISTORY_DEDUPLICATORS
    )
    coverage = (
        union_all(key_dfs)
        .groupBy("join_no", "key")
        .agg(expr("sum(asked) AS asked"), expr("sum(offered) AS offered"))
        .groupBy("join_no")
        .agg(
            expr("sum(asked) FILTER (WHERE key IS NULL) AS null_key_rows"),
            expr("sum(asked) FILTER (WHERE offered > 0) AS matched_rows"),
            expr(
                "sum(asked) FILTER (WHERE offered = 0 AND key IS NOT NULL) AS unmatched_rows"
            ),
            expr(
                f"sum(asked) FILTER (WHERE offered > 1 AND join_no IN ({fanout_joins})) AS multiplied_rows"
            ),
            expr("count_if(offered = 0 AND key IS NOT NULL) AS unmatched_keys"),
            expr("count_if(asked = 0) AS unused_keys"),
        )
    )
    join_names = [
        {"join_no": join_no, "join_name": name}
        for join_no, name in enumerate(JOIN_TABLES)
    ]
    joins_df = create_literal_df(spark, join_names, "join_no int, join_name string")
    return joins_df.join(coverage, "join_no", "left").drop("join_no").fillna(0)


def duplicate_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicated unique keys. One variant means harmless exact duplicates; several mean conflicting records."""
    exports = Exports(spark, source)
    hashed_tables = {
        name: apply_types(
            exports.raw(name), {key: EXPORT_SCHEMAS[name][key]}
        ).withColumn("hash", xxhash64(lit(name), key))
        for name, key in UNIQUE_KEYS.items()
    }
    # Duplicates are rare, so count key hashes first and shuffle full rows only for the candidate keys.
    hashes = union_all(df.select("hash") for df in hashed_tables.values())
    candidate_filter = KeyFilter(
        hashes.groupBy("hash").count().filter("count > 1"), "hash"
    )
    return union_all(
        _find_duplicate_keys(candidate_filter(hashed_tables[name], "hash"), name, key)
        for name, key in UNIQUE_KEYS.items()
    )


def _find_duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    non_key_columns = [name for name in EXPORT_SCHEMAS[table] if name != key]
    # ``min`` and ``max`` skip nulls. The empty string already counts as missing, so it is a safe null sentinel.
    df = df.fillna("", non_key_columns)
    variants = df.groupBy(key, *non_key_columns).agg(
        expr("count(*) AS rows"), expr(f"min({ROW_POS}) AS first_pos")
    )
    return (
        variants.groupBy(key)
        .agg(
            expr("sum(rows) AS row_count"),
            expr("count(*) AS variant_count"),
            concat_matching_names(
                {name: f"min({name}) <> max({name})" for name in non_key_columns}
            ).alias("differing_columns"),
            expr("min(first_pos) AS first_pos"),
        )
        .filter(f"row_count > 1 AND {key} IS NOT NULL")
        .selectExpr(
            f"'{table}' AS table_name",
            f"string({key}) AS key_value",
            f"* EXCEPT ({key})",
        )
    )


def ambiguous_current_rows(spark: SparkSession, source: Source) -> DataFrame:
    """List keys where different rows tie for the latest version, leaving input order as the only tie-breaker.

    Exporting the same data in another order could change the validation results for these keys. ``kept_pos`` is
    the position of the row that deduplication keeps.
    """
    exports = Exports(spark, source, *VERSION_ORDER)
    return union_all(
        _find_ambiguous_keys(exports, table, *version_columns)
        for table, version_columns in VERSION_ORDER.items()
    )


def _find_ambiguous_keys(
    exports: Exports, table: str, key: str, order_by: str
) -> DataFrame:
    sort_key = (
        epoch_micros(order_by)
        if EXPORT_SCHEMAS[table][order_by] is ColumnKind.INSTANT
        else col(order_by)
    )
    content_sql = f"struct({', '.join(name for name in EXPORT_SCHEMAS[table] if name not in (key, order_by, 'id'))}) AS content"
    # Rows tied for latest conflict if their max and min content differ, which takes a single aggregation to check.
    return (
        exports.typed(table)
        .withColumn("rank", sort_key)
        .groupBy(key)
        .agg(
            expr(f"max(struct(rank, {content_sql})).content AS greatest"),
            expr(f"min(struct(rank IS NULL, ~rank, {content_sql})).content AS least"),
            expr(f"max_by({ROW_POS}, struct(rank, ~{ROW_POS})) AS kept_pos"),
        )
        .filter(f"greatest <> least AND {key} IS NOT NULL")
        .selectExpr(f"'{table}' AS table_name", f"{key} AS key_value", "kept_pos")
    )
