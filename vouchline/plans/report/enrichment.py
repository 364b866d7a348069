"""Enrich each referral with its status, reward, payment, reward decision, referrer and lead.

All joins are left joins, so no referral is dropped. The three history tables are deduplicated to the latest record
per key. The other three lookups are joined as is, so a duplicate key in them fans a referral out to multiple rows.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from vouchline.functions.parsing import extract_int
from vouchline.operators.cleaning import select_and_rename
from vouchline.operators.distribution import (
    Distribution,
    HotKeys,
    find_hot_keys,
    repartition_by_slice,
    measure_distribution,
)
from vouchline.operators.frames import add_codegen_barrier
from vouchline.operators.joins import (
    broadcast_if_small,
    join_copartitioned,
    lookup_join,
)
from vouchline.operators.key_filter import split_by_keys
from vouchline.plans.current import latest_lead, latest_referral_log, latest_user
from vouchline.schema import (
    LEADS,
    FOREIGN_KEYS,
    REFERRAL_COLUMNS,
    REFERRALS,
    REWARD_LOGS,
    REWARDS,
    ROW_POS,
    STATUSES,
    TRANSACTIONS,
    USERS,
)
from vouchline.session import run_concurrently
from vouchline.sources.csv_files import has_scan_positions, materialize_positions
from vouchline.sources.exports import Exports
from vouchline.workspace import materialize

# Composite key of a joined row, and the report's sort order.
JOINED_ORDER_COLUMNS = (ROW_POS, "status_pos", "reward_pos", "transaction_pos")

HISTORY_DEDUPLICATORS = {
    USERS: latest_user,
    LEADS: latest_lead,
    REWARD_LOGS: latest_referral_log,
}
LARGE_LOOKUP_TABLES = (TRANSACTIONS, *HISTORY_DEDUPLICATORS)

# Columns that validation reads from each table; an empty tuple selects all columns.
_INPUT_COLUMNS = {
    LEADS: ("id", "lead_id", "source_category", "timezone_location"),
    TRANSACTIONS: (),
    REWARDS: ("id", "reward_value"),
    USERS: (),
    REWARD_LOGS: ("user_referral_id", "created_at", "is_reward_granted"),
    STATUSES: ("id", "description"),
    REFERRALS: REFERRAL_COLUMNS,
}

# Maps user columns to their names after the referrer join.
REFERRER_RENAMES = {
    "user_id": "referrer_id",
    "name": "referrer_name",
    "phone_number": "referrer_phone_number",
    "homeclub": "referrer_homeclub",
    "timezone_homeclub": "timezone_referrer",
    "membership_expired_date": "referrer_membership_expired",
    "is_deleted": "referrer_is_deleted",
}
REFERRER_COLUMNS = REFERRER_RENAMES | {ROW_POS: "user_log_pos"}

type Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class Skew:
    """Data skew statistics for the enrichment joins."""

    # Hot transaction ids on the referral side and on the payment side, respectively.
    claimed_payments: HotKeys
    repeated_payments: HotKeys
    # Distribution of the referrals' join keys and sort order after the payment join.
    joined: Distribution

    @classmethod
    def of(cls, tables: Tables, repeated_payments: HotKeys | None = None) -> "Skew":
        """Measure the skew in ``tables``. Pass ``repeated_payments`` to reuse the result from an earlier batch."""
        referrals = tables[REFERRALS]
        if repeated_payments is None:
            tasks = partial(measure_referrals, referrals), partial(
                find_repeated_payments, tables
            )
            distribution, repeated_payments = run_concurrently(
                referrals.sparkSession, tasks
            )
        else:
            distribution = measure_referrals(referrals)
        skew = cls(distribution.hot["transaction_id"], repeated_payments, distribution)
        # Fan-out from a heavily duplicated payment id makes a single referral a hot key in every downstream step.
        return (
            replace(skew, joined=measure_referrals(join_fanout_lookups(tables, skew)))
            if repeated_payments
            else skew
        )


def measure_referrals(referrals: DataFrame) -> Distribution:
    return measure_distribution(
        referrals,
        [ROW_POS, *(FOREIGN_KEYS[name].column for name in LARGE_LOOKUP_TABLES)],
        _get_row_id_columns(referrals),
    )


def find_repeated_payments(tables: Tables) -> HotKeys:
    if TRANSACTIONS not in tables:
        return HotKeys()
    return find_hot_keys(
        tables[TRANSACTIONS].filter("transaction_id IS NOT NULL"), "transaction_id"
    )


def load_typed_inputs(exports: Exports) -> Tables:
    """Load the typed columns that validation needs from each table in ``exports``."""

    def load_table(name: str) -> DataFrame:
        table = exports.typed(name, *_INPUT_COLUMNS[name])
        if name in HISTORY_DEDUPLICATORS:
            return table
        # These tables define the report's row order, and are scanned for statistics and row counts before the joins.
        table = materialize_positions(table)
        return broadcast_if_small(table) if name in (STATUSES, REWARDS) else table

    table_names = [name for name in _INPUT_COLUMNS if name in exports.tables]
    return dict(
        zip(
            table_names,
            run_concurrently(
                exports.spark, (partial(load_table, name) for name in table_names)
            ),
        )
    )


def deduplicate_histories(tables: Tables) -> Tables:
    """Return ``tables`` with each history table deduplicated to the latest record per key."""
    return {
        name: (
            HISTORY_DEDUPLICATORS[name](table)
            if name in HISTORY_DEDUPLICATORS
            else table
        )
        for name, table in tables.items()
    }


def restrict_to_referrals(referrals: DataFrame, tables: Tables) -> Tables:
    """Substitute ``referrals`` into ``tables`` and filter out most large-lookup rows that they do not reference."""
    filtered_tables = tables | {REFERRALS: referrals}
    for name in tables.keys() & LARGE_LOOKUP_TABLES:
        foreign_key, lookup_key = FOREIGN_KEYS[name]
        filtered_tables[name], _ = split_by_keys(
            tables[name],
            referrals.selectExpr(f"{foreign_key} AS {lookup_key}"),
            [lookup_key],
        )
    return filtered_tables


def join_status(referrals: DataFrame, statuses: DataFrame) -> DataFrame:
    column_mapping = {
        "id": "user_referral_status_id",
        ROW_POS: "status_pos",
        "description": "referral_status",
    }
    return lookup_join(
        referrals,
        select_and_rename(statuses, column_mapping),
        "user_referral_status_id",
    )


def join_reward(referrals: DataFrame, rewards: DataFrame) -> DataFrame:
    column_mapping = {
        "id": "referral_reward_id",
        ROW_POS: "reward_pos",
        "reward_value": "reward_value",
    }
    parsed_rewards = select_and_rename(rewards, column_mapping).withColumn(
        "num_reward_days", extract_int("reward_value")
    )
    return lookup_join(referrals, parsed_rewards, "referral_reward_id")


def join_transaction(
    referrals: DataFrame,
    transactions: DataFrame,
    hot: HotKeys | None = None,
    repeated: HotKeys | None = None,
) -> DataFrame:
    payments = transactions.withColumnRenamed(ROW_POS, "transaction_pos")
    return lookup_join(
        referrals,
        payments,
        "transaction_id",
        hot=hot,
        right_hot=repeated,
        right_row_id="transaction_pos",
    )


def join_referral_log(
    referrals: DataFrame, current_logs: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Join the latest reward decision. ``reward_granted_at`` is its timestamp, even if no reward was granted."""
    column_mapping = {
        "user_referral_id": "referral_id",
        "is_reward_granted": "is_reward_granted",
        "created_at": "reward_granted_at",
    }
    return _join_latest_records(
        referrals, select_and_rename(current_logs, column_mapping), "referral_id", hot
    )


def join_referrer(
    referrals: DataFrame, current_users: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Join the referrer's latest record. ``user_log_pos`` is its position in the user history, or null if unmatched."""
    return _join_latest_records(
        referrals,
        select_and_rename(current_users, REFERRER_COLUMNS),
        "referrer_id",
        hot,
    )


def join_lead(
    referrals: DataFrame, current_leads: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    column_mapping = {
        "lead_id": "referee_id",
        "source_category": "lead_source_category",
        "timezone_location": "timezone_lead",
    }
    return _join_latest_records(
        referrals, select_and_rename(current_leads, column_mapping), "referee_id", hot
    )


def _join_latest_records(
    referrals: DataFrame, latest_df: DataFrame, key: str, hot: HotKeys | None
) -> DataFrame:
    return lookup_join(
        referrals, latest_df, key, hot=hot, row_id=_get_row_id_columns(referrals)
    )


def _get_row_id_columns(referrals: DataFrame) -> tuple[str, ...]:
    return tuple(name for name in JOINED_ORDER_COLUMNS if name in referrals.columns)


def join_fanout_lookups(tables: Tables, skew: Skew) -> DataFrame:
    """Join the referrals with the lookups in ``tables`` that can fan out, and so determine the report's rows."""
    joined_df = tables[REFERRALS]
    if TRANSACTIONS in tables:
        joined_df = join_transaction(
            joined_df,
            tables[TRANSACTIONS],
            skew.claimed_payments,
            skew.repeated_payments,
        )
    for name, join_fn in ((STATUSES, join_status), (REWARDS, join_reward)):
        if name in tables:
            joined_df = join_fn(joined_df, tables[name])
    return joined_df


def build_join_skeleton(tables: Tables, skew: Skew) -> DataFrame:
    """Return one row per ``join_fanout_lookups`` row, in the same slice, for counting. Most rows lack payment data.

    Only duplicate payment ids cause fan-out, so the other payments are neither shuffled nor joined.
    """
    # With a heavily duplicated payment id, a row's slice also depends on the payment's position.
    if skew.repeated_payments:
        return join_fanout_lookups(tables, skew)
    key = "_payment_hash"
    referrals = tables[REFERRALS].withColumn(key, xxhash64("transaction_id"))
    payments = (
        tables[TRANSACTIONS]
        .filter("transaction_id IS NOT NULL")
        .withColumn(key, xxhash64("transaction_id"))
    )
    duplicate_keys = materialize(payments.groupBy(key).count().filter("count > 1"))
    fanout_referrals, other_referrals = split_by_keys(referrals, duplicate_keys, [key])
    duplicate_payments, _ = split_by_keys(payments, duplicate_keys, [key])
    joined_df = join_transaction(
        fanout_referrals, duplicate_payments.drop(key), skew.claimed_payments
    )
    base_tables = {
        name: table for name, table in tables.items() if name not in LARGE_LOOKUP_TABLES
    }
    return join_fanout_lookups(
        base_tables
        | {
            REFERRALS: joined_df.unionByName(
                other_referrals, allowMissingColumns=True
            ).drop(key)
        },
        skew,
    )


def enrich_referrals(tables: Tables, skew: Skew) -> DataFrame:
    """Join the referrals with every lookup in ``tables``. Expects typed tables and deduplicated histories.

    Every retained column is shuffled once per join, so prefer ``enrich_by_slice`` for wide results.
    """
    # Payments grow with the referrals, so they are never broadcast. The shuffle also distributes referrals from
    # a single unsplittable file across all cores.
    hinted_tables = {
        name: table.hint("merge") if name == TRANSACTIONS else table
        for name, table in tables.items()
    }
    joined_df = join_fanout_lookups(hinted_tables, skew)
    # Join the referrer last: its columns are the widest, so this minimizes shuffle volume.
    for name, join_fn in (
        (REWARD_LOGS, join_referral_log),
        (LEADS, join_lead),
        (USERS, join_referrer),
    ):
        if name in tables:
            joined_df = join_fn(
                joined_df, tables[name], skew.joined.hot[FOREIGN_KEYS[name].column]
            )
    return joined_df


def enrich_by_slice(
    tables: Tables, skew: Skew, unobserved_tables: Tables | None = None
) -> DataFrame:
    """Return the ``enrich_referrals`` rows, partitioned into ``skew.joined`` slices, shuffling each referral once.

    Each large lookup is joined with only the referral's position and one join key, and the matches are shuffled to
    the referral's slice. If ``tables`` have row count observations, pass the originals as ``unobserved_tables``
    so that the join keys are read from those instead.
    """
    # A heavily duplicated payment id spreads a referral over many slices, so its position maps to no single slice.
    join_keys_df = (
        None
        if skew.repeated_payments
        else _materialize_join_keys((unobserved_tables or tables)[REFERRALS])
    )
    if join_keys_df is None:
        return repartition_by_slice(enrich_referrals(tables, skew), skew.joined)

    base_tables = {
        name: table for name, table in tables.items() if name not in LARGE_LOOKUP_TABLES
    }
    joined_df = repartition_by_slice(
        add_codegen_barrier(join_fanout_lookups(base_tables, skew)), skew.joined
    )
    join_fns = {
        TRANSACTIONS: join_transaction,
        REWARD_LOGS: join_referral_log,
        LEADS: join_lead,
        USERS: join_referrer,
    }
    for name, join_fn in join_fns.items():
        if name in tables:
            key = FOREIGN_KEYS[name].column
            lookup_df = (
                tables[name].hint("merge") if name == TRANSACTIONS else tables[name]
            )
            probe_df = join_keys_df.select(ROW_POS, key).filter(f"{key} IS NOT NULL")
            matches_df = join_fn(
                probe_df, lookup_df, skew.joined.hot[key].without_null()
            ).drop(key)
            joined_df = join_copartitioned(
                joined_df,
                matches_df.dropna("all", subset=matches_df.drop(ROW_POS).columns),
                skew.joined,
            )
    return joined_df


def _materialize_join_keys(referrals: DataFrame) -> DataFrame | None:
    """Materialize referral positions and join keys for reuse across lookups. Return None unless positions are unique."""
    join_keys_df = referrals.select(
        ROW_POS, *(FOREIGN_KEYS[name].column for name in LARGE_LOOKUP_TABLES)
    )
    if not has_scan_positions(referrals):
        # Referrals with scan positions were already materialized by ``materialize_positions``.
        join_keys_df = materialize(join_keys_df)
    return (
        join_keys_df
        if join_keys_df.selectExpr(f"count(DISTINCT {ROW_POS}) = count(*)").first()[0]
        else None
    )
