"""Select the current record for each key from history tables. Inputs are typed tables."""

from pyspark.sql import DataFrame

from vouchline.operators.reduction import latest_per_key
from vouchline.schema import LEADS, REFERRALS, REWARD_LOGS, USERS
from vouchline.sources.exports import Exports

# The business key and version ordering column of each versioned table.
VERSION_ORDER = {
    USERS: ("user_id", "id"),
    LEADS: ("lead_id", "id"),
    REWARD_LOGS: ("user_referral_id", "created_at"),
    REFERRALS: ("referral_id", "updated_at"),
}

# Sort key for competing referrals: earliest first, null timestamps last, ties broken by the smallest id.
CLAIM_ORDER = "struct(referral_at IS NULL AS undated, referral_at, referral_id)"


def latest_user(user_logs: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the record with the highest numeric id for each member."""
    return _get_latest_versions(user_logs, USERS, count_as)


def latest_lead(lead_log: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the record with the highest numeric id for each lead; ``created_at`` is constant across versions."""
    return _get_latest_versions(lead_log, LEADS, count_as)


def latest_referral_log(
    reward_logs: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Return each referral's latest reward decision by ``created_at``; the ids in this log are not chronological."""
    return _get_latest_versions(reward_logs, REWARD_LOGS, count_as)


def get_current_referrals(exports: Exports, *columns: str) -> DataFrame:
    """Return the latest version of each referral with a non-null id, including the requested ``columns``."""
    versions_df = exports.typed(REFERRALS, *VERSION_ORDER[REFERRALS], *columns)
    return _get_latest_versions(
        versions_df.filter("referral_id IS NOT NULL"), REFERRALS
    )


def get_reward_decisions(exports: Exports) -> DataFrame:
    """Read the referral id, decision timestamp and grant flag from the reward log."""
    return exports.typed(REWARD_LOGS, *VERSION_ORDER[REWARD_LOGS], "is_reward_granted")


def _get_latest_versions(
    versions_df: DataFrame, table_name: str, count_as: str | None = None
) -> DataFrame:
    key, order_by = VERSION_ORDER[table_name]
    return latest_per_key(versions_df, [key], [order_by], count_as=count_as)
