"""Business rules of the referral programme. Rules are null-safe: a null input evaluates to false."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnotnull, to_date, trunc, when

from vouchline.functions.columns import ColumnOrName, as_column, is_true
from vouchline.functions.labels import label_is
from vouchline.schema import (
    DRAFT_TRANSACTION,
    FAILED,
    LEAD,
    NEW,
    OFFLINE,
    ONLINE,
    PAID,
    PENDING,
    SIGN_UP,
    SUCCESSFUL,
)


def source_category(source: ColumnOrName, lead_category: ColumnOrName) -> Column:
    """Map a referral source to its sales channel. Requires an exact match; any other source yields null."""
    source = as_column(source)
    return (
        when(source == SIGN_UP, ONLINE)
        .when(source == DRAFT_TRANSACTION, OFFLINE)
        .when(source == LEAD, as_column(lead_category))
    )


def has_reward(days: ColumnOrName = "num_reward_days") -> Column:
    return is_true(as_column(days) > 0)


def is_successful(status: ColumnOrName = "referral_status") -> Column:
    return label_is(status, SUCCESSFUL)


def has_transaction(transaction_id: ColumnOrName = "transaction_id") -> Column:
    """Check that the referral has a transaction id, whether or not it matches a payment."""
    return isnotnull(transaction_id)


def is_paid(transaction_status: ColumnOrName = "transaction_status") -> Column:
    return label_is(transaction_status, PAID)


def is_new_transaction(transaction_type: ColumnOrName = "transaction_type") -> Column:
    return label_is(transaction_type, NEW)


def same_month(
    transaction_at: ColumnOrName = "local_transaction_at",
    referral_at: ColumnOrName = "local_referral_at",
) -> Column:
    """Check that both local timestamps fall in the same year and month, regardless of order."""
    return is_true(trunc(transaction_at, "month") == trunc(referral_at, "month"))


def membership_active(
    expiry: ColumnOrName = "referrer_membership_expired",
    referral_at: ColumnOrName = "local_referral_at",
) -> Column:
    """Check that the membership expires on or after the local referral date."""
    return is_true(as_column(expiry) >= to_date(referral_at))


def referrer_not_deleted(is_deleted: ColumnOrName = "referrer_is_deleted") -> Column:
    """Check that the deleted flag is explicitly false, so an unknown referrer fails."""
    return as_column(is_deleted).eqNullSafe(False)


def reward_granted(is_granted: ColumnOrName = "is_reward_granted") -> Column:
    return is_true(is_granted)


# Rules that a rewarded referral must pass. Each result is stored in a flag column named after the rule.
REWARD_RULES = {
    "has_reward": has_reward,
    "is_successful": is_successful,
    "has_transaction": has_transaction,
    "is_paid": is_paid,
    "is_new_transaction": is_new_transaction,
    "same_month": same_month,
    "membership_active": membership_active,
    "referrer_not_deleted": referrer_not_deleted,
    "reward_granted": reward_granted,
}

# Fraud indicators, as SQL predicates over the rule flags and UTC timestamps.
FRAUD_PATTERNS = {
    "reward_without_success": "has_reward AND NOT is_successful",
    "reward_without_transaction": "has_reward AND NOT has_transaction",
    "paid_without_reward": "is_paid AND NOT has_reward",
    "success_without_reward": "is_successful AND NOT has_reward",
    "transaction_before_referral": "(transaction_at < referral_at) IS TRUE",
}


def is_valid_rewarded() -> Column:
    """Check that all nine reward rules pass, the first of the two validity conditions."""
    return expr(" AND ".join(REWARD_RULES))


def all_rules_pass_except(excluded_rule: str) -> Column:
    """Check that all reward rules pass, ignoring ``excluded_rule``."""
    return expr(" AND ".join(rule for rule in REWARD_RULES if rule != excluded_rule))


def is_valid_unrewarded(
    status: ColumnOrName = "referral_status", days: ColumnOrName = "num_reward_days"
) -> Column:
    """Check that the referral is pending or failed and has no reward, the second of the two validity conditions."""
    return label_is(status, PENDING, FAILED) & ~has_reward(days)


def transaction_after_referral(
    transaction_at: ColumnOrName = "transaction_at",
    referral_at: ColumnOrName = "referral_at",
) -> Column:
    """Check that the payment follows the referral. Use UTC timestamps, as local times may be in different zones."""
    return is_true(as_column(transaction_at) > as_column(referral_at))


def failed_rules() -> Column:
    """Count how many of the nine reward rules fail."""
    return expr(" + ".join(f"int(NOT {rule})" for rule in REWARD_RULES))


def business_logic_valid(
    payment_after_referral: bool = False, fraud_patterns: bool = False
) -> Column:
    """Compute the verdict from the ``valid_rewarded`` and ``valid_unrewarded`` columns and two optional rules."""
    valid_rewarded = col("valid_rewarded")
    if payment_after_referral:
        valid_rewarded &= transaction_after_referral()
    is_valid = valid_rewarded | col("valid_unrewarded")
    if fraud_patterns:
        is_valid &= expr(
            " AND ".join(f"NOT ({pattern})" for pattern in FRAUD_PATTERNS.values())
        )
    return is_valid
