"""Schemas of the referral programme exports: table names, column types, foreign keys and known labels."""

from enum import StrEnum
from typing import NamedTuple


class ColumnKind(StrEnum):
    """The logical type of a source column, which determines how its text is parsed."""

    TEXT = "text"
    NUMBER = "number"
    FLAG = "flag"
    DATE = "date"
    INSTANT = "instant"
    ZONE = "zone"


class ForeignKey(NamedTuple):
    """A ``column`` of the referrals table that references the ``key`` of another export."""

    column: str
    key: str


# A row's position in its source data: unique and increasing, but not consecutive. The only source of row order.
ROW_POS = "row_pos"

LEADS = "lead_log"
TRANSACTIONS = "paid_transactions"
REWARDS = "referral_rewards"
USERS = "user_logs"
REWARD_LOGS = "user_referral_logs"
STATUSES = "user_referral_statuses"
REFERRALS = "user_referrals"

# Incremental batches of full referral records, numbered by ``batch_no``.
REFERRAL_UPDATES = "user_referral_updates"
# Raw lines of the referral files submitted by clubs: ``file_name`` and ``line_text``.
REFERRAL_LINES = "referral_csv_lines"
# The save timestamp of each member history record.
USER_SAVES = "user_log_saves"

# The seven exports and their source columns, in file order.
EXPORT_SCHEMAS: dict[str, dict[str, ColumnKind]] = {
    LEADS: {
        "id": ColumnKind.NUMBER,
        "lead_id": ColumnKind.TEXT,
        "source_category": ColumnKind.TEXT,
        "created_at": ColumnKind.INSTANT,
        "preferred_location": ColumnKind.TEXT,
        "timezone_location": ColumnKind.ZONE,
        "current_status": ColumnKind.TEXT,
    },
    TRANSACTIONS: {
        "transaction_id": ColumnKind.TEXT,
        "transaction_status": ColumnKind.TEXT,
        "transaction_at": ColumnKind.INSTANT,
        "transaction_location": ColumnKind.TEXT,
        "timezone_transaction": ColumnKind.ZONE,
        "transaction_type": ColumnKind.TEXT,
    },
    REWARDS: {
        "id": ColumnKind.NUMBER,
        "reward_value": ColumnKind.TEXT,
        "created_at": ColumnKind.INSTANT,
        "reward_type": ColumnKind.TEXT,
    },
    USERS: {
        "id": ColumnKind.NUMBER,
        "user_id": ColumnKind.TEXT,
        "name": ColumnKind.TEXT,
        "phone_number": ColumnKind.TEXT,
        "homeclub": ColumnKind.TEXT,
        "timezone_homeclub": ColumnKind.ZONE,
        "membership_expired_date": ColumnKind.DATE,
        "is_deleted": ColumnKind.FLAG,
    },
    REWARD_LOGS: {
        "id": ColumnKind.NUMBER,
        "user_referral_id": ColumnKind.TEXT,
        "source_transaction_id": ColumnKind.TEXT,
        "created_at": ColumnKind.INSTANT,
        "is_reward_granted": ColumnKind.FLAG,
    },
    STATUSES: {
        "id": ColumnKind.NUMBER,
        "description": ColumnKind.TEXT,
        "created_at": ColumnKind.INSTANT,
    },
    REFERRALS: {
        "referral_at": ColumnKind.INSTANT,
        "referral_id": ColumnKind.TEXT,
        "referee_id": ColumnKind.TEXT,
        "referee_name": ColumnKind.TEXT,
        "referee_phone": ColumnKind.TEXT,
        "referral_reward_id": ColumnKind.NUMBER,
        "referral_source": ColumnKind.TEXT,
        "referrer_id": ColumnKind.TEXT,
        "transaction_id": ColumnKind.TEXT,
        "updated_at": ColumnKind.INSTANT,
        "user_referral_status_id": ColumnKind.NUMBER,
    },
}

# Schemas of all tables that have source columns, including the exports.
SOURCE_SCHEMAS = EXPORT_SCHEMAS | {
    REFERRAL_UPDATES: EXPORT_SCHEMAS[REFERRALS],
    USER_SAVES: {"user_log_id": ColumnKind.NUMBER, "saved_at": ColumnKind.INSTANT},
}

REFERRAL_COLUMNS = list(EXPORT_SCHEMAS[REFERRALS])

FOREIGN_KEYS = {
    STATUSES: ForeignKey("user_referral_status_id", "id"),
    REWARDS: ForeignKey("referral_reward_id", "id"),
    TRANSACTIONS: ForeignKey("transaction_id", "transaction_id"),
    REWARD_LOGS: ForeignKey("referral_id", "user_referral_id"),
    USERS: ForeignKey("referrer_id", "user_id"),
    LEADS: ForeignKey("referee_id", "lead_id"),
}

# Status labels, which are in Indonesian in the source data.
PENDING = "Menunggu"
SUCCESSFUL = "Berhasil"
FAILED = "Tidak Berhasil"

# The transaction status and type that qualify for a reward.
PAID = "Paid"
NEW = "New"

# Referral sources and source categories (sales channels).
SIGN_UP = "User Sign Up"
DRAFT_TRANSACTION = "Draft Transaction"
LEAD = "Lead"
ONLINE = "Online"
OFFLINE = "Offline"

KNOWN_LABELS = (
    PENDING,
    SUCCESSFUL,
    FAILED,
    PAID,
    NEW,
    SIGN_UP,
    DRAFT_TRANSACTION,
    LEAD,
    ONLINE,
    OFFLINE,
)
