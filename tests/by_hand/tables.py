"""Shared test tables as pipe-delimited text. Cells omitted from a row are null."""

LOOKUPS = {
    "user_referral_statuses": """
        id | description
        1  | Menunggu
        2  | Berhasil
        3  | Tidak Berhasil""",
    "referral_rewards": """
        id | reward_value
        0  | 0 days
        1  | 10 days
        2  | 3 days""",
}
MEMBERS = """
    id | user_id | homeclub | timezone_homeclub | membership_expired_date | is_deleted
    1  | ana     | North    | Asia/Jakarta      | 2030-01-01              | false
    2  | bo      | North    |                   | 2030-01-01              | false
    3  | cy      |          | Mars/Base         | 2030-01-01              | false"""
PAYMENTS = """
    transaction_id | transaction_status | transaction_type | transaction_at       | timezone_transaction
    paid           | PAID               | NEW              | 2025-01-20T00:00:00Z | UTC
    void           | VOID               | NEW              | 2025-01-20T00:00:00Z | UTC"""


def build_reward_grants_table(*referral_ids: str) -> str:
    return "\n".join(
        [
            "user_referral_id | is_reward_granted",
            *(f"{referral_id} | true" for referral_id in referral_ids),
        ]
    )
