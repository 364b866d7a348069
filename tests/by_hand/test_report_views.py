"""Tests for views derived from the referral report, based on a shared synthetic dataset."""

from datetime import date, datetime
from hashlib import sha256

from tests.by_hand.tables import MEMBERS, PAYMENTS, build_reward_grants_table

# Report rows: 101 and 102 valid; 103 valid, paid at the referral timestamp; 104 invalid, missing time zone; 105 valid,
# paid but not rewarded; 106 valid, in February local time; 107 invalid; 108 invalid, missing ID and referrer.
SOURCE_TABLES = {
    "user_referrals": """
        referral_id | referral_at            | status | reward | referrer_id | transaction_id | referral_source
        sound       | 2025-01-10             | 2      | 1      | ana         | paid           | Walk-In
        sound       | 2025-01-10             | 2      | 1      | ana         | paid           | WALK-IN
        at once     | 2025-01-20             | 2      | 2      | ana         | paid           | User Sign Up
        no zone     | 2025-01-19T23:59:59.5Z | 2      | 1      | bo          | paid           | User Sign Up
        paid only   | 2025-01-21             | 1      |        | ana         | paid           | User Sign Up
        waiting     | 2025-01-31T17:00:00Z   | 1      |        | ana         |                | User Sign Up
        bad zone    | 2025-01-10             | 2      | 1      | cy          | void           | User Sign Up
                    |                        |        |        |             |                |""",
    "user_referral_logs": build_reward_grants_table("sound", "at once", "no zone"),
    "user_logs": MEMBERS,
    "paid_transactions": PAYMENTS,
}
MICROS_PER_DAY = 86_400_000_000


def test_report_rows_are_deduplicated_after_formatting_and_renumbered(expect):
    referral_ids = ["at once", "no zone", "paid only", "waiting", "bad zone", None]
    rows = [
        (101, "sound", 2),
        *(
            (details_id, referral_id, 1)
            for details_id, referral_id in enumerate(referral_ids, 102)
        ),
    ]
    expect(
        "deduplicated_report",
        rows,
        "referral_details_id referral_id copies",
        **SOURCE_TABLES,
    )


def test_enriched_referrals_preserve_raw_labels_and_timezones(expect):
    expect(
        "enriched_referrals",
        [
            (
                "WALK-IN",
                datetime(2025, 1, 10),
                "PAID",
                "Asia/Jakarta",
                date(2030, 1, 1),
                True,
            ),
            (
                "User Sign Up",
                datetime(2025, 1, 10),
                "VOID",
                "Mars/Base",
                date(2030, 1, 1),
                None,
            ),
            (None,) * 6,
        ],
        "referral_source referral_at transaction_status timezone_referrer referrer_membership_expired "
        "is_reward_granted",
        "row_pos IN (8, 43, 56)",
        **SOURCE_TABLES,
    )


def test_transaction_with_same_timestamp_is_not_after_referral(expect):
    expect(
        "transaction_after_referral",
        [
            (102, "sound", 10 * MICROS_PER_DAY, True, True, True),
            (103, "at once", 0, False, True, False),
            (104, "no zone", 500_000, True, False, False),
            (105, "paid only", -MICROS_PER_DAY, False, True, True),
            (106, "waiting", None, False, True, True),
        ],
        where="referral_details_id BETWEEN 102 AND 106",
        **SOURCE_TABLES,
    )


def test_rule_option_impact_counts_every_row_for_each_option(expect):
    rows = [
        ("order", 4, 3, 0, 1),
        ("patterns", 4, 3, 0, 1),
        ("zone_fallback", 5, 2, 1, 0),
        ("all", 3, 2, 1, 2),
    ]
    expect("rule_option_impact", rows, **SOURCE_TABLES)


def test_timezone_fallback_applies_to_missing_but_not_invalid_timezones(expect):
    paid_at = datetime(2025, 1, 20)
    expect(
        "timezone_fallback_times",
        [
            ("transaction", "UTC", datetime(2025, 1, 19, 23, 59, 59, 500_000), paid_at),
            ("referrer", "Asia/Jakarta", datetime(2025, 2, 1), None),
            ("referrer", "Mars/Base", None, paid_at),
            (None, None, None, None),
        ],
        "zone_source zone_name referral_at transaction_at",
        "referral_details_id IN (104, 106, 107, 108)",
        **SOURCE_TABLES,
    )


def test_report_is_partitioned_by_local_month(expect):
    rows = [
        ("2025-01", 4, 4, 23, 101, 105),
        ("2025-02", 1, 1, 0, 106, 106),
        ("unknown", 3, 0, 20, 104, 108),
    ]
    expect("report_monthly_partitions", rows, **SOURCE_TABLES)


def test_rollup_distinguishes_null_groups_from_subtotals(expect):
    expect(
        "validity_rollup",
        [
            (0, None, None, 5, 3, 3),
            (1, None, None, 0, 3, 2),
            (2, "North", None, 0, 1, 1),
            (2, None, None, 0, 2, 1),
            (3, "North", "Online", 0, 1, 1),
            (3, None, "Online", 0, 1, 1),
            (3, None, None, 0, 1, 0),
        ],
        "level referrer_homeclub referral_source_category valid_count invalid_count referrers",
        "month IS NULL",
        **SOURCE_TABLES,
    )


def test_funnel_counts_each_referral_once(expect):
    rows = [
        ("Walk-In", None, 1, 1, 1, 1, 1, 1.0),
        ("User Sign Up", "Online", 5, 4, 3, 2, 1, 0.2),
    ]
    expect("source_funnel", rows, **SOURCE_TABLES)


def test_fully_tied_referrers_share_a_review_rank(expect):
    rows = [
        ("bo", "North", 1, 1, 1.0, 1, 0, 0, 10, 1),
        ("cy", None, 1, 1, 1.0, 1, 0, 0, 10, 1),
    ]
    expect(
        "referrer_scorecard",
        [*rows, ("ana", "North", 5, 0, 0.0, 4, 0, 23, 0, 3)],
        **SOURCE_TABLES,
    )


def test_report_profile_orders_numbers_lexicographically(expect):
    rows = [
        (True, "num_reward_days", 5, 2, 2, "10", "3", "10"),
        (False, "num_reward_days", 3, 1, 1, "10", "10", "10"),
    ]
    expect(
        "report_profile", rows, where="column_name = 'num_reward_days'", **SOURCE_TABLES
    )


def test_review_sample_takes_up_to_twenty_lowest_hashes_per_stratum(expect):
    sampled_ids = sorted(
        range(101, 126),
        key=lambda details_id: sha256(str(details_id).encode()).digest(),
    )[:20]
    expect(
        "review_sample",
        [
            *(
                (details_id, "Menunggu", rank, 25)
                for rank, details_id in enumerate(sampled_ids, 1)
            ),
            (126, None, 1, 1),
        ],
        "referral_details_id referral_status sample_rank stratum_rows",
        user_referrals="\n".join(["status", *"1" * 25, "9"]),
    )


def test_leaderboard_returns_top_three_with_unique_ranks(expect):
    referrals = [
        ("a", "ana", 1),
        ("a", "ana", 1),
        ("b", "bo", 1),
        ("c", "cy", 1),
        ("d", "dee", 2),
        ("e", "dee", 3),
    ]
    members = [
        f"1 | {user_id} | North | UTC | 2030-01-01 | false"
        for user_id in ("ana", "bo", "cy", "dee")
    ]
    expect(
        "top_referrers_by_club",
        [
            ("North", "2025-01", *row)
            for row in [(1, "dee", 10, 2), (2, "ana", 10, 1), (3, "bo", 10, 1)]
        ],
        user_referrals="referral_id | referrer_id | reward | referral_at | status | transaction_id"
        + "".join(
            f"\n{key} | {user_id} | {reward} | 2025-01-10 | 2 | paid"
            for key, user_id, reward in referrals
        ),
        referral_rewards="id | reward_value\n1 | 10 days\n2 | 3 days\n3 | 7 days",
        user_referral_logs=build_reward_grants_table(*"abcde"),
        user_logs="\n".join([MEMBERS.split("\n")[1], *members]),
        paid_transactions=PAYMENTS,
    )


def test_verdict_changes_include_only_newer_versions_that_change_validity(expect):
    expect(
        "verdict_changes",
        [
            ("flips", "became_invalid", 1, "updated_at,user_referral_status_id"),
            ("new", "new_valid", 2, None),
        ],
        user_referrals="""
            referral_id | updated_at | status | reward
            flips       | 2025-01-01 | 1      | 0
            tied        | 2025-01-01 | 1
            stays       | 2025-01-01 | 1""",
        user_referral_updates="""
            batch_no | referral_id | updated_at           | status | reward
            1        | flips       | 2025-01-02           | 2      | 0.0
            1        | tied        | 2025-01-01T00:00:00Z | 2
            1        | stays       | 2025-01-02           | 3
            2        | flips       | 2025-01-02           | 1
            2        | new         |                      | 1""",
    )
