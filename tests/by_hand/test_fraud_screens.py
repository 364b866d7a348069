"""Tests for fraud detection and referral graph analyses. All names and phone numbers are synthetic."""

from datetime import datetime

from tests.by_hand.tables import PAYMENTS, build_reward_grants_table


def test_burst_window_includes_both_bounds_and_tied_timestamps(expect):
    timestamps = (
        ["2025-01-01"] * 8 + ["2025-01-02"] * 2 + ["2025-01-02T00:00:00.000001Z"]
    )
    lines = [
        f"r{index} | ana | {timestamp} | {index % 3 or 'null'}"
        for index, timestamp in enumerate(timestamps)
    ]
    expect(
        "referral_bursts",
        [
            (referral_id, "ana", datetime(2025, 1, 2), 10, 2)
            for referral_id in ("r8", "r9")
        ],
        user_referrals="\n".join(
            [
                "referral_id | referrer_id | referral_at | referee_phone",
                *lines,
                lines[0],
            ]
        ),
    )


def test_claims_are_numbered_by_timestamp_then_id_with_nulls_last(expect):
    expect(
        "repeated_referee_claims",
        [
            ("b", 1, "b", True, None),
            ("c", 2, "b", False, 0),
            ("d", 3, "b", True, 1),
            ("a", 4, "b", False, None),
        ],
        "referral_id claim_no first_referral_id same_referrer seconds_since_previous",
        user_referrals="""
            referral_id | referee_phone | referrer_id | referral_at
            a           | 1             | bo          |
            c           | 1             |             | 2025-01-01
            b           | 1             | ana         | 2025-01-01
            d           | 1             | ana         | 2025-01-01T00:00:01.999Z
            resent      | 2             | ana         | 2025-01-01
            resent      | 2             | ana         | 2025-01-01""",
    )


def test_shared_transactions_ignore_duplicate_referrals(expect):
    expect(
        "shared_transactions",
        [("paid", 3, 1, 1, "b", True), ("lost", 2, 0, 0, "d", False)],
        user_referrals="""
            referral_id | transaction_id | referrer_id | referral_at
            a           | paid           | ana         |
            c           | paid           | ana         | 2025-01-01
            b           | paid           |             | 2025-01-01
            e           | lost
            d           | lost
            resent      | void
            resent      | void""",
        user_referral_logs=build_reward_grants_table("a", "a"),
        paid_transactions=PAYMENTS + "\npaid | REFUNDED",
    )


def test_self_referral_former_phone_match_excludes_current_phone(expect):
    expect(
        "self_referrals",
        [
            ("a", "stranger", True, False, False),
            ("b", "ana", False, True, False),
            ("c", "ana", True, False, True),
        ],
        user_referrals="""
            referral_id | referrer_id | referee_id | referee_phone
            a           | stranger    | stranger   |
            b           | ana         | x          | 2
            c           | ana         | ana        | 1
            d           | ana         | y          |
            e           |             |            | 1""",
        user_logs="id | user_id | phone_number\n1 | ana | 2\n2 | ana | 1\n3 | ana | 1\n4 | ana\n10 | ana | 2",
    )


def test_refusal_sorts_before_grant_with_same_timestamp(expect):
    jan_1 = datetime(2025, 1, 1)
    jan_2 = datetime(2025, 1, 2)
    expect(
        "reward_grant_anomalies",
        [
            ("both", 1, 0, 1, jan_1, jan_1),
            ("twice", 2, 0, 0, jan_1, jan_2),
            ("undone", 1, 1, 0, jan_1, jan_1),
        ],
        user_referral_logs="""
            user_referral_id | created_at           | is_reward_granted
            both             | 2025-01-01           | true
            both             | 2025-01-01           | false
            twice            | 2025-01-02           | true
            twice            | 2025-01-01           | true
            undone           | 2025-01-01           | true
            undone           | 2025-01-02           | false
            undone           | 2025-01-03           | false
            resent           | 2025-01-01           | true
            resent           | 2025-01-01T00:00:00Z | TRUE""",
    )


def test_fraud_rings_link_by_phone_or_transaction_without_cross_matching_keys(expect):
    expect(
        "fraud_rings",
        [(referrer_id, "ana", 3, 4) for referrer_id in ("ana", "bo", "cy")],
        user_referrals="""
            referral_id | referrer_id | referee_phone | transaction_id
            1           | cy          | x             |
            2           | bo          | x             |
            3           | bo          |               | y
            4           | ana         |               | y
            5           | dee         | y             | x
            6           |             | x             | x""",
    )


def test_surviving_account_prefers_not_deleted_then_latest_expiry_then_lowest_user_id(
    expect,
):
    expect(
        "duplicate_member_accounts",
        [(user_id, "c", 4, 3) for user_id in "abcd"],
        user_logs="""
            id | user_id | phone_number | is_deleted | membership_expired_date
            1  | a       | 1            |            | 2031-01-01
            2  | b       | 1            | false      | 2032-01-01
            3  | b       | 2            | false      |
            4  | d       | 2            | false      | 2030-01-01
            5  | c       | 2            | true       | 2030-01-01
            6  | c       | 3            | false      | 2030-01-01
            7  | e       |              | false
            8  | f       |              | false""",
    )


REFERRAL_NETWORK = """
    referral_id | referrer_id | referee_id | referral_at
    1           | root        | child      | 2025-01-02
    2           | rival       | child      | 2025-01-02
    0           | rival       | child      |
    3           | child       | leaf       | 2025-01-03
    4           | x           | y          | 2025-01-01
    5           | y           | x          | 2025-01-01
    6           | y           | x          | 2025-01-05
    7           | y           | z          | 2025-01-01
    8           | leaf        | x          | 2025-01-09
    9           | self        | self       | 2025-01-01"""


def test_chains_follow_earliest_referrer_and_cycles_have_no_root(expect):
    rooted = [
        ("root", None, "root", 0, 2),
        ("child", "root", "root", 1, 1),
        ("leaf", "child", "root", 2, 0),
    ]
    rootless = [
        (person_id, referrer_id, None, None, None)
        for person_id, referrer_id in ("xy", "yx", "zy")
    ]
    expect(
        "referral_chains",
        [*rooted, ("rival", None, "rival", 0, 0), *rootless],
        user_referrals=REFERRAL_NETWORK,
    )


def test_cycles_exclude_upstream_and_downstream_nodes(expect):
    expect(
        "referral_cycles",
        [("x", "x", 2, 3), ("y", "x", 2, 3)],
        user_referrals=REFERRAL_NETWORK,
    )


def test_risk_propagation_runs_exactly_ten_iterations(expect):
    # For two adjacent nodes, the scores converge to 2/3 and 1/3, and the residual halves on each iteration.
    residual = 1 / 3 / 2**10
    expect(
        "referrer_risk_propagation",
        [
            ("ana", 1, 1.0, 2 / 3 + residual),
            ("bo", 1, 0.0, 1 / 3 - residual),
            ("cy", 0, 0.5, 0.5),
        ],
        user_referrals="referrer_id | referee_id | status\nana | bo | 2\nbo | ana | 1\ncy | cy | 1\ncy | guest | 2",
    )
