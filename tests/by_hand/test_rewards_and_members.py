"""Tests for cohorts, ageing, reward grants, member history and report variants. All member data is synthetic."""

from datetime import date

from tests.by_hand.tables import LOOKUPS, MEMBERS, PAYMENTS, build_reward_grants_table


def test_cohort_always_includes_month_zero(expect):
    expect(
        "conversion_cohorts",
        [
            ("2025-01", 0, 1, 0, 0.0),
            ("2025-01", 1, 1, 1, 1.0),
            ("2025-02", 0, 3, 1, 1 / 3),
            ("2025-02", 11, 3, 1, 2 / 3),
        ],
        user_referrals="""
            referral_id | referral_at          | transaction_id
            next month  | 2025-01-30           | t
            just before | 2025-02-01T23:59:59Z | t
            same time   | 2025-02-02           | t
            never       | 2025-02-03           |
            undated     |                      | t""",
        paid_transactions="""
            transaction_id | transaction_status | transaction_type | transaction_at
            t              | PAID               | NEW              | 2025-02-02
            t              | PAID               | RENEWAL          | 2025-03-02
            t              | paid               | new              | 2026-01-02""",
    )


def test_pending_referrals_are_aged_in_whole_days_and_counted_once(expect):
    expect(
        "pending_referral_ageing",
        [
            ("North", "0-7", 1, 1, 7),
            ("North", "8-30", 2, 0, 30),
            (None, "31-90", 2, 0, 90),
            (None, "91+", 1, 0, 91),
        ],
        user_referrals="""
            referral_id | referral_at          | updated_at | status | referrer_id | transaction_id
            newest      | 2025-04-11           |            | 3      | ana         |
            a           | 2025-04-03T00:00:01Z |            | 1      | ana         | paid
            b           | 2025-04-03           |            | 1      | ana         | void
            c           | 2025-03-12           |            | 1      | bo          |
            d           | 2025-03-11           |            | 1      | cy          |
            e           | 2025-01-11           |            | 1      | stranger    |
            f           | 2025-01-10           |            | 1      |             |
            settled     | 2025-01-10           | 2025-01-10 | 1      | ana         |
            settled     | 2025-01-10           | 2025-01-11 | 2      | ana         |
            undated     | soon                 |            | 1      | ana         |""",
        user_referral_statuses=LOOKUPS["user_referral_statuses"] + "\n1.0 | MENUNGGU",
        user_logs=MEMBERS,
        paid_transactions=PAYMENTS + "\npaid | Paid",
    )


def test_late_arrival_buckets_have_inclusive_upper_bounds(expect):
    timestamps = [
        "2025-01-10",
        "2025-01-10",
        "2025-01-09T23:00:00Z",
        "2025-01-09T22:59:59.5Z",
        "2025-01-09",
        "2025-01-03",
    ]
    timestamps += ["2025-01-02T23:59:59.999Z", "never", "2025-01-11"]
    buckets = [
        ("in_order", 3, 0),
        ("hour", 1, 3600),
        ("day", 2, 86400),
        ("week", 1, 604800),
        ("longer", 1, 604800),
    ]
    expect(
        "late_arrival_audit",
        [("user_referrals", *bucket) for bucket in [*buckets, ("no_time", 1, None)]],
        user_referrals="\n".join(["referral_at", *timestamps]),
    )


def test_grant_state_carries_forward_across_inactive_months_and_first_row_wins_ties(
    expect,
):
    expect(
        "month_end_grant_state",
        [("2025-01", 3, 2, 2, 0), ("2025-03", 3, 1, 0, 1), ("2025-04", 3, 2, 1, 0)],
        user_referral_logs="""
            user_referral_id | created_at                | is_reward_granted
            tied             | 2025-01-05                | true
            tied             | 2025-01-05                | false
            taken back       | 2025-01-05                | true
            taken back       | 2025-01-06                | false
            garbled          | 2025-02-01T06:00:00+07:00 | true
            garbled          | 2025-03-01                | yes
            taken back       | 2025-04-30T23:59:59Z      | true
                             | 2025-05-01                | true
            undated          |                           | true""",
    )


def test_grant_reconciliation_reports_first_failed_check(expect):
    outcomes = [
        "unknown_referral",
        "unknown_referral",
        "no_source",
        "other_transaction",
        "other_transaction",
    ]
    outcomes += ["transaction_not_found", "not_paid", "ok", "ok"]
    expect(
        "grant_reconciliation",
        [(index * index + 7, outcome) for index, outcome in enumerate(outcomes)],
        "row_pos outcome",
        user_referral_logs="""
            is_reward_granted | user_referral_id | source_transaction_id
            true              |                  | paid
            true              | stranger         |
            true              | sound            |
            true              | sound            | void
            true              | unpaid           | paid
            true              | lost             | gone
            true              | mixed            | void
            true              | sound            | paid
            true              | sound            | paid
            false             | sound            | paid""",
        user_referrals="""
            referral_id | transaction_id
            sound       | paid
            sound       | void
            unpaid      |
            lost        | gone
            mixed       | void""",
        paid_transactions=PAYMENTS + "\npaid | Paid\nvoid | PAID",
    )


def test_reverting_to_earlier_values_creates_new_version(expect):
    expiry_date = date(2026, 1, 1)
    expect(
        "user_history_versions",
        [
            (1, 2, 10, False, 2, "A", None),
            (2, 10, 11, False, 1, "A", expiry_date),
            (3, 11, None, True, 1, "A", None),
        ],
        "version_no from_id to_id is_current saves name membership_expired_date",
        user_logs="""
            id | user_id | name | membership_expired_date | is_deleted
            10 | ana     | A    | 2026-01-01              | false
            10 | ana     | B    | 2026-01-01              | false
            2  | ana     | A    |                         | false
            9  | ana     | A    | unreadable              | FALSE
            11 | ana     | A    |                         | false
            x  | ana     | C    |                         | false
            12 |         | D    |                         | false""",
    )


def test_reward_exposure_counts_each_reward_day_in_exactly_one_measure(expect):
    expect(
        "reward_exposure",
        [
            ("North", "2025-01", 10, 3, 10, 3, 3),
            ("North", "2025-02", 0, 10, 0, 0, 13),
            ("North", "unknown", 0, 3, 0, 0, 16),
            (None, "unknown", 0, 0, 0, 10, 0),
        ],
        user_referrals="""
            referral_id | referral_at          | status | reward | referrer_id | transaction_id
            earned      | 2025-01-10           | 2      | 1      | ana         | paid
            wrong       | 2025-01-10           | 2      | 2      | ana         | void
            owed        | 2025-01-10           | 2      | 1      | ana         | paid
            withheld    | 2025-01-10           | 1      | 2      | ana         | paid
            local month | 2025-01-31T17:00:00Z | 2      | 1      | ana         | paid
            no zone     | 2025-01-10           | 2      | 2      | bo          | paid
            no club     | 2025-01-10           | 2      | 1      | cy          | paid
            no days     | 2025-06-10           | 2      | 0      | ana         | paid""",
        user_referral_logs=build_reward_grants_table(
            "earned", "wrong", "local month", "no zone"
        ),
        user_logs=MEMBERS,
        paid_transactions=PAYMENTS,
    )


def test_violation_flags_detect_each_fraud_pattern_and_are_never_null(expect):
    flags = [
        "000001",
        "100000",
        "110000",
        "001000",
        "000100",
        "000010",
        "000001",
        "000001",
    ]
    expect(
        "violation_flags",
        [
            (101 + index, str(index), *(flag == "1" for flag in row))
            for index, row in enumerate(flags)
        ],
        user_referrals="""
            referral_id | referral_at                 | status | reward | referrer_id | transaction_id
            0           | 2025-01-10                  | 2      | 1      | ana         | paid
            1           | 2025-01-10                  |        | 1      | ana         | paid
            2           | 2025-01-10                  | 3      | 1      | ana         |
            3           | 2025-01-10                  | 1      | 0      | ana         | paid
            4           | 2025-01-10                  | 2      |        | ana         | void
            5           | 2025-01-20T00:00:00.000001Z | 2      | 1      | ana         | paid
            6           | 2025-01-20T07:00:00+07:00   | 2      | 1      | ana         | paid
            7           |                             | 1      |        |             | void""",
        user_referral_logs=build_reward_grants_table(*"01234567"),
        user_logs=MEMBERS,
        paid_transactions=PAYMENTS,
    )


def test_strict_report_uses_timezone_fallback_requires_later_transaction_and_renumbers(
    expect,
):
    expect(
        "strict_referral_report",
        [
            (101, "sound", "2025-01-10 07:00:00", True),
            (102, "borrowed", "2025-01-10 00:00:00", True),
            (103, "bad zone", None, False),
            (104, "same time", "2025-01-20 07:00:00", False),
            (105, "paid only", "2025-01-10 07:00:00", False),
            (106, "lead", "2025-01-10 09:00:00", True),
        ],
        "referral_details_id referral_id referral_at is_business_logic_valid",
        user_referrals="""
            referral_id | referral_at            | status | reward | referrer_id | transaction_id | referee_id
            sound       | 2025-01-10             | 2      | 1      | ana         | paid
            borrowed    | 2025-01-10             | 2      | 1      | bo          | paid           | dee
            sound       | 2025-01-10T00:00:00.9Z | 2      | 1      | ana         | paid
            bad zone    | 2025-01-10             | 2      | 1      | cy          | paid
            same time   | 2025-01-20             | 2      | 1      | ana         | paid
            paid only   | 2025-01-10             | 1      |        | ana         | paid
            lead        | 2025-01-10             | 1      |        |             |                | dee""",
        user_referral_logs=build_reward_grants_table(
            "sound", "borrowed", "bad zone", "same time"
        ),
        lead_log="lead_id | timezone_location\ndee | Asia/Tokyo",
        user_logs=MEMBERS,
        paid_transactions=PAYMENTS,
    )


def test_unknown_referrer_is_reported_as_separate_null_timestamp_cause(expect):
    causes = [
        ("no_zone", 1),
        ("unknown_zone", 1),
        ("unknown_referrer", 2),
        ("no_referrer", 1),
        ("no_instant", 1),
    ]
    other_causes = [
        (column, "no_instant", 7)
        for column in ("updated_at", "reward_granted_at", "transaction_at")
    ]
    dated_lines = [
        f"2025-01-01 | {referrer}"
        for referrer in ("ana", "bo", "cy", "stranger", "stranger", "")
    ]
    expect(
        "blank_time_causes",
        [*(("referral_at", *cause) for cause in causes), *other_causes],
        "column_name cause row_count",
        user_referrals="\n".join(
            ["referral_at | referrer_id", "never | bo", *dated_lines]
        ),
        user_logs=MEMBERS,
    )


MEMBER_HISTORY = {
    "user_logs": """
        id | user_id | name     | homeclub | timezone_homeclub | membership_expired_date | is_deleted
        1  | ana     | first    | North    | UTC               | 2025-03-01              | false
        3  | ana     | moved    | South    | Asia/Tokyo        | 2025-03-01              | false
        3  | ana     | tied     | East     | UTC               | 2025-03-01              | false
        2  | ana     | late     | West     | UTC               | 2025-03-01              | false
        4  | ana     | unsaved  | North    | UTC               | 2025-03-01              | true
        5  | bo      | inactive |          | UTC               | 2025-02-28              | false""",
    "user_log_saves": """
        user_log_id | saved_at
        1           | 2025-01-01
        3           | 2025-01-10T00:00:00.5Z
        3           | 2025-06-01
        2           | 2025-01-11
        4           | some day
        5           | 2025-01-01T00:00:00.001Z""",
    "user_referrals": """
        referral_id | referral_at            | status | reward | referrer_id | transaction_id
        early       | 2024-12-31             | 1      |        | ana         |
        before      | 2025-01-10T00:00:00.4Z | 2      | 1      | ana         | paid
        at          | 2025-01-10T00:00:00.5Z | 2      | 1      | ana         | paid
        after       | 2025-02-12             | 2      | 1      | ana         | paid
        undated     |                        | 2      | 1      | ana         | paid
        other       | 2025-03-31             | 1      |        | bo          |""",
}


def test_referral_is_validated_against_member_record_as_of_referral_time(expect):
    expect(
        "point_in_time_report",
        [
            (101, None, None, None, True, True),
            (102, "first", 7, "2025-01-10 00:00:00", True, False),
            (103, "moved", 8, "2025-01-10 09:00:00", True, False),
            (104, "moved", 8, "2025-02-12 09:00:00", False, False),
            (105, None, None, None, False, False),
            (106, "inactive", 32, "2025-03-31 00:00:00", True, True),
        ],
        "referral_details_id referrer_name user_log_pos referral_at is_business_logic_valid valid_today",
        user_referral_logs=build_reward_grants_table(
            "before", "at", "after", "undated"
        ),
        paid_transactions=PAYMENTS,
        **MEMBER_HISTORY,
    )


def test_active_status_uses_member_record_as_of_month_start(expect):
    expect(
        "member_participation",
        [
            ("2025-01", "North", 1, 1, 2, 1.0),
            ("2025-02", "South", 1, 1, 1, 1.0),
            ("2025-02", None, 1, 0, 0, 0.0),
            ("2025-03", "South", 1, 0, 0, 0.0),
        ],
        **MEMBER_HISTORY,
    )


def test_erasure_matches_historical_phones_but_preserves_other_members(expect):
    expect(
        "deleted_member_erasure",
        [
            *[("user_logs", "gone", None, None, True)] * 2,
            *[("user_logs", "back", "B", "111", False)] * 2,
            ("user_logs", None, "N", "333", False),
            ("user_referrals", "gone", None, None, True),
            ("user_referrals", None, "Y", None, False),
            ("user_referrals", "back", "Z", "333", False),
            ("user_referral_updates", "back", None, None, True),
        ],
        "table_name person_id name phone erased",
        user_logs="""
            id | user_id | name | phone_number | is_deleted
            1  | gone    | G    | 111          | false
            2  | gone    | G    |              | true
            3  | back    | B    | 111          | true
            4  | back    | B    | 111          |
            5  |         | N    | 333          | true""",
        user_referrals="referee_name | referee_id | referee_phone\nX | gone | 222\nY | null | null\nZ | back | 333",
        user_referral_updates="referee_name | referee_id | referee_phone\nW | back | 111",
    )


def test_timestamps_parsed_with_declared_format_determine_latest_grant_decision(expect):
    expect(
        "declared_layout_report",
        [
            ("saved again", "2025-01-09 16:30:00", True, False),
            ("revoked", "2025-01-10 07:00:00", False, True),
        ],
        "referral_id referral_at is_business_logic_valid valid_by_default",
        user_referrals="""
            referral_id | referral_at      | status | reward | referrer_id | transaction_id
            saved again | 09/01/2025 09:30 | 2      | 1      | ana         | paid
            revoked     | 2025-01-10       | 2      | 1      | ana         | paid""",
        user_referral_logs="""
            user_referral_id | created_at       | is_reward_granted
            saved again      | 2025-01-21       | true
            revoked          | 2025-01-21       | true
            revoked          | 01/02/2025 00:00 | false""",
        user_logs=MEMBERS,
        paid_transactions=PAYMENTS,
    )
