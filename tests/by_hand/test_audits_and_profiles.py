"""Tests for data quality audits and detailed profiling. All data is synthetic, and malformed values are intentional."""


def test_club_timezone_is_most_frequent_valid_value_with_alphabetical_tiebreak(expect):
    expect(
        "club_timezone_conflicts",
        [
            ("NORTH", "UTC", "conflict", "Asia/Tokyo", 1, 5),
            ("NORTH", "utc", "unknown", "Asia/Tokyo", 2, 5),
            ("NORTH", None, "missing", "Asia/Tokyo", 1, 5),
            ("SOUTH", "+07:00", "unknown", None, 1, 1),
        ],
        user_logs="homeclub | timezone_homeclub\nNorth | UTC\nnorth | utc\nnull | Mars/Base\nIsland | ROC",
        paid_transactions="transaction_location | timezone_transaction\nNORTH | utc\nNORTH | Asia/Tokyo",
        lead_log="preferred_location | timezone_location\nNorth | N/A\nSouth | +07:00",
    )


def test_duplicate_key_audit_compares_numbers_by_value_and_other_fields_as_strings(
    expect,
):
    expect(
        "duplicate_key_audit",
        [
            ("user_logs", "10", 3, 2, "name,is_deleted", 8),
            ("user_referrals", "r", 2, 1, "", 7),
        ],
        user_logs="id | name | is_deleted\nx\n10 | A | true\n10.0 | A | true\n+010 | null | TRUE\nx",
        user_referrals="referral_id | referee_name\nr | NULL\nr | N/A\nR",
    )


def test_join_coverage_counts_each_join_independently_without_history_fan_out(expect):
    expect(
        "join_coverage",
        [
            ("status", 1, 2, 1, 0, 1, 2),
            ("reward", 4, 0, 0, 0, 0, 3),
            ("log", 4, 0, 0, 0, 0, 0),
            ("transaction", 1, 1, 2, 1, 1, 1),
            ("referrer", 3, 1, 0, 0, 0, 0),
            ("lead", 4, 0, 0, 0, 0, 0),
        ],
        user_referrals="status | transaction_id | referrer_id\n1 | t | ana\n1.0 | lost\n9 | lost\n1.5",
        paid_transactions="transaction_id\nt\nt\nunused\nnull",
        user_logs="user_id\nana\nana",
    )


def test_csv_audit_counts_all_lines_except_header(expect):
    expect(
        "csv_delivery_audit",
        [
            ("bare", False, "", 0, 0, 0, 0),
            ("odd", False, "note,Referee_id", 2, 1, 2, 1),
        ],
        "file_name header_matches extra_columns ok_lines short_lines rejected_lines empty_lines",
        referral_csv_lines="""
            file_name | line_text
            bare      | referral_id
            odd       | note,referral_id,Referee_id
            odd       | "a,b",c,
            odd       | "a,b",c,
            odd       | a
            odd       |
            odd       | "a,b
            odd       | a,b,c,d""",
    )


def test_lead_status_transitions_order_by_numeric_id_and_ignore_case(expect):
    expect(
        "lead_status_transitions",
        [
            ("Opened", "Won", 2, 1, 2 / 3),
            ("Won", "Opened", 1, 1, 1.0),
            ("Opened", "Lost", 1, 1, 1 / 3),
        ],
        lead_log="""
            lead_id | id | current_status
            a       | 10 | Won
            a       | 10 | Lost
            a       | 9  | opened
            a       | 8  | OPENED
            a       | 11 |
            a       | 11 | Opened
            a       | 12 | Won
            b       | 1  | Opened
            b       | 2  | Lost""",
    )


def test_likely_type_inference_requires_strict_majority(expect):
    expect(
        "profile_data_types",
        [
            ("id", 4, 3, 0, "string", "bigint"),
            ("reward_value", 4, 2, 0, "string", "string"),
            ("created_at", 3, 0, 3, "timestamp", "date"),
            ("reward_type", 0, 0, 0, "string", "string"),
        ],
        "column_name value_count number_count instant_count data_type likely_type",
        "table_name = 'referral_rewards'",
        referral_rewards="""
            id  | reward_value | created_at
            1   | 7            | 2025-01-01
            2.0 | 7            | 2025-01-01
            3e0 | towel        | 2025-01-01 10:00:00
            3.5 | 7 days       | null""",
    )


def test_typed_ranges_order_by_parsed_value_and_use_lower_median(expect):
    expect(
        "profile_typed_ranges",
        [
            ("id", 4, 1, "-1", "9", "100"),
            (
                "created_at",
                2,
                0,
                "2024-12-31 22:00:00",
                "2024-12-31 22:00:00",
                "2025-01-01 00:00:00",
            ),
        ],
        "column_name readable_count unreadable_count min_value median_value max_value",
        "table_name = 'lead_log'",
        lead_log="id | created_at\n10 | 2025-01-01T05:00:00.9+07:00\n9 | 2025-01-01\n1e2\n-1\nx\nnull",
    )


def test_top_values_are_limited_to_ten_and_break_ties_by_code_point(expect):
    expect(
        "profile_top_values",
        [
            (1, "z", 2, 2 / 13),
            *((rank, value, 1, 1 / 13) for rank, value in enumerate("Zabcdefgh", 2)),
        ],
        "value_rank value row_count share",
        "table_name = 'lead_log'",
        lead_log="\n".join(["lead_id", *"jihgfedcbaZzz", "null"]),
    )


def test_hex_shape_requires_exactly_32_lowercase_hex_digits(expect):
    expect(
        "profile_value_shapes",
        [
            ("HEX", 1, 32, 32, "a" * 32),
            ("A", 3, 3, 33, "Zoë"),
            ("9-9 A", 1, 8, 8, "12-3 abc"),
        ],
        "shape row_count min_length max_length example",
        "table_name = 'lead_log'",
        lead_log="\n".join(
            ["lead_id", "a" * 32, "Zoë", "A" * 32, "a" * 33, "12-3 abc", "N/A"]
        ),
    )


def test_drift_requires_previous_calendar_month_and_counts_null_as_value(expect):
    expect(
        "profile_monthly_drift",
        [
            ("2024-12", 2, 0.5, 1, None),
            ("2025-01", 4, 0.25, 2, 0.5),
            ("2025-03", 1, 0.0, 1, None),
        ],
        "month total_rows null_share distinct_count drift",
        "column_name = 'referral_source'",
        user_referrals="""
            referral_at               | referral_source
            2024-12-01                | Lead
            2025-01-01T06:59:59+07:00 |
            2025-01-01                | Lead
            2025-01-02                | lead
            2025-01-02                | lead
            2025-01-03                | NA
            2025-03-01                | Lead
            never                     | Lead""",
    )


def test_functional_dependency_strength_uses_minimum_violating_rows(expect):
    expect(
        "column_dependencies",
        [("timezone_homeclub", 5, 1, 2, 0.6), ("name", 0, 0, 0, None)],
        "dependent compared_rows conflicting_values violating_rows strength",
        "determinant = 'homeclub' AND dependent IN ('timezone_homeclub', 'name')",
        user_logs="homeclub | timezone_homeclub\nN | a\nN | a\nN | b\nN | c\nS | a\nS | null\nNA | b",
    )


def test_transaction_is_counted_once_in_its_local_month(expect):
    expect(
        "referred_transaction_share",
        [("N", "2025-02", 2, 1, 0.5), (None, "unknown", 1, 0, 0.0)],
        paid_transactions="""
            transaction_id | transaction_status | transaction_type | transaction_location | transaction_at | zone
            a              | VOID               | NEW              | S                    | 2025-01-01     | UTC
            a              | PAID               | NEW              | N                    | 2025-03-01     | EST
            a              | PAID               | NEW              | S                    | 2025-01-01     | UTC
            b              | paid               | new              | N                    | 2025-02-01     | UTC
            c              | PAID               | NEW              |                      | 2025-02-01     | +01:00
            d              | PAID               | RENEWAL          | N                    | 2025-02-01     | UTC""",
        user_referrals="referral_id | transaction_id\n1 | a\n2 | a\n2 | b\nnull | c",
    )
