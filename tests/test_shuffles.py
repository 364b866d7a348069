"""Test how many times jobs shuffle wide rows when auto-broadcast is disabled. All personal data is synthetic."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array, col, lit

from tests.comparison import assert_matches_crosscheck
from tests.sample_data import to_dataframes, build_source_tables
from tests.test_report import read_part_files
from vouchline.operators.key_filter import split_by_keys
from vouchline.plans.models.predictions import invalid_referral_model
from vouchline.plans.nightly import profile_then_report
from vouchline.plans.profiling.values import report_profile
from vouchline.plans.report import enrichment, publishing, validation, variants
from vouchline.plans.report.batches import BatchValidator
from vouchline.plans.report.validation import REPORT_ID
from vouchline.schema import REFERRALS, TRANSACTIONS
from vouchline.session import temporary_settings
from vouchline.sources.exports import Exports
from vouchline.sources.tables import UpsertTable


@pytest.fixture
def shuffles(spark, capsys, monkeypatch):
    """Yield a function listing the input columns of each shuffle in a DataFrame's plan and in earlier CSV writes and checkpoints."""

    def patch_with_explain(cls: type, method_name: str, get_df) -> None:
        original_method = getattr(cls, method_name)

        def explain_and_call(self, *args, **kwargs):
            get_df(self).explain("formatted")
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, explain_and_call)

    def get_shuffle_columns(result_df) -> list[set[str]]:
        result_df.explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
        return [
            set(re.findall(r"(\w+)#", exchange_input))
            for exchange_input in exchange_inputs
        ]

    patch_with_explain(DataFrameWriter, "csv", lambda writer: writer._df)
    patch_with_explain(type(spark.range(0)), "checkpoint", lambda df: df)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield get_shuffle_columns


def count_shuffles_with_columns(shuffle_columns: list[set[str]], *columns: str) -> int:
    return sum(column_set.issuperset(columns) for column_set in shuffle_columns)


def test_nightly_pipeline_shuffles_full_referral_rows_once(
    spark, awkward, tmp_path, shuffles
):
    assert (
        count_shuffles_with_columns(
            shuffles(profile_then_report(spark, awkward, str(tmp_path))), "referee_name"
        )
        == 1
    )


def test_layout_report_joins_default_verdict_without_extra_shuffle(
    spark, awkward, shuffles
):
    assert (
        count_shuffles_with_columns(
            shuffles(variants.declared_layout_report(spark, awkward)), "referee_name"
        )
        == 1
    )


def test_report_joins_and_assigns_ids_in_one_shuffle_of_full_referral_rows(
    spark, awkward, shuffles
):
    report_df = publishing.referral_report(spark, awkward)
    assert count_shuffles_with_columns(shuffles(report_df), "referee_name") == 1
    assert_matches_crosscheck(report_df, "referral_report", awkward)


def test_referrals_with_same_row_pos_join_to_correct_referrers(spark):
    members = [{"user_id": key, "name": key.upper()} for key in "ab"]
    source = to_dataframes(
        spark,
        build_source_tables(
            user_referrals=[{"referrer_id": key} for key in "ab"], user_logs=members
        ),
    )
    source[REFERRALS] = source[REFERRALS].selectExpr(
        "7L AS row_pos", "* EXCEPT (row_pos)"
    )
    report_df = publishing.referral_report(spark, source).select(
        "referrer_id", "referrer_name"
    )
    assert sorted(map(tuple, report_df.collect())) == [("a", "A"), ("b", "B")]


def test_run_log_counts_payments_when_no_referral_references_one(spark, tmp_path):
    payments = [{"transaction_id": key} for key in "abc"]
    source = to_dataframes(
        spark,
        build_source_tables(
            user_referrals=[{"referral_id": "a"}], paid_transactions=payments
        ),
    )
    counts = publishing.run_report(spark, source, str(tmp_path)).counts
    assert (
        counts["loaded", TRANSACTIONS],
        counts["loaded", REFERRALS],
        counts["joined", "rows"],
    ) == (3, 1, 1)


def test_batch_validator_shuffles_referrals_once(spark, awkward, shuffles):
    batch_df = Exports(spark, awkward, REFERRALS).typed(REFERRALS)
    assert (
        count_shuffles_with_columns(
            shuffles(BatchValidator(spark, awkward)(batch_df)), "referee_name"
        )
        == 1
    )


def test_writing_report_shuffles_full_referral_rows_once(
    spark, awkward, tmp_path, shuffles
):
    publishing.write_report_csv(
        publishing.referral_report(spark, awkward), str(tmp_path)
    )
    assert count_shuffles_with_columns(shuffles(spark.range(0)), "referee_name") == 1


@pytest.mark.parametrize(
    ("ids", "sorts"),
    [
        ([7, 8, 9, 10, 11, 12], 0),
        ([10, 11, 12, 7, 8, 9], 1),
        ([7, 9, 8, 10, 11, 12], 1),
        ([7, 8, 9, 8, 9, 10], 1),
        ([7, 8, 9, 10, 11, None], 1),
    ],
)
def test_report_is_sorted_only_if_part_files_are_out_of_order(
    spark, tmp_path, shuffles, ids, sorts
):
    id_col = array(*map(lit, ids))[col("id").cast("int")]
    report_df = spark.range(0, 6, 1, 2).select(
        id_col.alias(REPORT_ID), lit('made\n"up",').alias("referee_name")
    )
    publishing.write_report_csv(report_df, str(tmp_path))
    assert count_shuffles_with_columns(shuffles(spark.range(0)), REPORT_ID) == sorts
    assert [
        int(record[REPORT_ID] or 0) for record in read_part_files(tmp_path)
    ] == sorted(report_id or 0 for report_id in ids)


def test_point_in_time_report_shuffles_full_referral_rows_once(
    spark, awkward, shuffles
):
    assert (
        count_shuffles_with_columns(
            shuffles(variants.point_in_time_report(spark, awkward)), "referee_name"
        )
        == 1
    )


@pytest.mark.usefixtures("as_if_tables_were_large")
def test_upsert_table_read_shuffles_only_rows_a_later_batch_may_replace(
    spark, tmp_path, capsys
):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    for batch_id, num_rows in enumerate((40, 3)):
        table.append(
            batch_id,
            spark.range(num_rows).selectExpr(
                "nullif(id, 0) AS id", f"{batch_id} AS version"
            ),
        )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.read().explain()
    assert re.search(
        r"\bExchange .*\n.*BroadcastHashJoin .*LeftSemi", capsys.readouterr().out
    )
    assert sorted((row.id or 0, row.version) for row in table.read().collect()) == [
        (n, int(n < 3)) for n in range(40)
    ]


def test_undersized_bitmap_preserves_all_rows_and_has_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr("vouchline.operators.key_filter.BITMAP_WORDS", 2)
    split_dfs = split_by_keys(spark.range(900), spark.range(90), ["id"])
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(900))
    assert min(unmatched_ids) >= 90


def test_deduplicated_report_shuffles_once_each_for_join_dedup_and_id_assignment(
    spark, awkward, shuffles
):
    assert (
        count_shuffles_with_columns(
            shuffles(publishing.deduplicated_report(spark, awkward)), "referee_name"
        )
        == 3
    )


def build_resent_referrals(spark) -> dict:
    """Build source tables with 200 referrals, three of which produce extra report rows.

    The first is resent with only a case difference, the second is resent with a different source, and the third is paid twice.
    """
    referrals = [
        {"referral_id": str(n), "referral_source": "Lead", "transaction_id": f"t{n}"}
        for n in range(200)
    ]
    referrals += [
        referrals[0] | {"referral_source": "LEAD"},
        referrals[1] | {"referral_source": "Poster"},
    ]
    payments = [{"transaction_id": f"t{n}"} for n in [*range(200), 2]]
    return to_dataframes(
        spark, build_source_tables(user_referrals=referrals, paid_transactions=payments)
    )


def test_only_candidate_duplicates_are_compared_on_all_columns(spark, monkeypatch):
    dedup_spy = Mock(wraps=validation.drop_duplicate_rows)
    monkeypatch.setattr(validation, "drop_duplicate_rows", dedup_spy)
    report_df = publishing.deduplicated_report(
        spark, build_resent_referrals(spark)
    ).select(REPORT_ID, "referral_id", "copies")
    expected = [(101 + n, str(n), 2 if n in (0, 2) else 1) for n in range(200)]
    assert list(map(tuple, report_df.collect())) == [*expected, (301, "1", 1)]
    assert [call.args[0].count() for call in dedup_spy.call_args_list] == [6]


def test_duplicates_with_same_row_pos_are_removed(spark):
    source = to_dataframes(
        spark,
        build_source_tables(user_referrals=[{"referral_id": key} for key in "aab"]),
    )
    source[REFERRALS] = source[REFERRALS].selectExpr(
        "7L AS row_pos", "* EXCEPT (row_pos)"
    )
    report_rows = publishing.deduplicated_report(spark, source).collect()
    assert sorted((row.referral_id, row.copies) for row in report_rows) == [
        ("a", 2),
        ("b", 1),
    ]
    assert [row[REPORT_ID] for row in report_rows] == [101, 102]


def test_model_shuffles_referrals_once_and_never_shuffles_examples_with_records(
    spark, awkward, shuffles
):
    shuffle_columns = shuffles(invalid_referral_model(spark, awkward))
    assert (
        count_shuffles_with_columns(shuffle_columns, "referee_phone", "referral_source")
        == 1
    )
    assert (
        count_shuffles_with_columns(shuffle_columns, "referrer_id_records", "label")
        == 0
    )


def test_report_profile_shuffles_full_referral_rows_once(spark, awkward, shuffles):
    assert (
        count_shuffles_with_columns(
            shuffles(report_profile(spark, awkward)), "referee_name"
        )
        == 1
    )


def test_report_profile_row_count_joins_only_duplicate_payments(spark, monkeypatch):
    join_spy = Mock(wraps=enrichment.join_transaction)
    monkeypatch.setattr(enrichment, "join_transaction", join_spy)
    profile_df = report_profile(spark, build_resent_referrals(spark)).filter(
        col("column_name") == REPORT_ID
    )
    assert list(map(tuple, profile_df.collect())) == [
        (False, REPORT_ID, 203, 0, 203, "101", "303", "101")
    ]
    join_input_counts = [
        (call.args[0].count(), call.args[1].count()) for call in join_spy.call_args_list
    ]
    assert sorted(join_input_counts) == [(1, 2), (202, 201)]
