"""Test the physical plan properties that the two main jobs need in order to scale."""

import re

import pytest

from vouchline.operators.joins import broadcast_if_small
from vouchline.plans.fraud.scorecard import rule_failure_breakdown
from vouchline.plans.history.rewards import current_reward_logs
from vouchline.plans.profiling.dataset import dataset_profile
from vouchline.plans.report import publishing
from vouchline.plans.report.explanations import referral_rule_flags
from vouchline.plans.report.publishing import referral_report
from vouchline.schema import EXPORT_SCHEMAS
from vouchline.session import temporary_settings
from vouchline.sources.csv_files import write_csv
from vouchline.sources.tables import UpsertTable

JIT_METHOD_SIZE_LIMIT = 8000
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_explain_output(df, capsys, mode: str = "formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [referral_report, dataset_profile])
def test_plan_scans_each_table_once_and_avoids_unscalable_operators(
    spark, awkward, capsys, job
):
    plan = get_explain_output(job(spark, awkward), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == len(
        EXPORT_SCHEMAS
    )
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)


def test_only_the_two_static_lookups_have_broadcast_hints(spark, awkward, capsys):
    with temporary_settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = get_explain_output(referral_report(spark, awkward), capsys, "simple")
        assert re.findall(r"BroadcastHashJoin \[(\w+)", plan) == [
            "referral_reward_id",
            "user_referral_status_id",
        ]
        over_threshold_df = spark.range(9).join(
            broadcast_if_small(spark.range(9), max_bytes=50), "id"
        )
        assert "Broadcast" not in get_explain_output(over_threshold_df, capsys)


def test_run_log_adds_no_shuffle(spark, awkward, tmp_path, capsys, monkeypatch):
    def count_shuffles(report_df) -> int:
        # An executed cached subplan is printed twice (final plan, then initial plan), so strip the initial plan.
        plan = re.sub(
            r"(?m)^(\W*)\+- == Initial Plan ==\n(?:\1 .*\n)*",
            "",
            get_explain_output(report_df, capsys, "simple"),
        )
        return len(re.findall(r"\bExchange ", plan))

    shuffle_counts = []
    monkeypatch.setattr(
        publishing,
        "write_csv",
        lambda df, path: shuffle_counts.append(count_shuffles(df))
        or write_csv(df, path),
    )
    with temporary_settings(spark, NO_AUTO_BROADCAST_CONF):
        publishing.run_report(spark, awkward, str(tmp_path))
        assert shuffle_counts == [count_shuffles(referral_report(spark, awkward))]


@pytest.mark.usefixtures("as_if_tables_were_large")
def test_batch_keys_filter_every_upsert_table_scan_before_any_shuffle(
    spark, tmp_path, capsys
):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    for batch_id in range(2):
        table.append(
            batch_id,
            spark.range(40).selectExpr(
                "id", "id DIV 2 AS referral", f"{batch_id} AS version"
            ),
        )
    with temporary_settings(spark, NO_AUTO_BROADCAST_CONF):
        filtered_df = table.read(
            table.narrowing(spark.range(3, 4).toDF("referral"), "referral")
        )
        operators = " ".join(
            re.findall(
                r"\bExchange|LeftSemi|FileScan",
                get_explain_output(filtered_df, capsys, "simple"),
            )
        )
    assert operators == "Exchange LeftSemi FileScan Exchange Exchange LeftSemi FileScan"
    assert sorted(map(tuple, filtered_df.collect())) == [(6, 3, 1), (7, 3, 1)]


def test_unused_columns_are_pruned_from_scans(spark, awkward, capsys):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: .*",
            get_explain_output(referral_rule_flags(spark, awkward), capsys),
        )
    )
    assert "referrer_id" in read_schemas
    assert not re.search(
        "referee_name|transaction_location|source_transaction_id|lead_id", read_schemas
    )


def test_history_is_partially_aggregated_before_its_only_shuffle(
    spark, awkward, capsys
):
    _, pre_shuffle_plan = get_explain_output(
        current_reward_logs(spark, awkward), capsys, "simple"
    ).split("Exchange")
    assert "partial_max" in pre_shuffle_plan


@pytest.mark.parametrize("job", [referral_report, rule_failure_breakdown])
def test_generated_code_stays_within_jit_method_size_limit(spark, awkward, capsys, job):
    result_df = job(spark, awkward)
    result_df.collect()
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_explain_output(result_df, capsys, "codegen")
    )
    assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT
