"""Test the generic operators against plain Spark or Python, using keys skewed enough to trigger splitting."""

import random
from statistics import median_low
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, spark_partition_id

from tests.comparison import assert_same_rows
from tests.sample_data import create_df
from vouchline.operators.cleaning import normalize_nulls, select_and_rename
from vouchline.operators.distribution import (
    SLICE_ID,
    find_hot_keys,
    measure_distribution,
    with_slice_id,
)
from vouchline.operators.frames import union_all
from vouchline.operators.joins import skew_aware_join, lookup_join
from vouchline.operators.key_filter import KeyFilter
from vouchline.operators.numbering import add_surrogate_key
from vouchline.operators.quantiles import exact_medians
from vouchline.operators.reduction import drop_duplicate_rows, latest_per_key
from vouchline.operators.trailing import count_in_trailing_window
from vouchline.operators.windows import (
    lead_measure,
    with_window_measures,
    lag_measure,
    reverse_cumulative,
    cumulative,
)
from vouchline.session import temporary_settings
from vouchline.workspace import (
    materialize_counted,
    scratch_folder,
    get_checkpoint_dir,
    materialize_and_count,
)

NUM_ROWS = 24_000
# Disable auto-broadcast and partition coalescing so rows are distributed across tasks as they would be at scale.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a hot key on a third of the rows, a null key on another third, and every seventh value null."""
    return spark.range(NUM_ROWS).selectExpr(
        "id * id AS row_pos",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END AS key",
        "if(id % 7 = 0, NULL, pmod(xxhash64(id), 500)) AS value",
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_normalize_nulls_only_changes_strings_and_accepts_any_column_name(spark):
    df = create_df(spark, [("NA", 1), ("-", 2)], "`a.b c` string, n int")
    assert_same_rows(normalize_nulls(df).collect(), [(None, 1), ("-", 2)])
    assert_same_rows(normalize_nulls(df, ["-"]).collect(), [("NA", 1), (None, 2)])
    assert select_and_rename(df, {"a.b c": "text"}).columns == ["text"]


def test_union_all_rejects_empty_list():
    with pytest.raises(ValueError):
        union_all([])


def test_latest_per_key_ranks_nulls_last_and_breaks_ties_by_position(spark):
    history_df = create_df(
        spark,
        [
            (1, "a", 9),
            (2, "a", 10),
            (3, "a", 10),
            (4, "a", None),
            (6, "b", None),
            (5, "b", None),
            (7, None, -1),
        ],
        "row_pos bigint, key string, id bigint",
    )
    latest_df = latest_per_key(history_df, ["key"], ["id"], count_as="rows")
    assert_same_rows(
        latest_df.collect(), [(2, "a", 10, 4), (5, "b", None, 2), (7, None, -1, 1)]
    )
    assert_same_rows(
        latest_per_key(latest_df, ["key"], ["id"]).collect(), latest_df.collect()
    )


def test_drop_duplicate_rows_treats_nulls_as_equal(spark):
    df = create_df(
        spark,
        [(3, "a", None), (1, "a", None), (2, "a", "x")],
        "row_pos bigint, key string, value string",
    )
    assert_same_rows(drop_duplicate_rows(df).collect(), [(1, "a", None), (2, "a", "x")])
    assert_same_rows(drop_duplicate_rows(df, ["key"]).collect(), [(1, "a", None)])


def test_measure_distribution_finds_hot_keys_and_balanced_ordered_slices(skewed):
    distribution = measure_distribution(skewed, ["key", "row_pos"], ["row_pos"])
    assert len(distribution.hot["key"].parts_by_hash) == 2
    assert not distribution.hot["row_pos"]

    slices_df = (
        with_slice_id(skewed, distribution)
        .groupBy(SLICE_ID)
        .agg(F.min("row_pos"), F.max("row_pos"), count("*"))
    )
    _, min_positions, max_positions, sizes = zip(*sorted(slices_df.collect()))
    assert len(sizes) == 8 and max(sizes) < 1.5 * NUM_ROWS / 8
    assert all(
        prev_max < next_min
        for prev_max, next_min in zip(max_positions, min_positions[1:])
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_plain_join(spark, skewed, null_safe):
    lookup_df = create_df(
        spark,
        [("hot", "a"), ("hot", "b"), ("4", "c"), (None, "d")],
        "key string, found string",
    )
    joined_df = lookup_join(
        skewed, lookup_df, "key", hot=find_hot_keys(skewed, "key"), null_safe=null_safe
    )
    join_condition = (
        skewed.key.eqNullSafe(lookup_df.key)
        if null_safe
        else skewed.key == lookup_df.key
    )
    assert_same_rows(
        joined_df.collect(),
        skewed.join(lookup_df, join_condition, "left").drop(lookup_df.key).collect(),
    )


def test_salted_join_distributes_hot_left_key(spark, skewed):
    lookup_df = skewed.groupBy("key").agg(F.max("value").alias("found"))
    with temporary_settings(spark, LARGE_SCALE_CONF):
        assert (
            largest_task_share(
                lookup_join(skewed, lookup_df, "key").filter(
                    "found <=> value OR row_pos > 0"
                )
            )
            > 0.33
        )
        assert largest_task_share(skew_aware_join(skewed, lookup_df, "key")) < 0.25


def test_salted_join_distributes_hot_right_key(spark, skewed):
    left_df = create_df(
        spark, [(1, "hot"), (2, "absent"), (3, None), (4, "4")], "id bigint, key string"
    )
    with temporary_settings(spark, LARGE_SCALE_CONF):
        joined_df = lookup_join(
            left_df, skewed, "key", right_hot=find_hot_keys(skewed, "key")
        )
        assert largest_task_share(joined_df) < 0.5
        assert_same_rows(
            joined_df.collect(),
            left_df.join(skewed, "key", "left").select(joined_df.columns).collect(),
        )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("matches", [0, 1, 3])
def test_salted_join_is_correct_with_hot_keys_from_another_table(
    spark, skewed, matches, null_safe
):
    left_df = create_df(
        spark, [(1, "hot"), (2, "hot"), (3, None), (4, "4")], "id bigint, key string"
    )
    right_df = create_df(
        spark, enumerate(["hot", None] * matches), "row_pos bigint, key string"
    )
    hot_keys = find_hot_keys(skewed, "key")
    joined_df = lookup_join(
        left_df,
        right_df,
        "key",
        hot=hot_keys,
        row_id="id",
        right_hot=hot_keys,
        null_safe=null_safe,
    )
    expected_df = left_df.join(
        right_df,
        (
            left_df.key.eqNullSafe(right_df.key)
            if null_safe
            else left_df.key == right_df.key
        ),
        "left",
    )
    assert_same_rows(joined_df.collect(), expected_df.drop(right_df.key).collect())


@pytest.mark.parametrize(("limit", "kept"), [(2, NUM_ROWS // 3 + 8), (1, NUM_ROWS)])
def test_key_filter_is_skipped_above_distinct_value_limit(spark, skewed, limit, kept):
    keys_df = create_df(spark, [("hot", "4"), ("4", "hot")] * 50, "a string, b string")
    assert KeyFilter(keys_df, "a", "b", max_hashes=limit)(skewed, "key").count() == kept


@pytest.mark.parametrize("partitions", [1, 5])
def test_surrogate_key_is_consecutive_and_sorted(skewed, partitions):
    numbered_df = add_surrogate_key(
        skewed.repartition(partitions, "value"), ["row_pos"], "id", start=101
    )
    assert [row[:2] for row in numbered_df.collect()] == [
        (101 + index, index * index) for index in range(NUM_ROWS)
    ]
    assert largest_task_share(numbered_df) < 0.25


def test_weighted_surrogate_key_produces_ranks_with_ties(spark):
    ties_df = create_df(
        spark, [("c", 1), ("a", 3), ("b", 2)], "score string, tied bigint"
    )
    assert [
        row.rank
        for row in add_surrogate_key(
            ties_df, ["score"], "rank", weight="tied"
        ).collect()
    ] == [1, 4, 6]


@pytest.mark.parametrize(
    "rows", ["true", "key <> 'hot'"], ids=["hot groups", "no hot group"]
)
def test_sliced_windows_match_plain_windows(skewed, rows):
    df = skewed.filter(rows)
    actual_df = with_window_measures(
        df,
        ["key"],
        ["value", "row_pos"],
        total=cumulative("sum", "value"),
        highest=cumulative("max", "row_pos"),
        lowest_left=reverse_cumulative("min", "row_pos"),
        rows_left=reverse_cumulative("sum", "1"),
        before=lag_measure("value"),
        after=lead_measure("row_pos"),
    )
    asc_window, desc_window = (
        f"OVER (PARTITION BY key ORDER BY value {direction}, row_pos {direction})"
        for direction in ("ASC", "DESC")
    )
    expected_df = df.selectExpr(
        "*",
        f"sum(value) {asc_window}",
        f"max(row_pos) {asc_window}",
        f"min(row_pos) {desc_window}",
        f"count(*) {desc_window}",
        f"lag(value) {asc_window}",
        f"lead(row_pos) {asc_window}",
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_sliced_windows_distribute_hot_group(skewed):
    numbered_df = with_window_measures(
        skewed, ["key"], ["row_pos"], place=cumulative("sum", "1")
    )
    assert largest_task_share(numbered_df.filter("place > 0")) < 0.25


def test_exact_medians(skewed):
    values_df = skewed.selectExpr(
        "int(row_pos % 5) AS key", "if(key = 'hot', 7, value) AS value"
    )
    groups = values_df.groupBy("key").agg(collect_list("value")).collect()
    expected = [(key, median_low(group)) for key, group in groups]
    assert_same_rows(exact_medians(values_df, "key", "value").collect(), expected)


def test_trailing_window_counts_match_brute_force(spark):
    rng = random.Random(1)
    span_micros, values = 10, [None, *"abcdefgh"]
    events = [
        (n, rng.randrange(3), rng.randrange(-60, 60), rng.choice(values))
        for n in range(300)
    ]
    events_df = create_df(
        spark, events, "id int, who int, micros bigint, what string"
    ).selectExpr(
        "*", "timestampadd(MICROSECOND, micros, TIMESTAMP_NTZ '1970-01-01') AS moment"
    )
    counts_df = count_in_trailing_window(
        events_df,
        row_id="id",
        key="who",
        time="moment",
        value="what",
        span_micros=span_micros,
    )

    windows = {
        n: [e[3] for e in events if e[1] == key and ts - span_micros <= e[2] <= ts]
        for n, key, ts, _ in events
    }
    expected = [
        (n, len(window_values), len(set(window_values) - {None}))
        for n, window_values in windows.items()
    ]
    assert_same_rows(
        counts_df.select("id", "window_rows", "window_values").collect(), expected
    )


def test_materialized_results_are_counted_and_stored_in_checkpoint_dir(spark, skewed):
    assert materialize_counted(skewed)[1] == NUM_ROWS
    materialized_df, hot_row_count = materialize_and_count(
        skewed, counting="key = 'hot'"
    )
    assert hot_row_count == NUM_ROWS // 3
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert scratch_folder(spark, "a") != scratch_folder(spark, "a")


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
