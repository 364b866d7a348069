"""Tests for splitting documents into pieces and packing them with sum-of-squares bin packing."""

import math
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    TextGenerator,
    to_multiset,
    create_documents_df,
    edge_case_documents,
)
from tests.llm.test_tokenization import reference_token_ids
from tests.sample_data import create_df
from vouchline.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    pack_sum_of_squares,
)
from vouchline.llm.tokenization import WORD_BPE, pack_ids, tokenizer_path

END_ID = 1
CAPACITY = 512


def sum_squared_gap_counts(gaps: list[int]) -> int:
    return sum(count**2 for gap, count in Counter(gaps).items() if gap)


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squared_gap_counts(lengths):
    gaps = {}
    for item_index, (length, bin_id, offset) in enumerate(
        zip(lengths, *pack_sum_of_squares(lengths, 12))
    ):
        costs = {
            candidate_bin: (
                sum_squared_gap_counts(
                    [gap - length * (key == candidate_bin) for key, gap in gaps.items()]
                ),
                free_space,
            )
            for candidate_bin, free_space in gaps.items()
            if free_space >= length
        }
        assert costs[bin_id] == min(costs.values()) if costs else bin_id == item_index
        assert offset == 12 - gaps.get(bin_id, 12)
        gaps[bin_id] = 12 - offset - length


@pytest.mark.parametrize("pieces_per_pool", [200, 20_000])
def test_packs_every_token_once_with_near_optimal_sequence_count(
    spark, pieces_per_pool
):
    generator = TextGenerator(14)
    texts = [generator.prose(int(generator.expovariate(1 / 50))) for _ in range(400)]
    rows = [
        *enumerate([*texts, "a " * (CAPACITY - 1), "a " * CAPACITY], 1),
        *edge_case_documents(),
    ]
    pieces_df = split_into_pieces(
        create_documents_df(spark, rows), tokenizer_path(WORD_BPE), END_ID, CAPACITY
    )
    packed_df = pack_pieces(pieces_df, CAPACITY, pieces_per_pool)
    actual = packed_df.orderBy("offset").collect()

    expected = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(WORD_BPE, text), END_ID]
        pieces = [
            (start, ids[start : start + CAPACITY])
            for start in range(0, len(ids), CAPACITY)
        ]
        expected += [
            (doc_id, piece_index, start, len(piece), pack_ids(piece))
            for piece_index, (start, piece) in enumerate(pieces)
        ]
    assert to_multiset(row[:5] for row in actual) == to_multiset(expected)

    sequences = defaultdict(bytes)
    for row in actual:
        assert (
            4 * row.offset == len(sequences[row.sequence_id])
            and row.offset + row.length <= CAPACITY
        )
        sequences[row.sequence_id] += row.ids
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences
    min_sequences = math.ceil(sum(row.length for row in actual) / CAPACITY)
    assert len(sequences) <= min_sequences + math.ceil(len(actual) / pieces_per_pool)


def test_pools_in_same_task_are_packed_independently(spark, monkeypatch, capsys):
    pieces_df = spark.range(0, 700, numPartitions=1).selectExpr(
        "id", "1 + pmod(xxhash64(id), 10) AS length"
    )
    expected = pack_pieces(pieces_df, 10, pieces_per_pool=100).collect()
    monkeypatch.setattr("vouchline.llm.packing.MAX_TASKS", 2)
    shared_task_df = pack_pieces(pieces_df, 10, pieces_per_pool=100)
    shared_task_df.explain()
    exchanges = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange" in line and "pool" in line
    ]
    assert len(exchanges) == 1 and ", 2)" in exchanges[0]
    assert to_multiset(shared_task_df.collect()) == to_multiset(expected)


def test_unpackable_rows_get_null_offset_and_extra_columns_are_preserved(spark):
    pieces_df = create_df(
        spark, [(None,), (0,), (11,), (10,), (5,), (5,)], "length bigint"
    )
    pieces_df = pieces_df.withColumns(
        dict.fromkeys(["number", "row", "pool", "offset"], lit("extra"))
    )
    actual = pack_pieces(pieces_df, 10).select("length", "offset", "number").collect()
    expected_placements = [(None, None), (0, None), (11, None), (10, 0), (5, 0), (5, 5)]
    assert to_multiset(actual) == to_multiset(
        (*placement, "extra") for placement in expected_placements
    )


def test_empty_input_returns_no_sequences(spark):
    pieces_df = split_into_pieces(
        create_documents_df(spark, []), tokenizer_path(WORD_BPE), END_ID
    )
    assert assemble_sequences(pack_pieces(pieces_df)).collect() == []
