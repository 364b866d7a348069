"""Test word- and byte-level substring deduplication against brute-force sliding-window counts."""

from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    TextGenerator,
    to_multiset,
    create_documents_df,
    edge_case_documents,
)
from vouchline.llm.substring_dedup import SeedAndExtend, remove_repeated_words
from vouchline.llm.suffix_dedup import (
    IntervalExpansion,
    compute_lcp_array,
    remove_repeated_bytes,
    sort_suffixes,
)
from vouchline.llm.text_arrays import Texts


def find_repeated_windows(sequences: list, window_size: int) -> list[list[bool]]:
    windows_by_doc = [
        [units[i : i + window_size] for i in range(len(units) - window_size + 1)]
        for units in sequences
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    return [[counts[window] > 1 for window in windows] for windows in windows_by_doc]


def expected_coverage_masks(sequences: list, window_size: int) -> list[list[bool]]:
    masks = [np.zeros(len(units), bool) for units in sequences]
    for mask, is_repeated in zip(masks, find_repeated_windows(sequences, window_size)):
        for start in np.flatnonzero(is_repeated):
            mask[start : start + window_size] = True
    return [mask.tolist() for mask in masks]


def build_corpus() -> list:
    """Build a corpus with passages above and below the length thresholds, shared boilerplate and near-duplicates."""
    generator = TextGenerator(2)
    passages = [" ".join(generator.words(count)) for count in (34, 35, 36, 90)]
    passages += [
        "".join(generator.choices("abcdef", k=size)) for size in (397, 398, 399)
    ]
    texts = [
        f"{generator.prose(30)}{copy_id} {passage} {copy_id}{generator.prose(30)}"
        for passage in passages
        for copy_id in "12"
    ]
    boilerplate = generator.prose(30)
    original = generator.prose(300)
    endings = [generator.prose(50) for _ in range(40)]
    texts += [
        generator.prose(60) + boilerplate + generator.choice(endings) for _ in range(50)
    ]
    texts += [generator.edited(original, 4) for _ in range(20)]
    texts += [original.replace(" ", "\t "), f"ä{passages[3]}é", f"Ĥ{passages[3]}è"]
    # A passage split across two adjacent documents must not count as a repeat.
    halves = generator.prose(25), generator.prose(25)
    # A text long enough to be processed in chunks, plus excerpts that span the first chunk boundary.
    long_text = " ".join(generator.words(50_000))
    texts += [
        long_text,
        " ".join(long_text.split()[32_760:32_810]),
        long_text.encode()[32_700:33_250].decode(errors="ignore"),
    ]
    return [*enumerate([*texts, *halves, "".join(halves)], 1), *edge_case_documents()]


@pytest.mark.parametrize("segments_per_part", [3, 2048])
def test_remove_repeated_words_matches_brute_force(spark, segments_per_part):
    rows = build_corpus()
    doc_words = [tuple((text or "").encode().split()) for _, text in rows]
    expected = [
        (
            doc_id,
            tuple(word for word, removed in zip(words, mask) if not removed),
            "extra",
        )
        for (doc_id, _), words, mask in zip(
            rows, doc_words, expected_coverage_masks(doc_words, 35)
        )
    ]
    actual = remove_repeated_words(
        create_documents_df(spark, rows), segments_per_part=segments_per_part
    ).collect()
    assert to_multiset(
        (row.doc_id, tuple(row.kept_text.encode().split()), row["a.b c"])
        for row in actual
    ) == to_multiset(expected)
    assert all(
        row.kept_text == (row.text or "") for row in actual if not row.removed_spans
    )
    assert all(row.bytes == row.id_key == "extra" for row in actual)


@pytest.mark.parametrize("segments_per_part", [3, 2048])
def test_remove_repeated_bytes_matches_brute_force(spark, segments_per_part):
    rows = build_corpus()
    contents = [(text or "").encode() for _, text in rows]
    expected = []
    for (doc_id, _), content, mask in zip(
        rows, contents, expected_coverage_masks(contents, 400)
    ):
        runs = [
            (removed, bytes(byte for _, byte in run))
            for removed, run in groupby(zip(mask, content), lambda x: x[0])
        ]
        kept_runs = [run for removed, run in runs if not removed]
        kept_text = "".join(run.decode(errors="ignore") for run in kept_runs)
        expected.append(
            (doc_id, len(runs) - len(kept_runs), b"".join(kept_runs), kept_text)
        )
    actual = remove_repeated_bytes(
        create_documents_df(spark, rows), segments_per_part=segments_per_part
    ).collect()
    assert to_multiset(
        (row.doc_id, len(row.removed_spans), row.kept_bytes, row.kept_text)
        for row in actual
    ) == to_multiset(expected)
    assert any(row.kept_bytes != row.kept_text.encode() for row in actual)


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert (
        remove(create_documents_df(spark, []))
        .select("kept_text", "removed_spans")
        .collect()
        == []
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab \n", max_size=40), min_size=1, max_size=6), st.integers(2, 7)
)
def test_both_matchers_flag_exactly_the_repeated_windows(strings, window_size):
    contents = [string.encode() for string in strings]
    texts = Texts.of(pa.array(contents))
    doc_words = [tuple(content.split()) for content in contents]
    for matcher, sequences in (
        (IntervalExpansion(window_size, 1), contents),
        (SeedAndExtend(window_size, window_size // 2), doc_words),
    ):
        units = matcher.units(texts)
        actual = matcher.repeated(texts, units)[units.window_starts(window_size)]
        assert actual.tolist() == [
            flag
            for flags in find_repeated_windows(sequences, window_size)
            for flag in flags
        ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=120), st.integers(1, 50))
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(values, limit):
    values = [*values, *values, 0]
    symbols = np.array(values, np.uint16)
    sorted_suffixes = sorted(values[start:] for start in range(len(values)))
    expected = [
        min(limit, len(commonprefix(pair))) for pair in pairwise(sorted_suffixes)
    ]
    assert compute_lcp_array(
        symbols[sort_suffixes(symbols, limit) - 1], limit
    ).tolist() == [0, *expected, 0]
