"""Test the sample corpus reports against DuckDB, the tokenizers library and held-out labels."""

import zlib
from hashlib import sha256
from itertools import accumulate, compress

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpora import to_multiset
from tests.llm.test_near_duplicates import expected_clusters
from tests.llm.test_repeats import expected_coverage_masks
from tests.llm.test_tokenization import reference_token_ids
from vouchline.llm import queries
from vouchline.llm.documents import read_table
from vouchline.llm.tokenization import BYTE_BPE, WORD_BPE, pack_ids


@pytest.fixture(scope="module")
def texts(small) -> dict[int, str]:
    rows = pq.read_table(f"{small}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


def test_repeated_words_report_matches_duckdb(spark, medium):
    assert_matches_sql(
        queries.repeated_words_report(spark, medium), queries.REPEATED_WORDS_SQL, medium
    )


def test_repeated_bytes_report(spark, small, texts):
    contents = [text.encode() for text in texts.values()]
    kept_contents = [
        bytes(compress(content, (not removed for removed in mask)))
        for content, mask in zip(contents, expected_coverage_masks(contents, 400))
    ]
    expected = [
        (
            doc_id,
            len(content),
            len(content) - len(kept_bytes),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, content, kept_bytes in zip(texts, contents, kept_contents)
    ]
    assert to_multiset(
        queries.repeated_bytes_report(spark, small).drop("n_spans").collect()
    ) == to_multiset(expected)


def test_near_duplicate_report(spark, small, texts):
    assert to_multiset(
        queries.near_duplicate_report(spark, small).collect()
    ) == to_multiset(expected_clusters(list(texts.items())))


def test_quality_report_keeps_only_high_quality_documents_passing_base_rules(
    spark, medium
):
    labeled_rows = (
        queries.quality_report(spark, medium)
        .join(read_table(spark, medium, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in labeled_rows
    )
    assert all(
        row.kept == (row.quality == 1 and not row.base_failed) for row in labeled_rows
    )


def test_toxicity_report_is_accurate_on_held_out_labels(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    labeled_rows = (
        queries.toxicity_report(spark, corpus_dir)
        .join(read_table(spark, corpus_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in labeled_rows
    )
    confusion_matrix = to_multiset(
        (row.toxic, row.predicted) for row in labeled_rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 3 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 6 * confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, small, tmp_path):
    docs_df = read_table(spark, small)
    labels_df = read_table(spark, small, "labels")
    flipped_labels_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(queries.is_held_out().cast("int"))
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.train_toxicity_model(
        docs_df, str(tmp_path)
    ) == queries.train_toxicity_model(docs_df, small)


def test_token_file_report(spark, small, texts):
    token_lists = [[*reference_token_ids(WORD_BPE, text), 2] for text in texts.values()]
    starts = accumulate(map(len, token_lists), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(pack_ids(ids)))
        for doc_id, start, ids in zip(texts, starts, token_lists)
    ]
    assert to_multiset(
        queries.token_file_report(spark, small).collect()
    ) == to_multiset(expected)


def test_packing_report(spark, small, texts):
    for row in queries.packing_report(spark, small).collect():
        ids = [*reference_token_ids(WORD_BPE, texts[row.doc_id]), 1][
            row.start : row.start + 4096
        ]
        assert (row.length, row.ids_crc32) == (len(ids), zlib.crc32(pack_ids(ids)))


def test_round_trip_report(spark, small, texts):
    for row in queries.round_trip_report(spark, small).collect():
        text = texts[row.doc_id]
        ids = reference_token_ids(BYTE_BPE, text)
        assert row[1:4] == (
            len(ids),
            sha256(pack_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
