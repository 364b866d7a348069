"""Tests for writing token ids to ORC files and reading them back."""

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from tests.llm.corpora import to_multiset, create_documents_df, edge_case_documents
from tests.llm.test_tokenization import reference_token_ids
from vouchline.llm.token_files import (
    ROWS_PER_INDEX_ENTRY,
    read_token_files,
    write_token_files,
)
from vouchline.llm.tokenization import WORD_BPE, tokenizer_path

END_ID = 2


@pytest.mark.parametrize("shards", [1, 5])
def test_files_contain_all_documents_sorted_by_id(spark, tmp_path, shards):
    rows = edge_case_documents()
    path = str(tmp_path / "tokens [1]")
    write_token_files(
        create_documents_df(spark, rows), path, tokenizer_path(WORD_BPE), END_ID, shards
    )
    actual = read_token_files(spark, path).orderBy("start").collect()

    expected = [
        (doc_id, (*reference_token_ids(WORD_BPE, text), END_ID))
        for doc_id, text in rows
    ]
    assert to_multiset((row.doc_id, tuple(row.ids)) for row in actual) == to_multiset(
        expected
    )
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    assert [row.start for row in actual] == [
        sum(len(row.ids) for row in actual[:index]) for index in range(len(actual))
    ]
    assert all(row.n_tokens == len(row.ids) for row in actual)

    part_files = sorted((tmp_path / "tokens [1]" / "documents").glob("part-*"))
    assert len(part_files) == shards
    assert [
        ids
        for part_file in part_files
        for ids in orc.read_table(part_file)["ids"].to_pylist()
    ] == [row.ids for row in actual]


def test_files_have_stripes_and_lookups_are_pruned_by_index_and_bloom_filter(
    spark, tmp_path, capsys
):
    docs_df = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "md5(string(id % 500)) AS text"
    )
    path = str(tmp_path / "tokens")
    write_token_files(
        docs_df, path, tokenizer_path(WORD_BPE), END_ID, shards=1, stripe_bytes=2**17
    )
    (part_file,) = (tmp_path / "tokens" / "documents").glob("part-*")
    assert (
        orc.ORCFile(part_file).nstripes > 1
        and orc.ORCFile(part_file).row_index_stride == ROWS_PER_INDEX_ENTRY
    )

    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = spark.read.orc(str(part_file)).filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # The odd id is absent but within a row group's min/max range, so only the Bloom filter can prune that group.
    assert (
        0 < count_scanned_rows(20_002) <= ROWS_PER_INDEX_ENTRY
        and count_scanned_rows(20_003) == 0
    )
    read_token_files(spark, path).filter("doc_id = 8").explain("formatted")
    assert "EqualTo(doc_id,8)" in capsys.readouterr().out


def test_empty_input_writes_empty_files_and_overwrite_is_rejected(spark, tmp_path):
    write_args = (
        create_documents_df(spark, []),
        str(tmp_path),
        tokenizer_path(WORD_BPE),
        END_ID,
    )
    write_token_files(*write_args)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(*write_args)
