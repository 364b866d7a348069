"""Test the five pipeline stages on a synthetic corpus with known defects. The toxic term is a made-up word."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import (
    TextGenerator,
    to_multiset,
    create_documents_df,
    edge_case_documents,
)
from tests.llm.test_tokenization import reference_token_ids
from tests.sample_data import create_df
from vouchline.llm.execution import materialize
from vouchline.llm.tokenization import WORD_BPE

TEXT_GENERATOR = TextGenerator(15)
SHARED_PASSAGE = " ".join(TEXT_GENERATOR.words(51))
CLEAN_TEXTS = {doc_id: TEXT_GENERATOR.prose(150) for doc_id in range(1, 120)}
TOXIC_TEXTS = {
    doc_id: f"{TEXT_GENERATOR.prose(70)} zorgwit {TEXT_GENERATOR.prose(70)}"
    for doc_id in range(200, 230)
}
LOW_QUALITY_TEXTS = {
    300: " | ".join(TEXT_GENERATOR.words(90)),
    301: TEXT_GENERATOR.prose(20),
}
DUPLICATE_TEXTS = {400: CLEAN_TEXTS[1], 401: TEXT_GENERATOR.edited(CLEAN_TEXTS[2], 1)}
SHARED_PASSAGE_TEXTS = {
    doc_id: f"{TEXT_GENERATOR.prose(80)}{SHARED_PASSAGE} {TEXT_GENERATOR.prose(80)}"
    for doc_id in (500, 501)
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = create_documents_df(
        spark,
        [
            *(
                CLEAN_TEXTS
                | TOXIC_TEXTS
                | LOW_QUALITY_TEXTS
                | DUPLICATE_TEXTS
                | SHARED_PASSAGE_TEXTS
            ).items(),
            *edge_case_documents(),
        ],
    )
    docs_df.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in TOXIC_TEXTS)) for doc_id in CLEAN_TEXTS | TOXIC_TEXTS
    ]
    create_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_content(spark, folder):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, quality_filtered, deduplicated, trimmed, pieces = (
        df.collect() for df in stage_dfs
    )

    def removed_or_changed_ids(before: list, after: list) -> set:
        return {row[0] for row in to_multiset(before) - to_multiset(after)}

    assert removed_or_changed_ids(raw, non_toxic) == TOXIC_TEXTS.keys()
    assert removed_or_changed_ids(non_toxic, quality_filtered) == {
        *LOW_QUALITY_TEXTS,
        *range(9000, 9008),
        None,
    }
    assert removed_or_changed_ids(quality_filtered, deduplicated) == {
        *DUPLICATE_TEXTS,
        8999,
        None,
    }
    assert removed_or_changed_ids(
        deduplicated, trimmed
    ) == SHARED_PASSAGE_TEXTS.keys() and len(trimmed) == len(deduplicated)
    assert all(
        SHARED_PASSAGE[:40] not in row.text and row.n_chars == len(row.text) > 300
        for row in trimmed
    )
    assert {row.doc_id for row in pieces} == {row.doc_id for row in trimmed}
    assert sum(row.length for row in pieces) == sum(
        len(reference_token_ids(WORD_BPE, row.text)) + 1 for row in trimmed
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    def failing_stage(*_):
        raise RuntimeError("stopped on purpose")

    quality_stage = corpus_pipeline.without_junk
    passage_dedup_stage = corpus_pipeline.without_repeated_passages
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", quality_stage), ("second", failing_stage)]
    )
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    # Simulate an interrupted write with a deliberately truncated part file.
    truncated_file = tmp_path / "second" / "attempt-1" / "part-00000.parquet"
    truncated_file.parent.mkdir(parents=True)
    truncated_file.write_bytes(b"PAR1")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", passage_dedup_stage)],
    )
    resumed_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    checkpoint_df = spark.read.parquet(str(tmp_path / "first" / "attempt-1"))
    assert to_multiset(resumed_df.collect()) == to_multiset(
        passage_dedup_stage(spark, checkpoint_df, folder).collect()
    )
    assert resumed_df.count() > len(CLEAN_TEXTS) and truncated_file.exists()


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "sequence_id", "offset")
        .collect()
        == []
    )
