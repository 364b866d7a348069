"""End-to-end tests for the corpus CLI. The texts and the toxic term are synthetic."""

from itertools import count

import pytest

from tests.llm.corpora import TextGenerator
from tests.llm.test_tokenization import reference_token_ids
from tests.sample_data import create_df
from vouchline.llm import cli
from vouchline.llm.token_files import read_token_files
from vouchline.llm.tokenization import BYTE_BPE, tokenizer_path

TEXT_GENERATOR = TextGenerator(21)
CLEAN_TEXTS = {doc_id: TEXT_GENERATOR.prose(100) for doc_id in range(40)}
TOXIC_TEXTS = {
    doc_id: f"{TEXT_GENERATOR.prose(60)} zorgwit" for doc_id in range(100, 112)
}
COPY, NOTICE = 200, 201
TEXTS = (
    CLEAN_TEXTS
    | TOXIC_TEXTS
    | {COPY: CLEAN_TEXTS[1], NOTICE: "Released under the MIT License."}
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    rows = [
        (doc_id, text, f"{doc_id}.txt", int(doc_id in TOXIC_TEXTS))
        for doc_id, text in TEXTS.items()
    ]
    create_df(
        spark, rows, "doc_id bigint, text string, path string, toxic int"
    ).coalesce(2).write.parquet(path)
    return path


@pytest.fixture
def run(tmp_path):
    """Provide a function that runs a CLI command and returns its output path."""
    run_ids = count()

    def run_command(command: str, source: str, *options: str) -> str:
        target = str(tmp_path / str(next(run_ids)))
        cli.main([command, source, target, *options])
        return target

    return run_command


def test_filter_commands_can_be_chained(spark, corpus, run):
    non_toxic_path = run(
        "toxicity",
        corpus,
        "--drop",
        "--model",
        run("train-toxicity", corpus, "--labels", corpus),
    )
    deduplicated_path = run(
        "near-duplicates", run("quality", non_toxic_path, "--drop"), "--drop"
    )
    assert {
        row.doc_id: row.text for row in spark.read.parquet(deduplicated_path).collect()
    } == CLEAN_TEXTS


def test_ablations_use_saved_quality_metrics(spark, corpus, run):
    ablations_df = spark.read.parquet(run("ablations", run("quality", corpus))).filter(
        "regained_documents > 0"
    )
    assert [(row.rule, row.regained_documents) for row in ablations_df.collect()] == [
        ("too_few_words", 1)
    ]


@pytest.mark.parametrize(
    ("command", "condition", "expected"),
    [
        ("repeated-words", "size(removed_spans) > 0", {1, COPY}),
        ("repeated-bytes", "size(removed_spans) > 0", {1, COPY}),
        ("fingerprints", "size(fingerprint) = 1", {NOTICE}),
        ("licenses", "license = 'MIT'", {NOTICE}),
    ],
)
def test_commands_flag_expected_documents(
    spark, corpus, run, command, condition, expected
):
    assert {
        row.doc_id
        for row in spark.read.parquet(run(command, corpus)).filter(condition).collect()
    } == expected


def test_token_commands_preserve_all_tokens(spark, corpus, run):
    tokenizer_args = "--tokenizer", tokenizer_path(BYTE_BPE)
    decoded_df = spark.read.parquet(
        run("decode", run("encode", corpus, *tokenizer_args), *tokenizer_args)
    )
    assert {row.doc_id: row.decoded for row in decoded_df.collect()} == TEXTS

    token_rows = read_token_files(
        spark, run("token-files", corpus, *tokenizer_args, "--end-id", "7")
    ).collect()
    assert all(
        row.ids == [*reference_token_ids(BYTE_BPE, TEXTS[row.doc_id]), 7]
        for row in token_rows
    )
    packed_rows = spark.read.parquet(
        run("pack", corpus, *tokenizer_args, "--end-id", "7", "--length", "256")
    ).collect()
    assert sum(row.length for row in packed_rows) == sum(
        row.n_tokens for row in token_rows
    )
    assert max(row.length for row in packed_rows) == 256


def test_rejects_missing_source_and_existing_target(spark, corpus, tmp_path, capsys):
    for paths, expected_error in (
        ([f"{tmp_path}/a", f"{tmp_path}/b"], "no table at"),
        ([corpus, corpus], "exists already"),
    ):
        with pytest.raises(SystemExit, match="1"):
            cli.main(["fingerprints", *paths])
        assert expected_error in capsys.readouterr().err
    assert spark.read.parquet(corpus).count() == len(TEXTS)
