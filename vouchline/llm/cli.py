"""Command-line interface for the corpus operators: ``python -m vouchline.llm --help``.

Every command reads one Parquet table and writes to a path that must not exist yet, so a corpus is never overwritten.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from vouchline.llm import (
    licenses,
    packing,
    quality_rules,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from vouchline.llm.chunked_bpe import decode_documents, encode_documents
from vouchline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from vouchline.llm.syncmers import fingerprint_documents
from vouchline.llm.token_files import write_token_files
from vouchline.session import start_session
from vouchline.sources.filesystem import exists, literal_path

# Returns the DataFrame to write to the target path, or None if the command writes its own output.
type Command = Callable[[DataFrame, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = start_session(args.master)
    try:
        if not exists(spark, args.source):
            raise FileNotFoundError(f"There is no table at {args.source}")
        if exists(spark, args.target):
            raise FileExistsError(f"{args.target} exists already; choose a new path")
        result_df = args.run(spark.read.parquet(literal_path(args.source)), args)
        if result_df is not None:
            result_df.write.parquet(args.target)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vouchline.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("source", help="Parquet table to read")
        subparser.add_argument("target", help="new folder for the result")
        subparser.set_defaults(run=handler)
        return subparser

    add_command("train-toxicity", _train_toxicity_model).add_argument(
        "--labels", required=True, help="Parquet table of doc_id and toxic"
    )
    toxicity_parser = add_command("toxicity", _score_toxicity)
    quality_parser = add_command("quality", _write_quality_metrics)
    near_dup_parser = add_command("near-duplicates", _cluster_near_duplicates)
    toxicity_parser.add_argument(
        "--model", required=True, help="folder that train-toxicity wrote"
    )
    near_dup_parser.add_argument(
        "--threshold",
        type=float,
        default=SimilarityConfig.threshold,
        help="least similarity of a link",
    )
    for subparser in (toxicity_parser, quality_parser, near_dup_parser):
        subparser.add_argument(
            "--drop",
            action="store_true",
            help="write only the documents that stay, unchanged",
        )

    add_command("repeated-words", _remove_repeated_words).add_argument(
        "--min-words", type=int, default=substring_dedup.MIN_WORDS
    )
    add_command("repeated-bytes", _remove_repeated_bytes).add_argument(
        "--min-bytes", type=int, default=suffix_dedup.MIN_BYTES
    )
    add_command("ablations", _compute_ablations)
    add_command("fingerprints", _compute_fingerprints)
    add_command("licenses", _detect_licenses)

    token_files_parser = add_command("token-files", _write_token_files)
    pack_parser = add_command("pack", _pack_sequences)
    pack_parser.add_argument(
        "--length",
        type=int,
        default=packing.SEQUENCE_LENGTH,
        help="most tokens in a sequence",
    )
    for subparser in (token_files_parser, pack_parser):
        subparser.add_argument(
            "--end-id", type=int, required=True, help="the id that ends each document"
        )
    for subparser in (
        token_files_parser,
        pack_parser,
        add_command("encode", _encode),
        add_command("decode", _decode),
    ):
        subparser.add_argument(
            "--tokenizer", required=True, help="JSON file of the tokenizers library"
        )
    return parser


def _train_toxicity_model(docs: DataFrame, args: argparse.Namespace) -> None:
    """Fit a toxicity model to labelled documents."""
    spark = docs.sparkSession
    toxicity.train_toxicity(docs, spark.read.parquet(literal_path(args.labels))).save(
        spark, args.target
    )


def _score_toxicity(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Score documents for toxicity and locate the offending sentences."""
    model = toxicity.ToxicityModel.load(docs.sparkSession, args.model)
    return (
        toxicity.drop_toxic(docs, model)
        if args.drop
        else toxicity.score_toxicity(docs, model)
    )


def _write_quality_metrics(
    docs: DataFrame, args: argparse.Namespace
) -> DataFrame | None:
    """Write the ledger of each document's measurements and failed quality rules."""
    if args.drop:
        return quality_rules.filter_by_policy(docs)
    quality_rules.compute_quality_metrics(docs, args.target)
    return None


def _compute_ablations(ledger: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Tell from a quality ledger what leaving out each rule would bring back."""
    return quality_rules.rule_ablations(ledger)


def _cluster_near_duplicates(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Put documents into classes of exact and near copies."""
    similarity_config = SimilarityConfig(args.threshold)
    return (
        drop_near_duplicates(docs, similarity_config)
        if args.drop
        else cluster_near_duplicates(docs, similarity_config)
    )


def _remove_repeated_words(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each text without the runs of words that occur twice."""
    return substring_dedup.remove_repeated_words(docs, args.min_words)


def _remove_repeated_bytes(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each text without the byte strings that occur twice."""
    return suffix_dedup.remove_repeated_bytes(docs, args.min_bytes)


def _compute_fingerprints(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each text's syncmer anchors and fingerprint."""
    return fingerprint_documents(docs)


def _detect_licenses(files: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find the licence of each file in a table of doc_id, path and text."""
    return licenses.scan_licenses(files)


def _write_token_files(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write the documents' token ids as indexed ORC files."""
    write_token_files(docs, args.target, args.tokenizer, args.end_id)


def _pack_sequences(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    pieces_df = packing.split_into_pieces(
        docs, args.tokenizer, args.end_id, args.length
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces_df, args.length))


def _encode(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each text's byte-level BPE ids."""
    return encode_documents(docs, args.tokenizer)


def _decode(encoded: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add the text of the ids that encode wrote."""
    return decode_documents(encoded, args.tokenizer)
