"""Reports that each run one operator, with its production settings, on the ``documents`` table in a directory.

Each report returns one row per document or piece. Large values are replaced by hashes so that runs are easy to compare.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, length, sha2, size

from vouchline.llm import quality_rules, toxicity
from vouchline.llm.chunked_bpe import encode_documents
from vouchline.llm.documents import read_table, text, text_bytes, words
from vouchline.llm.near_duplicates import cluster_near_duplicates
from vouchline.llm.packing import split_into_pieces, pack_pieces
from vouchline.llm.substring_dedup import remove_repeated_words
from vouchline.llm.suffix_dedup import remove_repeated_bytes
from vouchline.llm.token_files import read_token_files, write_token_files
from vouchline.llm.tokenization import BYTE_BPE, ID_BYTES, WORD_BPE, tokenizer_path
from vouchline.workspace import scratch_folder

PACKING_END_ID = 1
TOKEN_FILE_END_ID = 2

# Brute-force DuckDB equivalent of ``repeated_words_report`` that enumerates every window.
REPEATED_WORDS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM placed WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (SELECT row_no, place, word, count(phrase) OVER (PARTITION BY phrase) > 1 AS repeats FROM windows),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS gone FROM counted),
totals AS (
    SELECT row_no, count(*) FILTER (gone) AS removed, string_agg(word, ' ' ORDER BY place) FILTER (NOT gone) AS kept
    FROM marked GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN totals USING (row_no)"""


def repeated_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicate runs of 35 or more words, and hash the remaining text."""
    deduplicated = remove_repeated_words(read_table(spark, data_dir))
    word_counts = deduplicated.select(
        "doc_id",
        size(words(text())).cast("long").alias("n_words"),
        words(col("kept_text")).alias("kept"),
    )
    return word_counts.selectExpr(
        "doc_id",
        "n_words",
        "n_words - size(kept) AS n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results under the base and prose policies."""
    metrics = quality_rules.compute_quality_metrics(read_table(spark, data_dir))
    evaluated = quality_rules.apply_policy(metrics, quality_rules.PROSE_POLICY)
    evaluated = evaluated.withColumn(
        "base_failed", ~quality_rules.BASE_POLICY.keeps(col("failure_bits"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed from each document as duplicate substrings of 400 or more bytes, and hash the rest."""
    num_bytes = length(text_bytes()).cast("long")
    return remove_repeated_bytes(read_table(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether the document is kept."""
    return cluster_near_duplicates(read_table(spark, data_dir))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout split used for model evaluation. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` using the ``labels`` table in ``data_dir``, excluding the holdout split."""
    return toxicity.train_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic sentences."""
    docs = read_table(spark, data_dir)
    return toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "toxic_sentences",
    )


def token_file_report(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the documents as ORC token files, then read them back and return each document's position and checksum."""
    output_path = output_path or scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir),
        output_path,
        tokenizer_path(WORD_BPE),
        TOKEN_FILE_END_ID,
    )
    checksum_udf = arrow_udf(_compute_checksums, "long")
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", checksum_udf("ids").alias("ids_crc32")
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each piece of ``docs`` to a position in a 4,096-token sequence, with a checksum of its token ids."""
    pieces = split_into_pieces(docs, tokenizer_path(WORD_BPE), PACKING_END_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_plan`` for the ``documents`` table."""
    return packing_plan(read_table(spark, data_dir))


def round_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's byte-level BPE token ids and of the text decoded from them."""
    return encode_documents(
        read_table(spark, data_dir), tokenizer_path(BYTE_BPE), round_trip=True
    ).selectExpr(
        "doc_id",
        f"length(ids) DIV {ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "n_chunks",
        "n_repaired_joins",
    )


def _compute_checksums(ids: pa.Array) -> pa.Array:
    values = np.asarray(ids.values, "<u4")
    offsets = ids.offsets.to_pylist()
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
        pa.int64(),
    )
