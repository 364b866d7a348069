"""Five-stage pipeline that turns raw documents into packed training sequences. Each stage reads the previous output.

Every stage takes a SparkSession, the documents DataFrame and the directory of the other tables. The first four preserve
their input columns, including any extra ones. Null and empty texts are scored as usual and then filtered out as too
short, duplicate rows are reduced to one, a null ``doc_id`` is passed through, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from vouchline.llm.documents import read_table
from vouchline.llm.execution import load_or_materialize
from vouchline.llm.near_duplicates import drop_near_duplicates
from vouchline.llm.quality_rules import filter_by_policy
from vouchline.llm.queries import packing_plan, train_toxicity_model
from vouchline.llm.suffix_dedup import remove_repeated_bytes
from vouchline.llm.toxicity import drop_toxic
from vouchline.workspace import scratch_folder

# About fifty short words including spaces: longer repeated passages are detected, but a shared line or two is not.
MIN_PASSAGE_BYTES = 200


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def without_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return filter_by_policy(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages from ``text`` and update ``n_chars``. Rows without repeats are unchanged."""
    nested_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    is_unchanged = size("removed_spans") == 0
    row = col("row").withField(
        "text", when(is_unchanged, col("text")).otherwise(col("kept_text"))
    )
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(is_unchanged, col("row.n_chars")).otherwise(length("kept_text")),
        )
    return (
        remove_repeated_bytes(nested_df, MIN_PASSAGE_BYTES)
        .select(row.alias("row"))
        .select("row.*")
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality_rules", without_junk),
    ("minhash_near_dedup", without_copies),
    ("suffix_array_dedup", without_repeated_passages),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Outputs are written to ``<target>/<stage name>``; ``target`` defaults to a new shared directory. Reusing the
    ``target`` of an interrupted run resumes after the last completed stage, so use a new one if the corpus has changed.
    """
    target = target or scratch_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = load_or_materialize(
            spark, f"{target}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
