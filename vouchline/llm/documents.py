"""Helpers for reading documents and attaching result columns, regardless of the rest of the input schema."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Join key that identifies a document after a shuffle. Rows share a key only if their text matches, even when ids are
# null or duplicated.
KEY_COLUMNS = ("id_key", "text_key")


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text().cast("binary")


def words(column: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(column, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once where Spark would re-evaluate it for each array element."""
    return transform(array(value), lambda x: body(x))[0]


def _key_expressions() -> dict[str, Column]:
    return dict(
        zip(
            KEY_COLUMNS,
            (coalesce(col("doc_id").cast("long"), lit(0)), xxhash64(text())),
        )
    )


def key_columns() -> list[Column]:
    return [expr.alias(name) for name, expr in _key_expressions().items()]


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``docs`` as a top-level column."""
    temp_name = _temp_column_name(docs)
    return _flatten_struct(docs.withColumn(temp_name, struct_col), temp_name)


def join_results(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join the non-key columns of ``results_df``, a materialized table unique on ``KEY_COLUMNS``, onto ``docs``.

    Both sides are read directly from storage, so adaptive query execution can split partitions skewed by duplicate rows.
    """
    temp_name = _temp_column_name(docs)
    join_conditions = [
        expr == col(temp_name)[key] for key, expr in _key_expressions().items()
    ]
    return _flatten_struct(
        docs.join(
            results_df.select(struct("*").alias(temp_name)), join_conditions, "left"
        ),
        temp_name,
        skip=KEY_COLUMNS,
    )


def deduplicate_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each key in ``keys_df``. Duplicate rows are dropped before the shuffle."""
    deduplicated_df = docs.select(
        *key_columns(), struct("*").alias("row")
    ).dropDuplicates(list(KEY_COLUMNS))
    return deduplicated_df.join(keys_df, list(KEY_COLUMNS), "left_semi").select("row.*")


def _temp_column_name(df: DataFrame) -> str:
    return "_" * max(map(len, df.columns)) + "result"


def _flatten_struct(
    df: DataFrame, struct_name: str, skip: tuple[str, ...] = ()
) -> DataFrame:
    fields = [
        field for field in df.schema[struct_name].dataType.names if field not in skip
    ]
    return df.withColumns({field: col(struct_name)[field] for field in fields}).drop(
        struct_name
    )
