"""Column relationships: foreign key candidates across tables and functional dependencies within a table."""

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from vouchline.functions.columns import quote_name
from vouchline.operators.cells import COLUMN
from vouchline.operators.cleaning import normalize_nulls
from vouchline.operators.frames import create_literal_df, union_all
from vouchline.operators.profiles import unpivot_raw_tables
from vouchline.schema import EXPORT_SCHEMAS, LEADS, ROW_POS, TRANSACTIONS, USERS
from vouchline.sources.exports import Source, load_tables
from vouchline.workspace import materialize

_WORD_BITS = 64


def foreign_key_discovery(
    spark: SparkSession, source: Source, tables: Iterable[str] = EXPORT_SCHEMAS
) -> DataFrame:
    """Find foreign key candidates by measuring distinct-value containment between columns of different exports.

    Values are shuffled once to build a bitset of the columns containing each value. Only distinct bitsets are
    then exploded into column pairs, so that step scales with the schema rather than the data volume.
    """
    cells = unpivot_raw_tables(load_tables(spark, source, tables))
    bitset_words = ", ".join(
        f"bit_or(if({COLUMN} DIV {_WORD_BITS} = {word_index}, shiftleft(1L, {COLUMN} % {_WORD_BITS}), 0L))"
        for word_index in range(-(-len(cells.columns) // _WORD_BITS))
    )
    column_indices_expr = (
        f"filter(sequence(0, {len(cells.columns) - 1}), "
        f"n -> getbit(bits[int(n DIV {_WORD_BITS})], n % {_WORD_BITS}) = 1)"
    )
    overlaps = materialize(
        cells.rows.filter("value IS NOT NULL")
        .groupBy("value")
        .agg(expr(f"array({bitset_words}) AS bits"))
        .groupBy("bits")
        .agg(expr("count(*) AS size"))
        .selectExpr("size", f"{column_indices_expr} AS holders")
        .selectExpr("size", "holders", "explode(holders) AS child")
        .selectExpr("size", "child", "explode(holders) AS parent")
        .groupBy("child", "parent")
        .agg(expr("sum(size) AS shared_values"))
    )

    # A column's overlap with itself is its distinct count. Both broadcast tables have only one row per column.
    distinct_counts = overlaps.filter("child = parent")
    child_stats = distinct_counts.selectExpr("child", "shared_values AS child_values")
    parent_stats = distinct_counts.join(
        cells.filled_counts().withColumnRenamed(COLUMN, "parent"), "parent"
    ).selectExpr("parent", "shared_values = filled AS parent_is_unique")
    return (
        overlaps.join(broadcast(child_stats), "child")
        .join(broadcast(parent_stats), "parent")
        .select(
            cells.table_name("child").alias("child_table"),
            cells.column_name("child").alias("child_column"),
            cells.table_name("parent").alias("parent_table"),
            cells.column_name("parent").alias("parent_column"),
            "shared_values",
            "child_values",
            expr("shared_values / child_values AS containment"),
            "parent_is_unique",
        )
        .filter("child_table <> parent_table")
    )


def column_dependencies(
    spark: SparkSession,
    source: Source,
    tables: Iterable[str] = (USERS, LEADS, TRANSACTIONS),
) -> DataFrame:
    """Measure approximate functional dependencies between the columns of each table, such as club -> time zone.

    ``violating_rows`` is the minimum number of rows to remove for the dependency to hold: for each determinant
    value, all rows except those with its most frequent dependent value.
    """
    candidates: list[dict[str, object]] = []
    value_pair_dfs = []
    for table_name, df in load_tables(spark, source, tables).items():
        pair_structs = []
        for col_a, col_b in combinations(
            (name for name in df.columns if name != ROW_POS), 2
        ):
            pair_structs.append(
                f"struct({len(candidates)} AS pair, {quote_name(col_a)} AS a, {quote_name(col_b)} AS b)"
            )
            for determinant, dependent in ((col_a, col_b), (col_b, col_a)):
                candidate = {
                    "table_name": table_name,
                    "determinant": determinant,
                    "dependent": dependent,
                }
                candidates.append({"direction": len(candidates), **candidate})
        value_pair_dfs.append(
            normalize_nulls(df).selectExpr(f"inline(array({', '.join(pair_structs)}))")
        )

    # Count each value pair once and reuse the count for both directions of the dependency.
    dependency_stats = (
        union_all(value_pair_dfs)
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair", "a", "b")
        .agg(expr("count(*) AS rows"))
        .selectExpr("stack(2, pair, a, pair + 1, b) AS (direction, value)", "rows")
        .groupBy("direction", "value")
        .agg(expr("sum(rows) AS total"), expr("max(rows) AS kept"))
        .groupBy("direction")
        .agg(
            expr("sum(total) AS compared_rows"),
            expr("count_if(total > kept) AS conflicting_values"),
            expr("sum(total - kept) AS violating_rows"),
        )
    )
    candidates_df = create_literal_df(
        spark,
        candidates,
        "direction int, table_name string, determinant string, dependent string",
    )
    return (
        candidates_df.join(dependency_stats, "direction", "left")
        .drop("direction")
        .fillna(0)
        .selectExpr("*", "1 - try_divide(violating_rows, compared_rows) AS strength")
    )
