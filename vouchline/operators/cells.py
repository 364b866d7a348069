"""Unpivot multiple tables into one long table, so they can all be profiled with one plan and one scan per table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from vouchline.functions.columns import quote_name, quote_text
from vouchline.operators.frames import union_all
from vouchline.schema import ROW_POS

COLUMN = "column_no"


class UnpivotedCells:
    """Tables in long format. ``rows`` has one row per cell, with the ``keep`` columns, ``COLUMN`` and ``value``.

    Columns are numbered by table and then by position, since an integer is cheaper to shuffle than two names.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        keep: Sequence[str] = (ROW_POS,),
        as_type: str = "string",
    ):
        self.columns: list[tuple[str, str]] = []
        unpivoted_dfs = []
        for table_name, table in tables.items():
            value_cols = [name for name in table.columns if name not in keep]
            values_sql = ", ".join(
                f"cast({quote_name(name)} AS {as_type})" for name in value_cols
            )
            cells = table.selectExpr(
                *keep, f"posexplode(array({values_sql})) AS (place, value)"
            )
            unpivoted_dfs.append(
                cells.selectExpr(
                    *keep, f"{len(self.columns)} + place AS {COLUMN}", "value"
                )
            )
            self.columns += [(table_name, name) for name in value_cols]
        self.rows = union_all(unpivoted_dfs)

    def value_counts(self, *group_cols: str) -> DataFrame:
        """Return the count (``rows``) and first position (``first_pos``) per group, column and value, nulls included."""
        return self.rows.groupBy(*group_cols, COLUMN, "value").agg(
            expr("count(*) AS rows"), expr(f"min({ROW_POS}) AS first_pos")
        )

    def as_counts(self) -> DataFrame:
        """Give each cell a count of 1, mimicking ``value_counts`` for statistics that need no grouping by value."""
        return self.rows.selectExpr("*", "1L AS rows", f"{ROW_POS} AS first_pos")

    def filled_counts(self) -> DataFrame:
        """Count the non-null cells of each column as ``filled``. This scans the values but does not shuffle them."""
        return self.rows.groupBy(COLUMN).agg(expr("count(value) AS filled"))

    def padded(self, df: DataFrame) -> DataFrame:
        """Append a null placeholder row per column, so that aggregations also include the columns of empty tables."""
        placeholders = df.sparkSession.range(0, len(self.columns), 1, 1).selectExpr(
            f"int(id) AS {COLUMN}"
        )
        return df.unionByName(placeholders, allowMissingColumns=True)

    def table_name(self, index_col: str = COLUMN) -> Column:
        return literal_at_index([table for table, _ in self.columns], index_col)

    def column_name(self, index_col: str = COLUMN) -> Column:
        return literal_at_index([column for _, column in self.columns], index_col)

    def named(self, df: DataFrame) -> DataFrame:
        """Replace the column number with leading ``table_name`` and ``column_name`` columns."""
        name_cols = self.table_name().alias("table_name"), self.column_name().alias(
            "column_name"
        )
        return df.select(*name_cols, "*").drop(COLUMN)


def literal_at_index(literals: Sequence[str], index_col: str) -> Column:
    """Return the element of ``literals`` at the zero-based index in ``index_col``."""
    return expr(f"array({', '.join(map(quote_text, literals))})[{index_col}]")
