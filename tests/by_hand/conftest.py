import pytest

from tests.by_hand.tables import LOOKUPS
from tests.comparison import assert_same_rows
from tests.sample_data import to_dataframes, build_raw_table
from vouchline.plans.catalog import ANALYSES
from vouchline.schema import (
    REFERRAL_COLUMNS,
    REFERRAL_LINES,
    REFERRAL_UPDATES,
    SOURCE_SCHEMAS,
)

COLUMNS = SOURCE_SCHEMAS | {
    REFERRAL_UPDATES: ["batch_no", *REFERRAL_COLUMNS],
    REFERRAL_LINES: ["file_name", "line_text"],
}
COLUMN_ALIASES = {
    "status": "user_referral_status_id",
    "reward": "referral_reward_id",
    "zone": "timezone_transaction",
}


def parse_table_rows(table_text: str) -> list[dict]:
    header, *rows = (
        [cell.strip() for cell in line.split("|")]
        for line in table_text.strip().split("\n")
    )
    return [
        {COLUMN_ALIASES.get(name, name): cell for name, cell in zip(header, row)}
        for row in rows
    ]


@pytest.fixture
def expect(spark):
    """Return a helper that runs an analysis and checks the selected ``columns`` of the rows matching ``where``.

    Input tables are passed as pipe-delimited text. Omitted tables are empty, except for the default ``LOOKUPS``.
    The rows of each table get the ``row_pos`` values 7, 8, 11, 16, 23, 32 and so on.
    """

    def check(
        analysis: str,
        expected: list[tuple],
        columns: str = "*",
        where: str = "true",
        **table_texts: str
    ) -> None:
        table_texts = LOOKUPS | table_texts
        tables = {
            name: build_raw_table(cols, parse_table_rows(table_texts.get(name, "")))
            for name, cols in COLUMNS.items()
        }
        result_df = ANALYSES[analysis](spark, to_dataframes(spark, tables))
        assert_same_rows(
            result_df.filter(where).select(*columns.split()).collect(), expected
        )

    return check
