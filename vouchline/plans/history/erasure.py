"""Write copies of the exports with deleted members' PII redacted."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from vouchline.operators.distribution import measure_distribution
from vouchline.operators.frames import union_all
from vouchline.operators.joins import lookup_join
from vouchline.plans.current import latest_user
from vouchline.schema import REFERRAL_UPDATES, REFERRALS, ROW_POS, USERS
from vouchline.session import run_concurrently
from vouchline.sources.exports import Exports, Source
from vouchline.sources.tables import replace_table
from vouchline.workspace import materialize, scratch_folder

# The person id, name and phone columns of each table.
PII_COLUMNS = {
    USERS: ("user_id", "name", "phone_number"),
    REFERRALS: ("referee_id", "referee_name", "referee_phone"),
    REFERRAL_UPDATES: ("referee_id", "referee_name", "referee_phone"),
}


def deleted_member_erasure(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the member and referral tables with deleted members' names and phones redacted, including history.

    A referral is redacted if its referee is a deleted member or matches any phone a deleted member ever had. All rows
    and ids are preserved, so validation results do not change. Each copy overwrites ``<table>.parquet`` under
    ``target`` and gains an ``erased`` flag. Returns the PII columns as read back from the written tables.
    """
    target = target or scratch_folder(spark, "erased-exports")
    exports = Exports(spark, source, *PII_COLUMNS)
    exports.check_apart(target)
    tables = {
        name: exports.text(name, *table.columns)
        for name, table in exports.tables.items()
    }

    current_users_df = latest_user(exports.typed(USERS, "id", "user_id", "is_deleted"))
    deleted_ids_df = materialize(
        current_users_df.filter("is_deleted AND user_id IS NOT NULL").select("user_id")
    )
    flagged_tables = {
        USERS: _flag_erased_rows(tables.pop(USERS), user_id=deleted_ids_df)
    }
    deleted_phones_df = materialize(
        flagged_tables[USERS]
        .filter("erased")
        .select("phone_number")
        .dropna()
        .distinct()
    )
    flagged_tables |= {
        name: _flag_erased_rows(
            df, referee_id=deleted_ids_df, referee_phone=deleted_phones_df
        )
        for name, df in tables.items()
    }

    def write_redacted_table(name: str) -> DataFrame:
        id_column, *redacted_columns = PII_COLUMNS[name]
        redacted_df = flagged_tables[name].withColumns(
            {column: when(~col("erased"), col(column)) for column in redacted_columns}
        )
        stored_df = replace_table(redacted_df, f"{target}/{name}.parquet")
        return stored_df.select(
            lit(name), ROW_POS, id_column, *redacted_columns, "erased"
        ).toDF("table_name", ROW_POS, "person_id", "name", "phone", "erased")

    return union_all(
        run_concurrently(
            spark, (partial(write_redacted_table, name) for name in flagged_tables)
        )
    )


def _flag_erased_rows(df: DataFrame, **lookups: DataFrame) -> DataFrame:
    """Add an ``erased`` flag, true where any column named in ``lookups`` matches its DataFrame of distinct values."""
    hot_keys = measure_distribution(df, list(lookups)).hot
    flag_columns = [f"_listed_{column}" for column in lookups]
    for (column, lookup_df), flag_column in zip(lookups.items(), flag_columns):
        df = lookup_join(
            df,
            lookup_df.toDF(column).withColumn(flag_column, lit(True)),
            column,
            hot=hot_keys[column],
        )
    return df.withColumn("erased", coalesce(*flag_columns, lit(False))).drop(
        *flag_columns
    )
