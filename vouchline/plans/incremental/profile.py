"""An exact cumulative data profile, updated incrementally from each new batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from vouchline.operators.cells import UnpivotedCells
from vouchline.operators.profiles import unpivot_raw_tables, build_statistic_columns
from vouchline.plans.incremental.referrals import BATCH_NO, load_referral_batches
from vouchline.sources.exports import Source
from vouchline.sources.tables import BatchTable
from vouchline.workspace import scratch_folder


class CumulativeProfile:
    """The cumulative profile of one table, stored in ``folder``.

    Exact distinct counts require all previously seen values, so ``values`` stores each batch's value counts.
    ``profiles`` stores a snapshot of the profile after each batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.values = BatchTable(spark, f"{folder}/values")
        self.profiles = BatchTable(spark, f"{folder}/profiles")

    def add(self, batch_no: int, batch_df: DataFrame) -> None:
        """Merge one raw batch into the profile. Batches that are already processed are skipped."""
        if batch_no in self.profiles.batches:
            return
        cells = unpivot_raw_tables({"delivery": batch_df})
        self.values.append(batch_no, self._marked_values(cells))
        self.profiles.append(batch_no, self._profile_after(batch_no))

    def _marked_values(self, cells: UnpivotedCells) -> DataFrame:
        counts_df = cells.padded(cells.value_counts()).select(
            cells.column_name().alias("column_name"), "value", "rows"
        )
        if not self.values.batches:
            return counts_df.selectExpr("*", "value IS NOT NULL AS is_new")
        stored_df = self.values.read().transform(
            self.values.narrowing(cells.rows, "value")
        )
        seen_df = stored_df.filter("is_new").selectExpr(
            "column_name", "value", "true AS seen"
        )
        joined_df = counts_df.join(seen_df, ["column_name", "value"], "left")
        return joined_df.selectExpr(
            *counts_df.columns, "value IS NOT NULL AND seen IS NULL AS is_new"
        )

    def _profile_after(self, batch_no: int) -> DataFrame:
        partial_stats_df = (
            self.values.read_batches([batch_no])
            .groupBy("column_name")
            .agg(
                *build_statistic_columns(
                    "total_rows", "null_count", "min_value", "max_value"
                ),
                expr("count_if(is_new) AS distinct_count"),
                expr("count_if(is_new) AS new_values"),
            )
        )
        if self.profiles.batches:
            previous_profile_df = self.profiles.read_batches(
                self.profiles.batches[-1:]
            ).drop(BATCH_NO, "new_values")
            partial_stats_df = partial_stats_df.unionByName(
                previous_profile_df, allowMissingColumns=True
            )
        return partial_stats_df.groupBy(
            lit(batch_no).alias(BATCH_NO), "column_name"
        ).agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_rows", "null_count", "distinct_count", "new_values")
            ),
            expr("min(min_value) AS min_value"),
            expr("max(max_value) AS max_value"),
        )


def profile_incremental_merge(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compute the cumulative profile of referral rows as of each batch, without rereading earlier batches."""
    profile = CumulativeProfile(
        spark, target or scratch_folder(spark, "cumulative-profile")
    )
    for batch_no, batch_df in load_referral_batches(spark, source).items():
        profile.add(batch_no, batch_df)
    return profile.profiles.read()
