"""Status transitions of sales leads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vouchline.functions.labels import tidy
from vouchline.operators.reduction import drop_duplicate_rows
from vouchline.operators.windows import with_window_measures, lag_measure
from vouchline.schema import LEADS
from vouchline.sources.exports import Exports, Source


def lead_status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between lead statuses, with each one's share of all transitions from the same status."""
    lead_logs_df = (
        Exports(spark, source, LEADS)
        .typed(LEADS, "lead_id", "id", "current_status")
        .dropna()
    )
    statuses_df = drop_duplicate_rows(lead_logs_df, ["lead_id", "id"]).select(
        "lead_id", "id", tidy("current_status").alias("to_status")
    )
    return (
        with_window_measures(
            statuses_df, ["lead_id"], ["id"], from_status=lag_measure("to_status")
        )
        .filter("from_status <> to_status")
        .groupBy("from_status", "to_status")
        .agg(expr("count(*) AS transitions"), expr("count(DISTINCT lead_id) AS leads"))
        .selectExpr(
            "*",
            "transitions / sum(transitions) OVER (PARTITION BY from_status) AS share",
        )
    )
