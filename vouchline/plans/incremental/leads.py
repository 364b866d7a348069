"""Incrementally maintain a table of current leads from batches of lead history."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from vouchline.operators.cleaning import apply_types
from vouchline.schema import EXPORT_SCHEMAS, LEADS, ROW_POS
from vouchline.sources.tables import UpsertTable


def current_leads_upsert(
    spark: SparkSession, batches: Mapping[int, DataFrame], target: str
) -> DataFrame:
    """Upsert numbered batches of raw lead records into the table at ``target`` and return that table.

    The record with the highest id is kept for each lead, so late-arriving older records have no effect. Earlier
    batches are not reread, and batches that are already merged are skipped.
    """
    leads_table = UpsertTable(spark, target, ["lead_id"])
    for batch_no in sorted(batches.keys() - set(leads_table.batches)):
        updates_df = apply_types(
            batches[batch_no].select(ROW_POS, *EXPORT_SCHEMAS[LEADS]),
            EXPORT_SCHEMAS[LEADS],
        )
        leads_table.append(batch_no, leads_table.newer(updates_df, order_by=["id"]))
    return leads_table.read().selectExpr("lead_id", "* EXCEPT (lead_id)")
