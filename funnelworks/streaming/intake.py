"""Running count of brand-new leads as lead change extracts stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.functions.parsing import present, repaired_date
from funnelworks.streaming import state


def first_rows(changes: DataFrame) -> DataFrame:
    """Per lead id: its earliest update row."""
    return (
        changes.where(F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(F.min(F.struct("modified_at", "batch_id", "form_submission_date")).alias("_first"))
    )


def first_rows_of_new_leads(stored: DataFrame, leads: DataFrame) -> DataFrame:
    """The earliest of the stored first rows per lead id absent from ``leads``."""
    earliest = stored.groupBy("lead_id").agg(F.min("_first").alias("_first"))
    return earliest.join(leads.select("lead_id"), "lead_id", "left_anti")


def intake_counts(first_rows: DataFrame) -> DataFrame:
    raw_form = F.col("_first.form_submission_date")
    return first_rows.groupBy(
        F.trunc(repaired_date(raw_form), "month").alias("form_month"),
        F.when(present(raw_form), F.lit("inbound")).otherwise(F.lit("outbound")).alias("inferred_channel"),
    ).agg(F.count(F.lit(1)).alias("new_leads"))


def run_intake(spark: SparkSession, leads: DataFrame, stream: DataFrame, state_root: str,
               checkpoint: str) -> DataFrame:
    """Keep the earliest row of every lead of each batch; count the new leads.

    Late rows may carry an earlier ``modified_at`` than a row already seen,
    so the first row of a lead is a minimum over all batches.  Each batch
    stores only its own minima, and the known leads are taken out once at the
    end: the work per batch follows the batch, not the tables, and the counts
    do not depend on how rows were split into batches.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        state.commit(first_rows(batch), state_root, epoch_id)

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    stored = state.read_all(spark, state_root, first_rows(spark.createDataFrame([], stream.schema)).schema)
    return intake_counts(first_rows_of_new_leads(stored, leads))
