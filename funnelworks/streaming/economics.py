"""Keep the monthly unit-economics report current while change extracts stream in.

Both change streams feed one streaming query (a union of the two file
sources, rows tagged by their table), so every micro-batch merges the lead
and the opportunity changes it holds and then re-stores the report once.
Only changed records are merged and stored.  The rows of the base exports are
cut down to what the report reads once per run and stay where they are, so
that a micro-batch never moves them again to replace the changed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.operators import changes, economics
from funnelworks.operators.joins import find_hot_keys
from funnelworks.plans.build import GtmModels
from funnelworks.sources.schemas import CHANGE_COLUMNS, LEAD_FIELDS, OPPORTUNITY_FIELDS
from funnelworks.sources.tables import RawTables
from funnelworks.streaming import state
from funnelworks.streaming.upserts import current_state, merge_batch

CHANGE_FIELDS = [name for name, _ in CHANGE_COLUMNS]
KIND = "_table"
#: Raw columns that the monthly report reads.
REPORT_FIELDS = {
    "leads": ["lead_id", "form_submission_date", "sales_call_count", "sales_text_count", "sales_email_count",
              "predicted_sales_with_owner", "converted_opportunity_id"],
    "opportunities": ["opportunity_id", "stage_name", "how_did_you_hear_about_us_c", "created_date", "demo_held",
                      "demo_set_date", "close_date"],
}


def base_rows(base: DataFrame, key: str, read: list[str]) -> DataFrame:
    """The distinct rows of a base export, laid out by key and then cut down to the columns read."""
    parts = int(base.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return base.where(F.col(key).isNotNull()).repartition(parts, key).distinct().select(*read)


def replaced(base: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """Base rows with the latest version of every changed record in their place; deleted ones are gone."""
    latest = changed.where(~F.col(changes.DELETED_COLUMN)).select(*base.columns)
    return base.join(changed.select(key), key, "left_anti").unionByName(latest)


def run_unit_economics_stream(
    spark: SparkSession,
    raw: RawTables,
    lead_stream: DataFrame,
    opportunity_stream: DataFrame,
    roots: dict[str, str],
) -> DataFrame:
    """Merge both change streams and re-store the report after every batch.

    ``roots`` names folders for 'leads' and 'opportunities' (the merged
    changes), 'checkpoint' and 'report'.  Batch E reads what earlier batches
    committed and commits version E + 1 of each, so a replayed batch rewrites
    its own versions and readers never see a half-written report.  Returns
    the newest report.
    """
    # Leads that name no deal are in no month of the report.
    linked = raw.leads.where(F.col("converted_opportunity_id").isNotNull())
    tables = {
        "leads": (linked, "lead_id", LEAD_FIELDS),
        "opportunities": (raw.opportunities, "opportunity_id", OPPORTUNITY_FIELDS),
    }
    tagged = lead_stream.withColumn(KIND, F.lit("leads")).unionByName(
        opportunity_stream.withColumn(KIND, F.lit("opportunities")), allowMissingColumns=True
    )

    # Links named by many leads, measured once on the base table: change
    # batches are small next to it, and the set only steers load balance.
    hot_links = find_hot_keys(raw.leads, "converted_opportunity_id", 0.001, 1000)
    bases = {name: base_rows(base, key, REPORT_FIELDS[name]).persist() for name, (base, key, _) in tables.items()}

    def changed_at(name: str, version: int) -> DataFrame:
        """Latest version of each changed record, deleted ones included, after the batch that wrote ``version``."""
        base, key, fields = tables[name]
        merged = current_state(spark, base.limit(0), key, fields, roots[name], delta_upto=version, snapshot_upto=version)
        return merged.select(*REPORT_FIELDS[name], changes.DELETED_COLUMN)

    def report(changed: dict[str, DataFrame]) -> DataFrame:
        def whole(name: str) -> DataFrame:
            base, key, fields = tables[name]
            rows = replaced(bases[name], changed[name], key)
            return rows.select(*[
                F.col(c) if c in rows.columns else F.lit(None).cast(base.schema[c].dataType).alias(c) for c in fields
            ])

        models = GtmModels(RawTables(whole("leads"), whole("opportunities"), raw.advertising, raw.team_costs),
                           hot_links=hot_links)
        return models.unit_economics

    def apply(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        for name in [r[0] for r in batch.groupBy(KIND).count().collect()]:
            base, key, fields = tables[name]
            rows = batch.where(F.col(KIND) == F.lit(name)).select(*fields, *CHANGE_FIELDS)
            merge_batch(spark, base.limit(0), rows, key, fields, roots[name], epoch_id)
        changed = {name: changed_at(name, epoch_id + 1).persist() for name in tables}
        state.commit(report(changed), roots["report"], epoch_id)
        for df in (batch, *changed.values()):
            df.unpersist()

    query = (
        tagged.writeStream.foreachBatch(apply)
        .option("checkpointLocation", roots["checkpoint"])
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = state.read_latest(spark, roots["report"])
    if latest is None:
        latest = report({name: changed_at(name, 0) for name in tables})
    for df in bases.values():
        df.unpersist()
    return economics.sorted_report(latest, economics.UNIT_ECONOMICS_KEYS)
