"""Jobs over the daily change extracts: merged tables, history, events.

The merged tables are stored as numbered versions under the shared table
folder.  Version ``v=N`` holds the state after every batch up to N; a run
reads the newest committed version, applies the batches after it and commits
the next one, so a run stopped at any point resumes at the first batch not
yet applied and never applies one twice.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.operators import changes, trends
from funnelworks.operators.joins import find_hot_keys
from funnelworks.plans.build import GtmModels
from funnelworks.sources.schemas import LEAD_FIELDS, OPPORTUNITY_FIELDS
from funnelworks.sources.sinks import committed_versions, file_versions, table_location, write_table
from funnelworks.sources.tables import RawTables, read_raw, table_path


def _base_version(spark: SparkSession, data_dir: str, table: str) -> str:
    """Identity of a base table: where it lies and the size and time of its files.

    A merged state belongs to one base version.  New change extracts leave it
    as it is, so only their batches are merged; a replaced base starts anew.
    """
    path = table_path(data_dir, table)
    return hashlib.sha1("\n".join([path, *file_versions(spark, path)]).encode()).hexdigest()[:16]


def apply_pending_batches(
    spark: SparkSession,
    name: str,
    base: DataFrame,
    updates: DataFrame,
    key: str,
    record_cols: list[str],
    source_id: str,
) -> DataFrame:
    """Bring the stored merged table ``name`` up to the last batch of ``updates``.

    Pending batches are merged in one pass: the winning version of each key
    is a maximum, so the result equals applying them one by one in batch
    order.
    """
    root = f"{table_location(spark, name)}/{source_id}"
    versions = committed_versions(spark, root)
    if versions:
        applied = versions[-1]
        state = spark.read.parquet(f"{root}/v={applied}")
    else:
        applied = 0
        state = changes.initial_state(base, key, record_cols)
    pending = updates.where(F.col("batch_id") > F.lit(applied))
    last = pending.agg(F.max("batch_id")).collect()[0][0]
    if last is not None:
        merged = (
            changes.merge_changes(state, pending, key, record_cols) if versions
            else changes.first_state(base, pending, key, record_cols)
        )
        merged.write.mode("overwrite").parquet(f"{root}/v={last}")
        state = spark.read.parquet(f"{root}/v={last}")
    return changes.visible(state, record_cols)


def upsert_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead table holding the latest version of every lead, deletions applied."""
    base = read_raw(spark, data_dir, "leads")
    updates = read_raw(spark, data_dir, "lead_updates")
    return apply_pending_batches(
        spark, "leads_current", base, updates, "lead_id", LEAD_FIELDS, _base_version(spark, data_dir, "leads")
    )


def upsert_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunity table holding the latest version of every deal, deletions applied."""
    base = read_raw(spark, data_dir, "opportunities")
    updates = read_raw(spark, data_dir, "opportunity_updates")
    return apply_pending_batches(
        spark, "opportunities_current", base, updates, "opportunity_id", OPPORTUNITY_FIELDS,
        _base_version(spark, data_dir, "opportunities"),
    )


def opportunity_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated stage periods of every opportunity, stored as a table."""
    history = changes.opportunity_stage_history(read_raw(spark, data_dir, "opportunity_updates"))
    return write_table(history, spark, "opportunity_stage_history")


def lead_conversion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads that became opportunities during the change-extract period."""
    return changes.lead_conversion_events(read_raw(spark, data_dir, "leads"), read_raw(spark, data_dir, "lead_updates"))


def stage_transitions_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage moves of opportunities per daily change batch."""
    return changes.stage_transitions_by_batch(
        read_raw(spark, data_dir, "opportunities"), read_raw(spark, data_dir, "opportunity_updates")
    )


def stage_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time deals spend in each CRM stage, from the change extracts."""
    return changes.stage_dwell_times(changes.opportunity_stage_history(read_raw(spark, data_dir, "opportunity_updates")))


def unit_economics_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the change extracts restate the monthly report: each headline figure before and after them."""
    raw = RawTables.load(spark, data_dir)
    before = replace(
        raw,
        leads=changes.visible(changes.initial_state(raw.leads, "lead_id", LEAD_FIELDS), LEAD_FIELDS),
        opportunities=changes.visible(
            changes.initial_state(raw.opportunities, "opportunity_id", OPPORTUNITY_FIELDS), OPPORTUNITY_FIELDS
        ),
    )
    after = replace(raw, leads=upsert_leads(spark, data_dir), opportunities=upsert_opportunities(spark, data_dir))
    # Measured on the export itself: in ``before`` every count would move whole rows again to remove repeats.
    hot_links = find_hot_keys(raw.leads, "converted_opportunity_id", 0.001, 1000)
    return trends.report_restatement(*[GtmModels(tables, hot_links=hot_links).unit_economics for tables in (before, after)])
