"""Streaming jobs reading change-extract files from a landing folder.

Each job takes the folder holding the raw base tables and a landing folder
where change files arrive (one or more files per extract run, with the
columns of the change extract).  State and checkpoints live under the shared
table folder, named after the job and its inputs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from funnelworks.sources.schemas import LEAD_FIELDS, LEAD_UPDATES, OPPORTUNITY_FIELDS, OPPORTUNITY_UPDATES
from funnelworks.sources.sinks import table_location
from funnelworks.sources.tables import RawTables, read_raw
from funnelworks.streaming.demos import run_daily_demo_outcomes
from funnelworks.streaming.economics import run_unit_economics_stream
from funnelworks.streaming.intake import run_intake
from funnelworks.streaming.upserts import merge_stream, read_changes


def stream_root(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder of a job's state and checkpoint, next to the stored tables."""
    digest = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:16]
    return table_location(spark, f"streams/{job}/{digest}")


def stream_lead_upserts(spark: SparkSession, data_dir: str, landing_dir: str) -> DataFrame:
    root = stream_root(spark, "lead_upserts", data_dir, landing_dir)
    return merge_stream(
        spark, read_raw(spark, data_dir, "leads"), read_changes(spark, landing_dir, LEAD_UPDATES),
        "lead_id", LEAD_FIELDS, f"{root}/state", f"{root}/checkpoint",
    )


def stream_opportunity_upserts(spark: SparkSession, data_dir: str, landing_dir: str) -> DataFrame:
    root = stream_root(spark, "opportunity_upserts", data_dir, landing_dir)
    return merge_stream(
        spark, read_raw(spark, data_dir, "opportunities"),
        read_changes(spark, landing_dir, OPPORTUNITY_UPDATES),
        "opportunity_id", OPPORTUNITY_FIELDS, f"{root}/state", f"{root}/checkpoint",
    )


def stream_lead_intake(spark: SparkSession, data_dir: str, landing_dir: str) -> DataFrame:
    root = stream_root(spark, "lead_intake", data_dir, landing_dir)
    return run_intake(
        spark, read_raw(spark, data_dir, "leads"), read_changes(spark, landing_dir, LEAD_UPDATES),
        f"{root}/state", f"{root}/checkpoint",
    )


def stream_daily_demo_outcomes(spark: SparkSession, landing_dir: str) -> DataFrame:
    root = stream_root(spark, "daily_demo_outcomes", landing_dir)
    return run_daily_demo_outcomes(
        spark, read_changes(spark, landing_dir, OPPORTUNITY_UPDATES), f"{root}/state", f"{root}/checkpoint"
    )


def stream_unit_economics(spark: SparkSession, data_dir: str, lead_landing: str,
                          opportunity_landing: str, files_per_batch: int = 8) -> DataFrame:
    """Unit economics kept current; a backlog is caught up ``files_per_batch`` extracts of each kind at a time."""
    root = stream_root(spark, "monthly_report", data_dir, lead_landing, opportunity_landing)
    roots = {
        "leads": f"{root}/leads",
        "opportunities": f"{root}/opportunities",
        "checkpoint": f"{root}/checkpoint",
        "report": f"{root}/report",
    }
    return run_unit_economics_stream(
        spark, RawTables.load(spark, data_dir),
        read_changes(spark, lead_landing, LEAD_UPDATES, files_per_batch),
        read_changes(spark, opportunity_landing, OPPORTUNITY_UPDATES, files_per_batch),
        roots,
    )
