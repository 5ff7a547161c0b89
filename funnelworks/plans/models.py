"""Jobs that build the funnel models from a folder of raw exports.

The six cleaned and intermediate relations are published by name for SQL;
the two reports are stored as whole tables, replacing earlier versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelworks.operators.economics import CHANNEL_PERFORMANCE_KEYS, UNIT_ECONOMICS_KEYS
from funnelworks.plans.build import GtmModels
from funnelworks.sources.sinks import publish, write_table


def clean_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lead rows with channel, touches, speed-to-lead and conversion flag."""
    return publish(GtmModels.load(spark, data_dir).clean_leads, "clean_leads")


def clean_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed opportunity rows with stage flags, channel, velocity and month."""
    return publish(GtmModels.load(spark, data_dir).clean_opportunities, "clean_opportunities")


def clean_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per advertising month."""
    return publish(GtmModels.load(spark, data_dir).clean_ad_spend, "clean_ad_spend")


def clean_team_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per salary month."""
    return publish(GtmModels.load(spark, data_dir).clean_team_costs, "clean_team_costs")


def lead_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead linked to its opportunity with channel, stage and LTV."""
    return publish(GtmModels.load(spark, data_dir).lead_funnel, "lead_funnel")


def monthly_channel_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cost row per month and channel."""
    return publish(GtmModels.load(spark, data_dir).monthly_channel_costs, "monthly_channel_costs")


def unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly unit economics per channel, stored as a whole table."""
    report = GtmModels.load(spark, data_dir).unit_economics
    return write_table(report, spark, "unit_economics", UNIT_ECONOMICS_KEYS, small=True)


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-period channel performance, stored as a whole table."""
    report = GtmModels.load(spark, data_dir).channel_performance
    return write_table(report, spark, "channel_performance", CHANNEL_PERFORMANCE_KEYS, small=True)
