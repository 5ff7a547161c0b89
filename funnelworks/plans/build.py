"""Lazy construction of the eight funnel models from the raw exports.

``GtmModels`` wires the models together once per job, so a job that needs the
funnel and the costs builds each plan a single time and Catalyst sees one
query: views and intermediate steps are inlined, filters and column pruning
reach the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from funnelworks.operators import cleaning, costs, economics, funnel
from funnelworks.settings import DEFAULT_RULES, FunnelRules
from funnelworks.sources.tables import RawTables


class GtmModels:
    """The cleaned, intermediate and report relations of one data set."""

    def __init__(self, raw: RawTables, rules: FunnelRules = DEFAULT_RULES, hot_links: list | None = None):
        self.raw = raw
        self.rules = rules
        self.hot_links = hot_links

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, rules: FunnelRules = DEFAULT_RULES) -> "GtmModels":
        return cls(RawTables.load(spark, data_dir), rules)

    @cached_property
    def clean_leads(self) -> DataFrame:
        return cleaning.clean_leads(self.raw.leads, self.rules)

    @cached_property
    def clean_opportunities(self) -> DataFrame:
        return cleaning.clean_opportunities(self.raw.opportunities, self.rules)

    @cached_property
    def clean_ad_spend(self) -> DataFrame:
        return cleaning.clean_ad_spend(self.raw.advertising)

    @cached_property
    def clean_team_costs(self) -> DataFrame:
        return cleaning.clean_team_costs(self.raw.team_costs)

    @cached_property
    def lead_funnel(self) -> DataFrame:
        return funnel.lead_funnel(self.clean_leads, self.clean_opportunities, self.rules, hot_links=self.hot_links)

    @cached_property
    def report_funnel(self) -> DataFrame:
        """The funnel columns that the reports read."""
        return self.lead_funnel.select(*economics.REPORT_COLUMNS)

    def keep_funnel(self) -> DataFrame:
        """Persist the reports' part of the funnel, so that jobs making both build it once.

        Memory first, spilling to disk; a lost executor's blocks are rebuilt
        from lineage, so the job survives it.  Call before deriving reports.
        """
        return self.report_funnel.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def monthly_channel_costs(self) -> DataFrame:
        return costs.monthly_channel_costs(self.clean_ad_spend, self.clean_team_costs)

    @cached_property
    def unit_economics(self) -> DataFrame:
        return economics.unit_economics(self.report_funnel, self.monthly_channel_costs)

    @cached_property
    def channel_performance(self) -> DataFrame:
        return economics.channel_performance(self.report_funnel, self.monthly_channel_costs)
