"""Data-quality jobs: key audits, dirty-value findings and the key tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelworks.operators import audits, repair
from funnelworks.plans.build import GtmModels
from funnelworks.sources.sinks import write_table
from funnelworks.sources.tables import read_raw


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lead and opportunity keys that occur on more than one row."""
    return audits.audit_unique_keys(read_raw(spark, data_dir, "leads"), read_raw(spark, data_dir, "opportunities"))


def audit_not_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lead rows with a NULL key."""
    return audits.audit_not_null_keys(read_raw(spark, data_dir, "leads"))


def validate_raw_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lead values that cleaning would turn into NULL, and key problems."""
    return audits.validate_raw_leads(read_raw(spark, data_dir, "leads"))


def validate_raw_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw opportunity values cleaning would lose or misread, and key problems."""
    return audits.validate_raw_opportunities(read_raw(spark, data_dir, "opportunities"))


def validate_cost_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, signed or oddly formatted amounts and unmatched months."""
    return audits.validate_cost_exports(
        read_raw(spark, data_dir, "advertising"), read_raw(spark, data_dir, "expenses_salary_and_commissions")
    )


def key_test_relations(models: GtmModels) -> list:
    return [
        ("leads", models.raw.leads, "lead_id"),
        ("clean_leads", models.clean_leads, "lead_id"),
        ("lead_funnel", models.report_funnel, "lead_id"),
        ("opportunities", models.raw.opportunities, "opportunity_id"),
        ("clean_opportunities", models.clean_opportunities, "opportunity_id"),
        ("clean_ad_spend", models.clean_ad_spend, "expense_month"),
        ("clean_team_costs", models.clean_team_costs, "expense_month"),
    ]


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen declared unique and not-null key tests with failure counts."""
    return audits.run_data_tests(key_test_relations(GtmModels.load(spark, data_dir)))


def repair_export_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both exports with one current row per key; count the rows removed per key and reason.

    The removed rows go to ``leads_quarantine`` and
    ``opportunities_quarantine``, repeats once with their number.  Fails if a
    repaired key is missing or not unique.
    """
    exports = [
        ("leads", "lead_id", repair.lead_currency()),
        ("opportunities", "opportunity_id", repair.opportunity_currency()),
    ]
    repaired, counts = [], []
    for table, key, currency in exports:
        keep = lambda rows, table=table: write_table(rows, spark, f"{table}_distinct_rows")
        keys = repair.KeyRepair(repair.count_rows(read_raw(spark, data_dir, table), key), key, currency, keep)
        repaired.append((table, write_table(keys.repaired, spark, f"{table}_repaired"), key))
        removed = write_table(keys.removed, spark, f"{table}_quarantine")
        counts.append(repair.removal_counts(removed, table, key))
    failing = audits.run_data_tests(repaired).where("status = 'fail'").collect()
    if failing:
        raise ValueError(f"keys still broken after the repair: {failing}")
    return counts[0].unionByName(counts[1])
