"""Jobs on how deals, customers and leads develop, and on how sure the reports are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelworks.operators import changes, distributions, matching, outcomes, patterns, reconcile, retention, segments
from funnelworks.plans.build import GtmModels
from funnelworks.sources.sinks import write_table
from funnelworks.sources.tables import read_raw


def time_to_close_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals won, lost and still open after each number of days, per channel."""
    return outcomes.time_to_close_curves(GtmModels.load(spark, data_dir).lead_funnel)


def ltv_cac_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds of each channel's LTV-to-CAC ratio and its chance to be the best."""
    m = GtmModels.load(spark, data_dir)
    return outcomes.ltv_cac_confidence(m.report_funnel, m.channel_performance)


def deal_flow_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods between the days on which the flow of new deals changed course."""
    return segments.deal_flow_breaks(GtmModels.load(spark, data_dir).lead_funnel)


def recurring_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed subscription revenue in each month, per channel."""
    return retention.recurring_revenue_bridge(
        GtmModels.load(spark, data_dir).lead_funnel, read_raw(spark, data_dir, "subscriptions")
    )


def cohort_cash_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each month's sales and marketing money has come back."""
    m = GtmModels.load(spark, data_dir)
    cohorts = retention.customer_retention_cohorts(m.lead_funnel, read_raw(spark, data_dir, "subscriptions"))
    return retention.cohort_cash_payback(cohorts, m.monthly_channel_costs)


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, deals, forms and subscriptions that another export lacks."""
    tables = ("leads", "opportunities", "form_submissions", "subscriptions")
    return reconcile.reconcile_exports(*[read_raw(spark, data_dir, t) for t in tables])


def lead_state_at_stage_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage moves with the leads as they were at that moment."""
    history = changes.opportunity_stage_history(read_raw(spark, data_dir, "opportunity_updates"))
    return changes.lead_state_at_stage_moves(
        read_raw(spark, data_dir, "leads"), read_raw(spark, data_dir, "lead_updates"), history
    )


def winning_stage_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common stage sequences and how often they end in a win."""
    return patterns.winning_stage_paths(changes.opportunity_stage_history(read_raw(spark, data_dir, "opportunity_updates")))


def ideal_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of lead traits and how often such leads become customers."""
    m = GtmModels.load(spark, data_dir)
    return patterns.ideal_customer_profiles(m.clean_leads, m.lead_funnel)


def leads_worked_over_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different leads worked in any span of months, from one stored sketch per month and channel."""
    sketches = distributions.monthly_lead_sketches(GtmModels.load(spark, data_dir).clean_leads)
    return distributions.leads_worked_over_months(write_table(sketches, spark, "monthly_lead_sketches"))


def follow_up_effect_on_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every demo with its chance of follow-up and its match; the effect per channel is stored as a report."""
    rows = write_table(matching.demos(GtmModels.load(spark, data_dir).lead_funnel, touches=3), spark, "demos_for_matching")
    scored = rows.withColumn("score", matching.follow_up_score(rows))
    matched = write_table(matching.match_follow_ups(scored), spark, "follow_up_matches")
    write_table(matching.follow_up_effect(matched), spark, "follow_up_effect", ["resolved_channel"], small=True)
    return matched
