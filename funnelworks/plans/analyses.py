"""Analysis jobs over the funnel models.

Each job loads the raw exports from ``data_dir``, builds only the models it
needs (lazily, as one Catalyst plan) and returns the analysis DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelworks.operators import (
    breakdowns,
    cleaning,
    distributions,
    economics,
    graph,
    lists,
    models,
    retention,
    selection,
    text,
    trends,
)
from funnelworks.plans.build import GtmModels
from funnelworks.sources.sinks import write_table
from funnelworks.sources.tables import read_raw


def _models(spark: SparkSession, data_dir: str) -> GtmModels:
    return GtmModels.load(spark, data_dir)


# --- lost deals -----------------------------------------------------------

def lost_reason_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost deals per exact reason and each reason's share of all lost deals."""
    return breakdowns.lost_reason_share(_models(spark, data_dir).clean_opportunities)


def lost_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost deals per channel and reason, ranked within the channel."""
    return economics.lost_reason_counts(_models(spark, data_dir).lead_funnel)


def lost_reason_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost deals per creation month, channel and reason with monthly share."""
    return breakdowns.lost_reason_by_month(_models(spark, data_dir).lead_funnel)


def lost_note_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent words of closed-lost notes per lost reason."""
    return text.lost_note_keywords(_models(spark, data_dir).clean_opportunities)


def funnel_leak_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue recoverable by holding half of the demos lost as 'No Demo Held'."""
    m = _models(spark, data_dir)
    return trends.funnel_leak_sizing(
        breakdowns.lost_reason_share(m.clean_opportunities), breakdowns.demo_kpis(m.lead_funnel)
    )


# --- demos ----------------------------------------------------------------

def demo_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demos set, held and won with show rate and won-per-held rate."""
    return breakdowns.demo_kpis(_models(spark, data_dir).lead_funnel)


def monthly_show_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show rate per month and channel of the unit-economics report."""
    return trends.monthly_show_rate(_models(spark, data_dir).unit_economics)


def show_rate_by_scheduling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show rate by days between setting a demo and the demo."""
    return breakdowns.show_rate_by_scheduling_delay(_models(spark, data_dir).lead_funnel)


def show_rate_by_follow_up_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show rate by number of sales touches the lead received."""
    return breakdowns.show_rate_by_follow_up_touches(_models(spark, data_dir).lead_funnel)


def show_rate_by_month_and_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show rate per month by number of sales touches, to see whether follow-up pays off over time."""
    return breakdowns.show_rate_by_month_and_touches(_models(spark, data_dir).lead_funnel)


def same_day_demo_show_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show rate of demos on the booking day against later demos."""
    return breakdowns.same_day_demo_show_rate(_models(spark, data_dir).lead_funnel)


# --- lead and deal breakdowns ---------------------------------------------

def lead_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of leads per inferred channel."""
    return breakdowns.lead_channel_mix(_models(spark, data_dir).clean_leads)


def inbound_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion and win rates by form-submission month."""
    return breakdowns.inbound_cohort_conversion(_models(spark, data_dir).lead_funnel)


def speed_to_lead_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound conversion by days from form to first call."""
    return breakdowns.speed_to_lead_conversion(_models(spark, data_dir).lead_funnel)


def decision_maker_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rates per channel by whether the decision maker was reached."""
    return breakdowns.decision_maker_win_rates(_models(spark, data_dir).lead_funnel)


def prediction_band_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rates by band of predicted monthly online sales."""
    return breakdowns.prediction_band_win_rates(_models(spark, data_dir).lead_funnel)


def location_count_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rates by number of restaurant locations."""
    return breakdowns.location_count_win_rates(_models(spark, data_dir).lead_funnel)


def funnel_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead rows, leads and deals per channel and funnel stage."""
    return breakdowns.funnel_stage_counts(_models(spark, data_dir).lead_funnel)


def channel_attribution_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred against self-reported channel of linked opportunities."""
    return breakdowns.channel_attribution_agreement(_models(spark, data_dir).lead_funnel)


def attribution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of opportunity rows without a self-reported source."""
    return breakdowns.attribution_coverage(_models(spark, data_dir).clean_opportunities)


def lead_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads and conversion per raw CRM status."""
    return breakdowns.lead_status_breakdown(_models(spark, data_dir).clean_leads)


def business_issue_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rates by the business problem recorded on the deal."""
    return breakdowns.business_issue_win_rates(_models(spark, data_dir).clean_opportunities)


def account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel rolled up to restaurant accounts."""
    return breakdowns.account_rollup(_models(spark, data_dir).lead_funnel)


def open_deal_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open deals by age at 2024-12-31 per channel."""
    return breakdowns.open_deal_aging(_models(spark, data_dir).lead_funnel)


# --- distributions --------------------------------------------------------

def touches_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of sales touches per channel and funnel stage."""
    return distributions.touches_by_stage(_models(spark, data_dir).lead_funnel)


def deal_velocity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles of days to close of won deals per channel."""
    return distributions.deal_velocity_percentiles(_models(spark, data_dir).lead_funnel)


def closed_deals_by_close_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses and won value per close month and channel."""
    return distributions.closed_deals_by_close_month(_models(spark, data_dir).lead_funnel)


def approx_days_to_close_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of days to close per channel."""
    return distributions.approx_days_to_close_quantiles(_models(spark, data_dir).lead_funnel)


def approx_distinct_leads_by_month_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct leads and deals per creation month and channel."""
    return distributions.approx_distinct_leads_by_month_channel(_models(spark, data_dir).lead_funnel)


# --- costs and trends -----------------------------------------------------

def cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per channel and component with subtotals and a grand total."""
    return trends.cost_breakdown(_models(spark, data_dir).monthly_channel_costs)


def channel_ltv_cac_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels ranked by all-period LTV-to-CAC."""
    return trends.channel_ltv_cac_rank(_models(spark, data_dir).channel_performance)


def cac_payback_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of won revenue needed to pay back the acquisition cost."""
    return trends.cac_payback_months(_models(spark, data_dir).channel_performance)


def growth_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and value of two- and threefold wins per channel."""
    return trends.growth_scenarios(_models(spark, data_dir).channel_performance)


def ad_spend_vs_inbound_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ad spend against inbound wins, with prior-month change."""
    m = _models(spark, data_dir)
    return trends.ad_spend_vs_inbound_wins(m.clean_ad_spend, m.unit_economics)


def inbound_spend_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-log least-squares fit of inbound wins on ad spend."""
    m = _models(spark, data_dir)
    return trends.inbound_spend_response_fit(trends.ad_spend_vs_inbound_wins(m.clean_ad_spend, m.unit_economics))


def rolling_3mo_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month rolling CAC per channel."""
    return trends.rolling_3mo_cac(_models(spark, data_dir).unit_economics)


def cumulative_wins_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running wins, won value and cost per channel."""
    return trends.cumulative_wins_by_channel(_models(spark, data_dir).unit_economics)


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month growth of leads, deals and wins per channel."""
    return trends.month_over_month_growth(_models(spark, data_dir).unit_economics)


# --- lists, samples, prospects --------------------------------------------

def lead_list_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of the list-as-text lead columns."""
    return lists.lead_list_values(_models(spark, data_dir).clean_leads)


def cuisine_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion and win rates of leads by listed cuisine."""
    m = _models(spark, data_dir)
    return lists.listed_value_win_rates(m.clean_leads, m.lead_funnel, "cuisine_types", "cuisine")


def marketplace_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion and win rates of leads by delivery marketplace used."""
    m = _models(spark, data_dir)
    return lists.listed_value_win_rates(m.clean_leads, m.lead_funnel, "marketplaces_used", "marketplace")


def ordering_tool_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of leads using each online ordering tool, per channel."""
    return lists.ordering_tool_adoption(_models(spark, data_dir).clean_leads)


def stratified_lead_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible one-percent sample of lead ids, stratified by channel."""
    return selection.stratified_lead_sample(_models(spark, data_dir).clean_leads)


def high_value_outbound_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 unconverted outbound leads by predicted online sales."""
    return selection.high_value_outbound_prospects(_models(spark, data_dir).clean_leads)


# --- speed to lead, open deals, customers ---------------------------------

def lead_response_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound leads called within 1, 4 and 24 hours of their form, and how they convert."""
    return breakdowns.lead_response_sla(
        _models(spark, data_dir).clean_leads, read_raw(spark, data_dir, "form_submissions")
    )


def open_deal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win probability and expected annual value of each open deal."""
    return trends.open_deal_forecast(_models(spark, data_dir).lead_funnel)


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers still subscribed after each month, per start month and channel."""
    return retention.customer_retention_cohorts(
        _models(spark, data_dir).lead_funnel, read_raw(spark, data_dir, "subscriptions")
    )


def multi_year_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value of a customer per channel over one to five years, from observed churn."""
    return retention.multi_year_ltv(_models(spark, data_dir).lead_funnel, read_raw(spark, data_dir, "subscriptions"))


def fully_loaded_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly CAC per channel with the account executives' cost included."""
    executives = cleaning.clean_executive_costs(read_raw(spark, data_dir, "account_executive_costs"))
    return trends.fully_loaded_cac(_models(spark, data_dir).unit_economics, executives)


# --- models ---------------------------------------------------------------

def lead_scoring_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every lead becoming a won customer."""
    m = _models(spark, data_dir)
    return models.lead_scoring_model(m.clean_leads, m.lead_funnel, lambda rows: write_table(rows, spark, "lead_features"))


def demo_show_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each scheduled demo is held."""
    return models.demo_show_model(_models(spark, data_dir).lead_funnel)


def impute_lost_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard lost reason predicted for every lost deal."""
    return models.impute_lost_reasons(_models(spark, data_dir).clean_opportunities)


def lead_account_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads grouped transitively through shared deals and accounts."""
    m = _models(spark, data_dir)
    return graph.lead_account_components(m.clean_leads, m.clean_opportunities)


def budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best split of a monthly growth budget between inbound ads and outbound selling."""
    m = _models(spark, data_dir)
    fit = trends.inbound_spend_response_fit(trends.ad_spend_vs_inbound_wins(m.clean_ad_spend, m.unit_economics))
    return trends.budget_allocation(fit, m.channel_performance, m.monthly_channel_costs)
