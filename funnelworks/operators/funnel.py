"""The lead-level funnel: each lead linked to its opportunity.

The join keeps every lead row (one row per matching opportunity row, or one
row with NULL opportunity columns) and derives the resolved channel, the
funnel stage and the estimated annual lifetime value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.operators.joins import skew_safe_left_join
from funnelworks.settings import DEFAULT_RULES, FunnelRules

LTV_TYPE = "decimal(19,4)"

FUNNEL_COLUMNS = [
    "lead_id", "form_submission_date", "lead_status", "inferred_channel",
    "predicted_sales_with_owner", "sales_call_count", "sales_text_count", "sales_email_count",
    "total_touches", "days_to_first_contact", "connected_with_decision_maker", "location_count",
    "cuisine_types", "marketplaces_used", "online_ordering_used", "is_converted",
    "first_sales_call_date", "last_sales_activity_date", "opportunity_id", "stage_name",
    "lost_reason", "closed_lost_notes", "business_issue", "how_did_you_hear_about_us",
    "opportunity_created_date", "demo_held", "demo_set_date", "demo_time", "close_date",
    "is_closed_won", "is_closed_lost", "is_open", "opp_attributed_channel", "days_to_close",
    "days_to_demo", "opportunity_created_month", "account_id", "resolved_channel",
    "funnel_stage", "estimated_annual_ltv",
]


def estimated_annual_ltv(prediction: F.Column, rules: FunnelRules = DEFAULT_RULES) -> F.Column:
    """Subscription over the horizon plus the take rate of predicted sales.

    Exact decimal arithmetic (6000 + 0.60 x prediction by default); NULL when
    there is no prediction.
    """
    base = F.lit(Decimal(rules.ltv_base))
    factor = F.lit(Decimal(rules.ltv_sales_factor))
    return (base + factor * prediction).cast(LTV_TYPE)


def resolved_channel() -> F.Column:
    """The opportunity's attribution unless unknown or absent, else the lead's."""
    return F.coalesce(
        F.nullif(F.col("opp_attributed_channel"), F.lit("unknown")), F.col("inferred_channel")
    )


def funnel_stage() -> F.Column:
    """First match wins; a NULL flag never matches."""
    won = F.coalesce(F.col("is_closed_won"), F.lit(False))
    lost = F.coalesce(F.col("is_closed_lost"), F.lit(False))
    is_open = F.coalesce(F.col("is_open"), F.lit(False))
    return (
        F.when(won, F.lit("5_closed_won"))
        .when(lost & F.col("demo_held"), F.lit("4_closed_lost_after_demo"))
        .when(lost, F.lit("3_closed_lost_no_demo"))
        .when(is_open | F.col("is_converted"), F.lit("2_open_opportunity"))
        .otherwise(F.lit("1_lead_only"))
    )


def lead_funnel(
    leads: DataFrame,
    opportunities: DataFrame,
    rules: FunnelRules = DEFAULT_RULES,
    *,
    salt_buckets: int = 32,
    hot_links: list | None = None,
) -> DataFrame:
    """Left join of cleaned leads to cleaned opportunities, with derivations.

    ``hot_links`` lists opportunity links known to be named by many leads;
    when absent they are measured on the data.
    """
    lead_side = leads.select(
        "lead_id", "form_submission_date", "lead_status", "inferred_channel",
        "predicted_sales_with_owner", "sales_call_count", "sales_text_count",
        "sales_email_count", "total_touches", "days_to_first_contact",
        "connected_with_decision_maker", "location_count", "cuisine_types",
        "marketplaces_used", "online_ordering_used", "is_converted",
        "first_sales_call_date", "last_sales_activity_date", "converted_opportunity_id",
    )
    opp_side = opportunities.select(
        "opportunity_id", "stage_name", "lost_reason", "closed_lost_notes", "business_issue",
        "how_did_you_hear_about_us",
        F.col("created_date").alias("opportunity_created_date"),
        "demo_held", "demo_set_date", "demo_time", "close_date", "is_closed_won",
        "is_closed_lost", "is_open",
        F.col("attributed_channel").alias("opp_attributed_channel"),
        "days_to_close", "days_to_demo",
        F.col("created_month").alias("opportunity_created_month"),
        "account_id",
    )
    joined = skew_safe_left_join(
        lead_side,
        opp_side,
        "converted_opportunity_id",
        "opportunity_id",
        salt_buckets=salt_buckets,
        hot_keys=hot_links,
        # Cheap columns that tell the rows of one hot link apart.
        salt_columns=["lead_id", "total_touches", "location_count", "cuisine_types", "marketplaces_used"],
    )
    return joined.select(
        *[c for c in FUNNEL_COLUMNS[:-3]],
        resolved_channel().alias("resolved_channel"),
        funnel_stage().alias("funnel_stage"),
        estimated_annual_ltv(F.col("predicted_sales_with_owner"), rules).alias("estimated_annual_ltv"),
    )
