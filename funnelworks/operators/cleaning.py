"""Typing and cleaning of the raw CRM and finance exports.

Each function is one ``select`` over the raw table: narrow, row by row, no
shuffle.  Raw text columns are referenced before they are replaced, so rules
that look at the raw text (the channel of a lead) see the text and not the
parsed value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.parsing import (
    currency_amount,
    day_diff,
    flag_true,
    month_label,
    predicted_sales,
    present,
    repaired_date,
    wall_clock_timestamp,
)
from funnelworks.settings import DEFAULT_RULES, FunnelRules

LEAD_TIMESTAMPS = [
    "first_sales_call_date",
    "first_text_sent_date",
    "first_meeting_booked_date",
    "last_sales_call_date",
    "last_sales_activity_date",
    "last_sales_email_date",
]
LEAD_COUNTS = ["sales_call_count", "sales_text_count", "sales_email_count"]

OPPORTUNITY_TIMESTAMPS = ["created_date", "demo_time", "last_sales_call_date_time"]
OPPORTUNITY_DATES = ["demo_set_date", "close_date"]


def clean_leads(raw: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """One typed row per raw lead row, with channel, touches and speed-to-lead."""
    raw_form = F.col("form_submission_date")
    form_date = repaired_date(raw_form)
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in LEAD_COUNTS}
    first_call = wall_clock_timestamp("first_sales_call_date")
    return raw.select(
        F.col("lead_id"),
        form_date.alias("form_submission_date"),
        *[expr.alias(name) for name, expr in counts.items()],
        *[wall_clock_timestamp(c).alias(c) for c in LEAD_TIMESTAMPS],
        predicted_sales("predicted_sales_with_owner", rules).alias("predicted_sales_with_owner"),
        F.col("marketplaces_used"),
        F.col("online_ordering_used"),
        F.col("cuisine_types"),
        F.coalesce(F.col("location_count"), F.lit(0)).cast("bigint").alias("location_count"),
        flag_true("connected_with_decision_maker").alias("connected_with_decision_maker"),
        F.col("status").alias("lead_status"),
        F.col("converted_opportunity_id"),
        # The raw text decides the channel: an unreadable form date still
        # means the lead filled in the form.
        F.when(present(raw_form), F.lit("inbound")).otherwise(F.lit("outbound")).alias("inferred_channel"),
        (counts["sales_call_count"] + counts["sales_text_count"] + counts["sales_email_count"]).alias(
            "total_touches"
        ),
        day_diff(first_call, form_date).alias("days_to_first_contact"),
        present("converted_opportunity_id").alias("is_converted"),
    )


def stage_flags(stage: F.Column, rules: FunnelRules = DEFAULT_RULES) -> dict[str, F.Column]:
    """Closed-won, closed-lost and open flags; all NULL for a NULL stage."""
    return {
        "is_closed_won": stage == F.lit(rules.won_stage),
        "is_closed_lost": stage == F.lit(rules.lost_stage),
        "is_open": ~stage.isin(rules.won_stage, rules.lost_stage),
    }


def attributed_channel(label: F.Column, rules: FunnelRules = DEFAULT_RULES) -> F.Column:
    """Channel of a self-reported source label; exact match, else 'unknown'."""
    return (
        F.when(label.isin(*rules.inbound_labels), F.lit("inbound"))
        .when(label.isin(*rules.outbound_labels), F.lit("outbound"))
        .otherwise(F.lit("unknown"))
    )


def clean_opportunities(raw: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """One typed row per raw opportunity row, with stage flags and velocity."""
    created = wall_clock_timestamp("created_date")
    demo_time = wall_clock_timestamp("demo_time")
    close_date = repaired_date("close_date")
    flags = stage_flags(F.col("stage_name"), rules)
    return raw.select(
        F.col("opportunity_id"),
        F.col("stage_name"),
        F.col("lost_reason_c").alias("lost_reason"),
        F.col("closed_lost_notes_c").alias("closed_lost_notes"),
        F.col("business_issue_c").alias("business_issue"),
        F.col("how_did_you_hear_about_us_c").alias("how_did_you_hear_about_us"),
        created.alias("created_date"),
        flag_true("demo_held").alias("demo_held"),
        repaired_date("demo_set_date").alias("demo_set_date"),
        demo_time.alias("demo_time"),
        close_date.alias("close_date"),
        wall_clock_timestamp("last_sales_call_date_time").alias("last_sales_call_date_time"),
        F.col("account_id"),
        *[expr.alias(name) for name, expr in flags.items()],
        attributed_channel(F.col("how_did_you_hear_about_us_c"), rules).alias("attributed_channel"),
        day_diff(close_date, created).alias("days_to_close"),
        day_diff(demo_time, created).alias("days_to_demo"),
        F.trunc(created.cast("date"), "month").alias("created_month"),
    )


def clean_ad_spend(raw: DataFrame) -> DataFrame:
    """One row per advertising month: first day of the month and exact spend."""
    return raw.select(
        month_label("month", "advertising month label").alias("expense_month"),
        currency_amount("advertising").alias("advertising_spend"),
    )


def clean_team_costs(raw: DataFrame) -> DataFrame:
    """One row per salary month with outbound and inbound team cost."""
    return raw.select(
        month_label("month", "salary month label").alias("expense_month"),
        currency_amount("outbound_sales_team").alias("outbound_sales_team_cost"),
        currency_amount("inbound_sales_team").alias("inbound_sales_team_cost"),
    )


def clean_executive_costs(raw: DataFrame) -> DataFrame:
    """One row per month with the cost of the account executives."""
    return raw.select(
        month_label("month", "executive cost month label").alias("expense_month"),
        currency_amount("account_executive_team").alias("executive_team_cost"),
    )
