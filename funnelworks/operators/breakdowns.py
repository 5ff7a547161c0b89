"""Conversion, win and show rates broken down by a lead or deal attribute.

Every breakdown is one aggregation over the funnel (or a cleaned table) with
exact distinct counts; shares of a total come from grouping sets computed in
the same pass, so no second scan and no join to a global figure is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.parsing import present
from funnelworks.functions.ratios import percent
from funnelworks.operators.metrics import distinct_ids, won_ltv_mean

WON_STAGE_LABEL = "5_closed_won"


def win_rate_breakdown(funnel: DataFrame, keys: list[Column]) -> DataFrame:
    """Leads, conversions, wins, losses, win rate and mean won LTV per group."""
    agg = funnel.groupBy(*keys).agg(
        distinct_ids("lead_id").alias("leads"),
        distinct_ids("lead_id", "is_converted").alias("converted"),
        distinct_ids("opportunity_id", "is_closed_won").alias("closed_won"),
        distinct_ids("opportunity_id", "is_closed_lost").alias("closed_lost"),
        won_ltv_mean().alias("avg_won_ltv"),
    )
    counts = [c for c in agg.columns if c != "avg_won_ltv"]
    return agg.select(
        *counts,
        percent(F.col("closed_won"), F.col("closed_won") + F.col("closed_lost")).alias("win_rate_pct"),
        "avg_won_ltv",
    )


def decision_maker_win_rates(funnel: DataFrame) -> DataFrame:
    return win_rate_breakdown(funnel, [F.col("resolved_channel"), F.col("connected_with_decision_maker")])


def prediction_band(value: Column) -> Column:
    """'none', '<5000', '5000-14999.99', '15000-29999.99', '30000-99999.99', '100000+'."""
    return (
        F.when(value.isNull(), F.lit("none"))
        .when(value >= F.lit(100000), F.lit("100000+"))
        .when(value >= F.lit(30000), F.lit("30000-99999.99"))
        .when(value >= F.lit(15000), F.lit("15000-29999.99"))
        .when(value >= F.lit(5000), F.lit("5000-14999.99"))
        .otherwise(F.lit("<5000"))
    )


def prediction_band_win_rates(funnel: DataFrame) -> DataFrame:
    return win_rate_breakdown(funnel, [prediction_band(F.col("predicted_sales_with_owner")).alias("prediction_band")])


def location_band(value: Column) -> Column:
    """'0', '1', '2-4', '5-19' or '20+' restaurant sites."""
    return (
        F.when(value >= F.lit(20), F.lit("20+"))
        .when(value >= F.lit(5), F.lit("5-19"))
        .when(value >= F.lit(2), F.lit("2-4"))
        .when(value >= F.lit(1), F.lit("1"))
        .otherwise(F.lit("0"))
    )


def location_count_win_rates(funnel: DataFrame) -> DataFrame:
    return win_rate_breakdown(funnel, [location_band(F.col("location_count")).alias("location_band")])


def lead_rate_breakdown(funnel: DataFrame, keys: list[Column]) -> DataFrame:
    """Leads, converted and won leads with conversion and win percentages."""
    agg = funnel.groupBy(*keys).agg(
        distinct_ids("lead_id").alias("leads"),
        distinct_ids("lead_id", "is_converted").alias("converted"),
        distinct_ids("lead_id", f"funnel_stage = '{WON_STAGE_LABEL}'").alias("won"),
    )
    return agg.withColumn("conversion_pct", percent(F.col("converted"), F.col("leads"))).withColumn(
        "win_pct", percent(F.col("won"), F.col("leads"))
    )


def inbound_cohort_conversion(funnel: DataFrame) -> DataFrame:
    """Leads by month of their (readable) form date."""
    dated = funnel.where(F.col("form_submission_date").isNotNull())
    return lead_rate_breakdown(dated, [F.trunc("form_submission_date", "month").alias("form_month")])


def contact_bucket(days: Column) -> Column:
    """'unknown', '<0', '0', '1', '2-3', '4-7' or '8+' days to first contact."""
    return (
        F.when(days.isNull(), F.lit("unknown"))
        .when(days < 0, F.lit("<0"))
        .when(days == 0, F.lit("0"))
        .when(days == 1, F.lit("1"))
        .when(days <= 3, F.lit("2-3"))
        .when(days <= 7, F.lit("4-7"))
        .otherwise(F.lit("8+"))
    )


def speed_to_lead_conversion(funnel: DataFrame) -> DataFrame:
    inbound = funnel.where(F.col("inferred_channel") == F.lit("inbound"))
    return lead_rate_breakdown(inbound, [contact_bucket(F.col("days_to_first_contact")).alias("contact_bucket")])


def show_rate_breakdown(demos: DataFrame, keys: list[Column]) -> DataFrame:
    """Demos set (distinct opportunities), held, and show rate per group."""
    agg = demos.groupBy(*keys).agg(
        distinct_ids("opportunity_id").alias("demos_set"),
        distinct_ids("opportunity_id", "demo_held").alias("demos_held"),
    )
    return agg.withColumn("show_rate_pct", percent(F.col("demos_held"), F.col("demos_set")))


def delay_bucket(set_date: Column, demo_time: Column) -> Column:
    """Days from setting the demo to the demo: 'unscheduled', '<0', '0', '1',
    '2-3', '4-7', '8-14' or '15+'."""
    delay = F.datediff(demo_time.cast("date"), set_date)
    return (
        F.when(demo_time.isNull(), F.lit("unscheduled"))
        .when(delay < 0, F.lit("<0"))
        .when(delay == 0, F.lit("0"))
        .when(delay == 1, F.lit("1"))
        .when(delay <= 3, F.lit("2-3"))
        .when(delay <= 7, F.lit("4-7"))
        .when(delay <= 14, F.lit("8-14"))
        .otherwise(F.lit("15+"))
    )


def show_rate_by_scheduling_delay(funnel: DataFrame) -> DataFrame:
    demos = funnel.where(F.col("demo_set_date").isNotNull())
    return show_rate_breakdown(
        demos, [F.col("resolved_channel"), delay_bucket(F.col("demo_set_date"), F.col("demo_time")).alias("delay_bucket")]
    )


def touch_bucket(touches: Column) -> Column:
    """'0', '1-2', '3-5', '6-10', '11-25' or '26+' sales touches."""
    return (
        F.when(touches <= 0, F.lit("0"))
        .when(touches <= 2, F.lit("1-2"))
        .when(touches <= 5, F.lit("3-5"))
        .when(touches <= 10, F.lit("6-10"))
        .when(touches <= 25, F.lit("11-25"))
        .otherwise(F.lit("26+"))
    )


def show_rate_by_follow_up_touches(funnel: DataFrame) -> DataFrame:
    demos = funnel.where(F.col("demo_set_date").isNotNull())
    return show_rate_breakdown(demos, [F.col("resolved_channel"), touch_bucket(F.col("total_touches")).alias("touch_bucket")])


def same_day_demo_show_rate(funnel: DataFrame) -> DataFrame:
    demos = funnel.where(F.col("demo_set_date").isNotNull() & F.col("demo_time").isNotNull())
    same_day = F.col("demo_time").cast("date") == F.col("demo_set_date")
    return show_rate_breakdown(demos, [F.col("resolved_channel"), same_day.alias("same_day")])


def demo_kpis(funnel: DataFrame) -> DataFrame:
    """One row of headline demo metrics over all funnel rows."""
    agg = funnel.agg(
        distinct_ids("opportunity_id", "demo_set_date IS NOT NULL").alias("demos_set"),
        distinct_ids("opportunity_id", "demo_held").alias("demos_held"),
        distinct_ids("opportunity_id", "is_closed_won").alias("closed_won"),
        won_ltv_mean().alias("avg_won_ltv"),
    )
    return agg.select(
        "demos_set",
        "demos_held",
        "closed_won",
        percent(F.col("demos_held"), F.col("demos_set")).alias("show_rate_pct"),
        percent(F.col("closed_won"), F.col("demos_held")).alias("won_per_held_pct"),
        "avg_won_ltv",
    )


def with_total_share(agg: DataFrame, level: Column, value: str, out: str, partition: list[str]) -> DataFrame:
    """Turn a grouping-sets result into detail rows carrying value / total.

    ``level`` is true on the detail rows; the other rows are the totals of
    their ``partition`` and are dropped after their value is spread.
    """
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    total = F.max(F.when(~level, F.col(value))).over(w)
    return agg.withColumn(out, percent(F.col(value), total)).where(level)


def lost_reason_share(opportunities: DataFrame) -> DataFrame:
    """Distinct lost opportunities per exact reason text and share of all lost."""
    lost = opportunities.where(F.col("is_closed_lost"))
    agg = lost.rollup("lost_reason").agg(
        F.count_distinct("opportunity_id").alias("lost_count"), F.grouping_id().alias("_g")
    )
    return with_total_share(agg, F.col("_g") == 0, "lost_count", "share_pct", []).select(
        "lost_reason", "lost_count", "share_pct"
    )


def lead_channel_mix(leads: DataFrame) -> DataFrame:
    agg = leads.rollup("inferred_channel").agg(
        F.count_distinct("lead_id").alias("leads"), F.grouping_id().alias("_g")
    )
    return with_total_share(agg, F.col("_g") == 0, "leads", "share_pct", []).select(
        "inferred_channel", "leads", "share_pct"
    )


def lost_reason_by_month(funnel: DataFrame) -> DataFrame:
    lost = funnel.where(
        F.col("is_closed_lost") & present("lost_reason") & F.col("opportunity_created_month").isNotNull()
    ).select(F.col("opportunity_created_month").alias("month"), "resolved_channel", "lost_reason", "opportunity_id")
    grouped = lost.groupingSets(
        [["month", "resolved_channel", "lost_reason"], ["month", "resolved_channel"]],
        "month", "resolved_channel", "lost_reason",
    ).agg(F.count_distinct("opportunity_id").alias("lost_count"), F.grouping_id().alias("_g"))
    return with_total_share(
        grouped, F.col("_g") == 0, "lost_count", "month_share_pct", ["month", "resolved_channel"]
    ).select("month", "resolved_channel", "lost_reason", "lost_count", "month_share_pct")


def funnel_stage_counts(funnel: DataFrame) -> DataFrame:
    agg = funnel.groupBy("resolved_channel", "funnel_stage").agg(
        F.count(F.lit(1)).alias("lead_rows"),
        distinct_ids("lead_id").alias("leads"),
        distinct_ids("opportunity_id").alias("opportunities"),
    )
    per_channel = F.sum("lead_rows").over(Window.partitionBy("resolved_channel"))
    return agg.withColumn("stage_share_pct", percent(F.col("lead_rows"), per_channel))


def channel_attribution_agreement(funnel: DataFrame) -> DataFrame:
    linked = funnel.where(F.col("opportunity_id").isNotNull())
    grouped = linked.groupingSets(
        [["inferred_channel", "opp_attributed_channel"], ["opp_attributed_channel"]],
        "inferred_channel", "opp_attributed_channel",
    ).agg(
        F.count_distinct("opportunity_id").alias("opportunities"),
        F.count(F.lit(1)).alias("lead_rows"),
        F.grouping_id().alias("_g"),
    )
    shared = with_total_share(
        grouped, F.col("_g") == 0, "opportunities", "share_pct", ["opp_attributed_channel"]
    )
    agrees = F.when(F.col("opp_attributed_channel") == F.lit("unknown"), F.lit(None).cast("boolean")).otherwise(
        F.col("inferred_channel") == F.col("opp_attributed_channel")
    )
    return shared.select(
        "inferred_channel", "opp_attributed_channel", "opportunities", "lead_rows",
        agrees.alias("agrees"), "share_pct",
    )


def attribution_coverage(opportunities: DataFrame) -> DataFrame:
    source = F.col("how_did_you_hear_about_us")
    agg = opportunities.agg(
        F.count(F.lit(1)).alias("opportunity_rows"),
        F.count_if(~present(source)).alias("unattributed_rows"),
        F.count_if(F.col("attributed_channel") == F.lit("unknown")).alias("unknown_channel_rows"),
    )
    return agg.select(
        "opportunity_rows", "unattributed_rows", "unknown_channel_rows",
        percent(F.col("unattributed_rows"), F.col("opportunity_rows")).alias("unattributed_pct"),
        percent(F.col("unknown_channel_rows"), F.col("opportunity_rows")).alias("unknown_channel_pct"),
    )


def lead_status_breakdown(leads: DataFrame) -> DataFrame:
    agg = leads.groupBy("lead_status").agg(
        distinct_ids("lead_id").alias("leads"),
        distinct_ids("lead_id", "is_converted").alias("converted_leads"),
    )
    return agg.withColumn("conversion_pct", percent(F.col("converted_leads"), F.col("leads")))


def business_issue_win_rates(opportunities: DataFrame) -> DataFrame:
    agg = opportunities.groupBy("business_issue").agg(
        distinct_ids("opportunity_id").alias("opportunities"),
        distinct_ids("opportunity_id", "is_closed_won").alias("closed_won"),
        distinct_ids("opportunity_id", "is_closed_lost").alias("closed_lost"),
    )
    return agg.withColumn(
        "win_rate_pct", percent(F.col("closed_won"), F.col("closed_won") + F.col("closed_lost"))
    )


def account_rollup(funnel: DataFrame) -> DataFrame:
    """Deals, wins, losses, leads, won value and activity span per account."""
    with_account = funnel.where(present("account_id"))
    return with_account.groupBy("account_id").agg(
        distinct_ids("opportunity_id").alias("opportunities"),
        distinct_ids("opportunity_id", "is_closed_won").alias("closed_won"),
        distinct_ids("opportunity_id", "is_closed_lost").alias("closed_lost"),
        distinct_ids("lead_id").alias("leads"),
        F.sum(F.when(F.col("is_closed_won"), F.col("estimated_annual_ltv"))).alias("won_annual_ltv"),
        F.min("opportunity_created_date").alias("first_created"),
        F.max("close_date").alias("last_close"),
    )


def open_deal_aging(funnel: DataFrame, as_of: str = "2024-12-31") -> DataFrame:
    """Open deals per channel by age at ``as_of`` (days since creation)."""
    open_deals = funnel.where(F.col("is_open"))
    created = F.col("opportunity_created_date")
    age = F.datediff(F.lit(as_of).cast("date"), created.cast("date"))
    bucket = (
        F.when(created.isNull(), F.lit("unknown"))
        .when(age < 0, F.lit("future"))
        .when(age <= 30, F.lit("0-30"))
        .when(age <= 60, F.lit("31-60"))
        .when(age <= 90, F.lit("61-90"))
        .when(age <= 180, F.lit("91-180"))
        .otherwise(F.lit("181+"))
    )
    return open_deals.groupBy("resolved_channel", bucket.alias("age_bucket")).agg(
        distinct_ids("opportunity_id").alias("open_deals"),
        distinct_ids("opportunity_id", "demo_held").alias("with_demo_held"),
    )


def show_rate_by_month_and_touches(funnel: DataFrame) -> DataFrame:
    """Show rate per creation month and touch bucket, with the bucket's share of the month's demos."""
    demos = funnel.where(
        F.col("demo_set_date").isNotNull() & F.col("opportunity_id").isNotNull()
        & F.col("opportunity_created_month").isNotNull()
    ).select(
        F.col("opportunity_created_month").alias("month"), touch_bucket(F.col("total_touches")).alias("touch_bucket"),
        "opportunity_id", "demo_held",
    )
    grouped = demos.groupingSets([["month", "touch_bucket"], ["month"]], "month", "touch_bucket").agg(
        distinct_ids("opportunity_id").alias("demos_set"),
        distinct_ids("opportunity_id", "demo_held").alias("demos_held"),
        F.grouping_id().alias("_g"),
    ).withColumn("show_rate_pct", percent(F.col("demos_held"), F.col("demos_set")))
    return with_total_share(grouped, F.col("_g") == 0, "demos_set", "share_of_demos_pct", ["month"]).drop("_g")


def lead_response_sla(leads: DataFrame, submissions: DataFrame, hours: tuple[int, ...] = (1, 4, 24)) -> DataFrame:
    """Inbound leads first called within some hours of their form, per month, and how both groups convert."""
    called = leads.where(present("lead_id")).groupBy("lead_id").agg(
        F.bool_or(F.col("inferred_channel") == "inbound").alias("inbound"),
        F.min("first_sales_call_date").alias("first_call"),
        F.bool_or("is_converted").alias("converted"),
    ).where("inbound")
    # The CRM's timestamps are wall-clock times of UTC, whatever the session's zone.
    since_epoch = F.make_dt_interval(secs=(F.unix_micros(F.min("submitted_at")) / F.lit(1_000_000)).cast("decimal(18,6)"))
    sent = submissions.where(present("lead_id")).groupBy("lead_id").agg(
        (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_epoch).alias("submitted")
    )
    rows = called.join(sent, "lead_id")

    def in_time(h: int) -> Column:
        limit = F.col("submitted") + F.make_dt_interval(hours=F.lit(h))
        return F.coalesce(F.col("first_call").between(F.col("submitted"), limit), F.lit(False))

    counts = rows.groupBy(F.trunc(F.col("submitted").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if("converted").alias("converted"),
        F.array(*[
            F.struct(F.lit(h).alias("sla_hours"), F.count_if(in_time(h)).alias("called_in_time"),
                     F.count_if(in_time(h) & F.col("converted")).alias("won_over"))
            for h in hours
        ]).alias("slas"),
    ).select("month", "leads", "converted", F.inline("slas"))
    late = F.col("leads") - F.col("called_in_time")
    return counts.select(
        "month", "sla_hours", "leads", "called_in_time",
        percent(F.col("called_in_time"), F.col("leads")).alias("in_time_pct"),
        percent(F.col("won_over"), F.col("called_in_time")).alias("in_time_conversion_pct"),
        percent(F.col("converted") - F.col("won_over"), late).alias("other_conversion_pct"),
    )
