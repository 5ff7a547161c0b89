"""The two unit-economics reports: per month and channel, and per channel.

Funnel rows are aggregated first; costs (one row per month and channel) meet
the metrics only afterwards, so spend is never multiplied by lead rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.parsing import present
from funnelworks.functions.ratios import percent_2dp, ratio
from funnelworks.operators.metrics import (
    distinct_ids,
    mean,
    named,
    opportunity_counts,
    won_lost_counts,
    won_ltv_mean,
    won_ltv_sum,
)

#: Funnel columns that the two reports and the funnel's key tests read.
REPORT_COLUMNS = [
    "lead_id", "is_converted", "opportunity_id", "resolved_channel", "opportunity_created_month", "demo_set_date",
    "demo_held", "is_closed_won", "is_closed_lost", "is_open", "lost_reason", "estimated_annual_ltv",
    "predicted_sales_with_owner", "days_to_close", "days_to_demo", "total_touches",
]
UNIT_ECONOMICS_KEYS = ["month", "channel"]
CHANNEL_PERFORMANCE_KEYS = ["channel"]


def sorted_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """Order a report whose size is bounded by months and channels.

    The report is gathered into one partition after its last aggregation
    and sorted there: a global ``orderBy`` would add a sampling job and a
    range shuffle for a few hundred rows.  Only the final, already
    aggregated stage runs as one task.
    """
    return df.coalesce(1).sortWithinPartitions(*keys)


def monthly_funnel_metrics(funnel: DataFrame) -> DataFrame:
    """Funnel volumes per opportunity creation month and resolved channel."""
    dated = funnel.where(F.col("opportunity_created_month").isNotNull())
    measures = {
        "total_leads": distinct_ids("lead_id"),
        **opportunity_counts(),
        "demos_not_held": distinct_ids("opportunity_id", "NOT demo_held"),
        **won_lost_counts(),
        "open_pipeline": distinct_ids("opportunity_id", "is_open"),
        "total_estimated_annual_revenue": won_ltv_sum(),
        "avg_ltv_per_won_deal": won_ltv_mean(),
        "avg_predicted_monthly_sales": mean(F.col("predicted_sales_with_owner")),
        "avg_touches_per_lead": mean(F.col("total_touches")),
        "avg_days_to_close": mean(F.col("days_to_close")),
    }
    return dated.groupBy(
        F.col("opportunity_created_month").alias("month"),
        F.col("resolved_channel").alias("channel"),
    ).agg(*named(measures))


def unit_economics(funnel: DataFrame, costs: DataFrame) -> DataFrame:
    """Monthly unit economics per channel, ordered by month then channel."""
    return monthly_report(monthly_funnel_metrics(funnel), costs)


def monthly_report(metrics: DataFrame, costs: DataFrame) -> DataFrame:
    """Monthly funnel metrics next to each channel's costs and the ratios of both."""
    # One row per month and channel of the cost exports: bounded by the
    # calendar, not by the data, so it is always safe to broadcast.
    month_costs = F.broadcast(
        costs.select(
            F.col("expense_month").alias("month"),
            "channel",
            "advertising_cost",
            "team_cost",
            "total_channel_cost",
        )
    )
    cost = F.col("total_channel_cost")
    cac = ratio(cost, F.col("closed_won"))
    return (
        metrics.join(month_costs, UNIT_ECONOMICS_KEYS, "left")
        .select(
            "month", "channel", "total_leads", "total_opportunities", "demos_set",
            "demos_held", "demos_not_held", "closed_won", "closed_lost", "open_pipeline",
            "total_estimated_annual_revenue", "avg_ltv_per_won_deal",
            "avg_predicted_monthly_sales", "avg_touches_per_lead", "avg_days_to_close",
            "advertising_cost", "team_cost", "total_channel_cost",
            cac.alias("cac"),
            F.try_divide(F.col("avg_ltv_per_won_deal"), cac).alias("ltv_to_cac_ratio"),
            ratio(cost, F.col("total_leads")).alias("cost_per_lead"),
            ratio(cost, F.col("total_opportunities")).alias("cost_per_opportunity"),
            ratio(cost, F.col("demos_held")).alias("cost_per_demo"),
        )
    ).transform(lambda df: sorted_report(df, UNIT_ECONOMICS_KEYS))


def channel_funnel_metrics(funnel: DataFrame) -> DataFrame:
    """All-period funnel volumes, value and velocity per resolved channel, with its top lost reason.

    Channels and their lost reasons are grouped in one pass, so the funnel is
    built once: a lost row with a reason counts for its channel and for the
    reason, every other row for its channel alone.  The top reason is the one
    with most distinct lost deals; the first by name if several have as many.
    """
    measures = {
        "total_leads": distinct_ids("lead_id"),
        "converted_leads": distinct_ids("lead_id", "is_converted"),
        **opportunity_counts(),
        **won_lost_counts(),
        "avg_ltv_won_deals": won_ltv_mean(),
        "total_ltv_won_deals": won_ltv_sum(),
        "avg_days_to_close": mean(F.col("days_to_close")),
        "avg_days_to_demo": mean(F.col("days_to_demo")),
        "avg_touches_per_lead": mean(F.col("total_touches")),
    }
    whole = F.struct(F.lit(True).alias("whole"), F.lit(None).cast("string").alias("reason"))
    part = F.struct(F.lit(False).alias("whole"), F.col("lost_reason").alias("reason"))
    groups = F.when(F.col("is_closed_lost") & present("lost_reason"), F.array(whole, part)).otherwise(F.array(whole))
    columns = ["lead_id", "is_converted", "opportunity_id", "demo_set_date", "demo_held", "is_closed_won", "is_closed_lost",
               "estimated_annual_ltv", "days_to_close", "days_to_demo", "total_touches"]
    grouped = funnel.select(F.col("resolved_channel").alias("channel"), *columns, F.inline(groups)).groupBy(
        "channel", "whole", "reason"
    ).agg(*named(measures))
    # One row per channel and reason is left: small enough to pick from in one task per channel.
    return grouped.groupBy("channel").agg(
        *[F.max(F.when(F.col("whole"), F.col(name))).alias(name) for name in measures],
        F.min(F.when(~F.col("whole"), F.struct((-F.col("closed_lost")).alias("order"), "reason"))).alias("top"),
    ).select(
        "channel", *measures, F.col("top.reason").alias("top_lost_reason"), (-F.col("top.order")).alias("top_lost_reason_count")
    )


def lost_reason_counts(funnel: DataFrame) -> DataFrame:
    """Distinct lost opportunities per resolved channel and present reason,
    ranked inside the channel by count descending, then reason ascending."""
    lost = funnel.where(F.col("is_closed_lost") & present("lost_reason"))
    counts = lost.groupBy("resolved_channel", "lost_reason").agg(
        F.count_distinct("opportunity_id").alias("lost_count")
    )
    rank = Window.partitionBy("resolved_channel").orderBy(F.desc("lost_count"), F.asc("lost_reason"))
    return counts.withColumn("reason_rank", F.row_number().over(rank))


def channel_cost_totals(costs: DataFrame) -> DataFrame:
    """Cost per channel over every month of the exports."""
    return costs.groupBy("channel").agg(F.sum("total_channel_cost").alias("total_cost_6mo"))


def channel_performance(funnel: DataFrame, costs: DataFrame) -> DataFrame:
    """All-period conversion, velocity, lost-reason leader and unit economics."""
    metrics = channel_funnel_metrics(funnel)
    # One row per channel: safe to broadcast.
    totals = F.broadcast(channel_cost_totals(costs))
    c = F.col
    cost = c("total_cost_6mo")
    cac = ratio(cost, c("closed_won"))
    return (
        metrics.join(totals, "channel", "left")
        .select(
            "channel", "total_leads", "converted_leads", "total_opportunities", "demos_set",
            "demos_held", "closed_won", "closed_lost",
            percent_2dp(c("converted_leads"), c("total_leads")).alias("lead_to_opp_rate_pct"),
            percent_2dp(c("demos_set"), c("total_opportunities")).alias("opp_to_demo_set_rate_pct"),
            percent_2dp(c("demos_held"), c("demos_set")).alias("demo_set_to_held_rate_pct"),
            percent_2dp(c("closed_won"), c("demos_held")).alias("demo_held_to_won_rate_pct"),
            percent_2dp(c("closed_won"), c("closed_won") + c("closed_lost")).alias("win_rate_pct"),
            "avg_ltv_won_deals", "total_ltv_won_deals", "avg_days_to_close",
            "avg_days_to_demo", "avg_touches_per_lead", "total_cost_6mo",
            cac.alias("cac_6mo"),
            F.try_divide(c("avg_ltv_won_deals"), cac).alias("ltv_to_cac_ratio_6mo"),
            ratio(cost, c("total_leads")).alias("cost_per_lead_6mo"),
            "top_lost_reason",
            "top_lost_reason_count",
        )
    ).transform(lambda df: sorted_report(df, CHANNEL_PERFORMANCE_KEYS))
