"""Exact and approximate percentiles of funnel measures.

Exact percentiles use ``percentile_disc``, which keeps a count per distinct
value and merges partial results map-side; day counts and touch counts have
few distinct values, so a group's state stays small however many rows it has.
Approximate quantiles use the mergeable sketch of ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.ratios import mean
from funnelworks.operators.cleaning import LEAD_TIMESTAMPS


def nearest_rank(col: str, q: float) -> Column:
    """Smallest value v such that at least q of the values are <= v."""
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {col})").cast("bigint")


def deal_velocity_percentiles(funnel: DataFrame) -> DataFrame:
    won = (
        funnel.where(F.col("is_closed_won") & F.col("days_to_close").isNotNull())
        .select("resolved_channel", "opportunity_id", "days_to_close")
        .distinct()
    )
    return won.groupBy("resolved_channel").agg(
        F.count(F.lit(1)).alias("won_deals"),
        nearest_rank("days_to_close", 0.25).alias("p25"),
        nearest_rank("days_to_close", 0.5).alias("p50"),
        nearest_rank("days_to_close", 0.75).alias("p75"),
        nearest_rank("days_to_close", 0.9).alias("p90"),
        mean(F.col("days_to_close")).alias("mean_days"),
    )


def touches_by_stage(funnel: DataFrame) -> DataFrame:
    return funnel.groupBy("resolved_channel", "funnel_stage").agg(
        F.count(F.lit(1)).alias("lead_rows"),
        F.min("total_touches").alias("min_touches"),
        F.max("total_touches").alias("max_touches"),
        mean(F.col("total_touches")).alias("mean_touches"),
        nearest_rank("total_touches", 0.5).alias("median_touches"),
        nearest_rank("total_touches", 0.9).alias("p90_touches"),
    )


def closed_deals_by_close_month(funnel: DataFrame) -> DataFrame:
    """Bookings per close month and channel with the median days to close.

    The median counts each distinct won opportunity once, at its smallest
    day count: the smallest value with at least half of them at or below it.
    """
    closed = funnel.where(
        F.col("close_date").isNotNull() & (F.col("is_closed_won") | F.col("is_closed_lost"))
    ).withColumn("close_month", F.trunc("close_date", "month"))
    counts = closed.groupBy("close_month", "resolved_channel").agg(
        F.expr("count(DISTINCT opportunity_id) FILTER (WHERE is_closed_won)").alias("closed_won"),
        F.expr("count(DISTINCT opportunity_id) FILTER (WHERE is_closed_lost)").alias("closed_lost"),
        F.sum(F.when(F.col("is_closed_won"), F.col("estimated_annual_ltv"))).alias("won_annual_ltv"),
    )
    # Every won deal of the group counts; one whose day count is unknown can
    # never be at or below a value, so it sorts last.  The median is NULL
    # when the known values do not reach half of the deals.
    unknown = F.lit(2**62)
    per_deal = (
        closed.where(F.col("is_closed_won"))
        .groupBy("close_month", "resolved_channel", "opportunity_id")
        .agg(F.coalesce(F.min("days_to_close"), unknown).alias("days_to_close"))
        .groupBy("close_month", "resolved_channel")
        .agg(nearest_rank("days_to_close", 0.5).alias("_median"))
        .select("close_month", "resolved_channel",
                F.when(F.col("_median") != unknown, F.col("_median")).alias("median_days_to_close"))
    )
    return counts.join(per_deal, ["close_month", "resolved_channel"], "left")


def approx_days_to_close_quantiles(funnel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of days to close within 1/accuracy rank error."""
    rows = funnel.where(F.col("days_to_close").isNotNull())
    q = F.percentile_approx("days_to_close", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("resolved_channel").agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("_q")
    ).select(
        "resolved_channel", "n_values",
        F.col("_q")[0].cast("bigint").alias("q50"),
        F.col("_q")[1].cast("bigint").alias("q90"),
        F.col("_q")[2].cast("bigint").alias("q99"),
    )


def approx_distinct_leads_by_month_channel(funnel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct leads and opportunities per group."""
    dated = funnel.where(F.col("opportunity_created_month").isNotNull())
    return dated.groupBy(
        F.col("opportunity_created_month").alias("month"), F.col("resolved_channel").alias("channel")
    ).agg(
        F.approx_count_distinct("lead_id", rsd).alias("approx_leads"),
        F.approx_count_distinct("opportunity_id", rsd).alias("approx_opportunities"),
    )


def monthly_lead_sketches(leads: DataFrame, precision: int = 14) -> DataFrame:
    """(inferred_channel, month, sketch): a mergeable sketch of the leads worked in each month.

    A lead is worked in the month of each of its activity timestamps.  The
    relative error is about 1 in the square root of 2 to the ``precision``.
    """
    named = leads.where(F.col("lead_id").isNotNull() & (F.col("lead_id") != ""))
    months = F.array_distinct(F.array(*[F.trunc(F.col(c).cast("date"), "month") for c in LEAD_TIMESTAMPS]))
    worked = named.select("lead_id", "inferred_channel", F.explode(months).alias("month"))
    return worked.where(F.year("month") >= 2000).groupBy("inferred_channel", "month").agg(
        F.hll_sketch_agg("lead_id", precision).alias("sketch")
    )


def leads_worked_over_months(sketches: DataFrame) -> DataFrame:
    """Estimated number of different leads worked in each span of months, from the monthly sketches alone.

    Leads recur, so monthly counts cannot be added; their sketches can.
    Months and channels are few, and so are their spans.
    """
    spans = sketches.select("inferred_channel", F.col("month").alias("from_month")).join(
        sketches.select("inferred_channel", F.col("month").alias("to_month")), "inferred_channel"
    ).where("from_month <= to_month")
    covered = spans.join(sketches, "inferred_channel").where("month BETWEEN from_month AND to_month")
    return covered.groupBy("inferred_channel", "from_month", "to_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_leads")
    )
