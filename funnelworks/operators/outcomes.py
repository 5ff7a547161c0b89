"""How deals end over time, and how sure the value of a channel is."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.ratios import ratio
from funnelworks.operators.trends import deal_outcomes

AS_OF = date(2024, 12, 31)


def time_to_close_curves(funnel: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Share of deals won, lost and still open after each number of days, per channel.

    Product-limit estimate: an open deal counts among those at risk for as
    long as it has been watched, so recent deals do not look like lost ones.
    Deals are counted per channel and day before the running figures, which
    work on a table bounded by the calendar.
    """
    deals = deal_outcomes(funnel).where(F.col("created") <= F.lit(as_of)).where(
        F.when(F.col("closed"), F.coalesce(F.col("days") >= 0, F.lit(False))).otherwise(F.col("open"))
    )
    age = F.datediff(F.lit(as_of), F.col("created")).cast("bigint")
    ended = F.col("closed") & (F.col("days") <= age)
    days = deals.groupBy("resolved_channel", F.when(ended, F.col("days")).otherwise(age).alias("day")).agg(
        F.count("*").alias("deals"),
        F.count_if(ended & F.col("won")).alias("won_deals"),
        F.count_if(ended & ~F.col("won")).alias("lost_deals"),
    )
    by_day = Window.partitionBy("resolved_channel").orderBy("day")
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ends = days.withColumn("at_risk", F.sum("deals").over(later)).where("won_deals + lost_deals > 0")
    stay = 1 - (F.col("won_deals") + F.col("lost_deals")) / F.col("at_risk")
    curves = ends.withColumn("open_pct", 100 * F.product(stay).over(by_day))
    before = F.lag("open_pct", 1, 100.0).over(by_day)
    curves = curves.withColumn("won_step", F.col("won_deals") / F.col("at_risk") * before).withColumn(
        "lost_step", F.col("lost_deals") / F.col("at_risk") * before
    )
    return curves.select(
        "resolved_channel", "day", "at_risk", "won_deals", "lost_deals", "open_pct",
        F.sum("won_step").over(by_day).alias("won_pct"), F.sum("lost_step").over(by_day).alias("lost_pct"),
    )


def poisson_weight(seed: int, *key: Column) -> Column:
    """Poisson draw of mean 1 that follows from ``key`` alone, so reruns and any layout of the rows agree."""
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(float(1 << 53))
    upto = [math.exp(-1) * sum(1 / math.factorial(i) for i in range(k + 1)) for k in range(12)]
    return sum((F.when(uniform >= p, 1).otherwise(0) for p in upto), F.lit(0))


def ltv_cac_confidence(funnel: DataFrame, report: DataFrame, redraws: int = 1000, seed: int = 11) -> DataFrame:
    """Bounds of each channel's LTV-to-CAC ratio, and how often it is the best of all channels.

    One-pass bootstrap: in every redraw a deal has a weight drawn from its id
    and the redraw's number, and all sums are made with these weights.  Deals
    are reduced to one row per channel before they are weighted, and weighted
    rows are summed where they arise.  ``report`` has the channel performance.
    """
    won = funnel.where(F.col("is_closed_won") & F.col("opportunity_id").isNotNull())
    deals = won.groupBy(F.col("resolved_channel").alias("channel"), "opportunity_id").agg(
        F.sum("estimated_annual_ltv").alias("value"), F.count("estimated_annual_ltv").alias("valued")
    )
    drawn = deals.withColumn("redraw", F.explode(F.sequence(F.lit(1), F.lit(redraws)))).withColumn(
        "weight", poisson_weight(seed, F.col("opportunity_id"), F.col("redraw"))
    )
    sums = drawn.where("weight > 0").groupBy("channel", "redraw").agg(
        F.sum("weight").alias("wins"),
        F.sum(F.col("weight") * F.col("value")).alias("value"), F.sum(F.col("weight") * F.col("valued")).alias("valued"),
    )
    # One row per channel: safe to broadcast.
    costs = F.broadcast(report.where("ltv_to_cac_ratio_6mo IS NOT NULL").select("channel", "total_cost_6mo"))
    mean_value = ratio(F.col("value"), F.col("valued"))
    ratios = sums.join(costs, "channel").select(
        "channel", "redraw", F.try_divide(mean_value, ratio(F.col("total_cost_6mo"), F.col("wins"))).alias("ratio")
    ).where("ratio IS NOT NULL")
    best = F.col("ratio") == F.max("ratio").over(Window.partitionBy("redraw"))
    bounds = ratios.withColumn("best", best).groupBy("channel").agg(
        F.percentile("ratio", F.lit(0.025)).alias("ratio_low"), F.percentile("ratio", F.lit(0.975)).alias("ratio_high"),
        (F.count_if("best") / redraws).alias("best_share"),
    )
    known = F.col("ltv_to_cac_ratio_6mo").isNotNull()
    return report.join(F.broadcast(bounds), "channel", "left").select(
        "channel", "ltv_to_cac_ratio_6mo", "ratio_low", "ratio_high",
        F.when(known, F.coalesce("best_share", F.lit(0.0))).alias("best_share"),
    )
