"""Month-over-month views, forecasts and scenarios, most derived from the two reports.

The reports hold one row per month and channel (or per channel), so these
windows and self-joins work on a few hundred rows whatever the data size.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.ratios import mean, percent, ratio


def month_index(month: F.Column) -> F.Column:
    """Months since year 0, so calendar-month windows can use range frames."""
    return F.year(month) * 12 + F.month(month)


def monthly_show_rate(unit_economics: DataFrame) -> DataFrame:
    return unit_economics.select(
        "month", "channel", "demos_set", "demos_held",
        percent(F.col("demos_held"), F.col("demos_set")).alias("show_rate_pct"),
    )


def cumulative_wins_by_channel(unit_economics: DataFrame) -> DataFrame:
    w = Window.partitionBy("channel").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum_cost = F.sum("total_channel_cost").over(w)
    cum_won = F.sum("closed_won").over(w)
    return unit_economics.select(
        "month", "channel",
        cum_won.alias("cum_won"),
        F.sum("total_estimated_annual_revenue").over(w).cast("decimal(38,4)").alias("cum_revenue"),
        cum_cost.cast("decimal(23,2)").alias("cum_cost"),
        ratio(cum_cost, cum_won).alias("cum_cac"),
    )


def rolling_3mo_cac(unit_economics: DataFrame) -> DataFrame:
    """CAC over each month and the two calendar months before it."""
    w = Window.partitionBy("channel").orderBy(month_index(F.col("month"))).rangeBetween(-2, 0)
    cost = F.sum("total_channel_cost").over(w)
    wins = F.sum("closed_won").over(w)
    return unit_economics.select(
        "month", "channel",
        cost.cast("decimal(23,2)").alias("cost_3mo"),
        wins.alias("wins_3mo"),
        ratio(cost, wins).alias("cac_3mo"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_in_window"),
    )


def month_over_month_growth(unit_economics: DataFrame) -> DataFrame:
    prev = unit_economics.select(
        F.add_months("month", 1).alias("month"), "channel",
        F.col("total_leads").alias("prev_leads"),
        F.col("total_opportunities").alias("prev_opps"),
        F.col("closed_won").alias("prev_won"),
    )

    def growth(cur: str, before: str) -> F.Column:
        return percent(F.col(cur) - F.col(before), F.col(before))

    return unit_economics.join(prev, ["month", "channel"], "left").select(
        "month", "channel",
        growth("total_leads", "prev_leads").alias("leads_growth_pct"),
        growth("total_opportunities", "prev_opps").alias("opportunities_growth_pct"),
        growth("closed_won", "prev_won").alias("won_growth_pct"),
    )


def ad_spend_vs_inbound_wins(ad_spend: DataFrame, unit_economics: DataFrame) -> DataFrame:
    """Monthly ad spend against inbound wins of deals created that month."""
    wins = unit_economics.where(F.col("channel") == F.lit("inbound")).select(
        F.col("month").alias("expense_month"), F.col("closed_won").alias("_wins")
    )
    monthly = ad_spend.join(wins, "expense_month", "left").select(
        F.col("expense_month").alias("month"),
        "advertising_spend",
        F.coalesce(F.col("_wins"), F.lit(0)).cast("bigint").alias("inbound_wins"),
    )
    prev = monthly.select(
        F.add_months("month", 1).alias("month"),
        F.col("advertising_spend").alias("prev_spend"),
        F.col("inbound_wins").alias("prev_wins"),
    )
    return monthly.join(prev, "month", "left").select(
        "month", "advertising_spend", "inbound_wins",
        ratio(F.col("advertising_spend"), F.col("inbound_wins")).alias("spend_per_win"),
        "prev_spend", "prev_wins",
        (F.col("inbound_wins") - F.col("prev_wins")).alias("wins_change"),
    )


def inbound_spend_response_fit(spend_vs_wins: DataFrame, min_months: int = 3) -> DataFrame:
    """OLS fit of ln(inbound wins) on ln(ad spend) over months with both > 0."""
    used = spend_vs_wins.where((F.col("advertising_spend") > 0) & (F.col("inbound_wins") > 0)).select(
        F.ln(F.col("advertising_spend").cast("double")).alias("x"),
        F.ln(F.col("inbound_wins").cast("double")).alias("y"),
    )
    agg = used.agg(
        F.count(F.lit(1)).alias("months_used"),
        F.expr("regr_slope(y, x)").alias("slope"),
        F.expr("regr_intercept(y, x)").alias("icpt"),
        F.expr("regr_sxx(y, x)").alias("sxx"),
        F.expr("regr_syy(y, x)").alias("syy"),
        F.expr("regr_sxy(y, x)").alias("sxy"),
    )
    ok = (F.col("months_used") >= min_months) & (F.col("sxx") > 0)
    # 1 - RSS/TSS with RSS = Syy - Sxy^2 / Sxx for the least-squares line.
    r2 = F.lit(1.0) - F.try_divide(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.col("syy"))
    return agg.select(
        F.col("months_used").cast("bigint").alias("months_used"),
        F.when(ok, F.col("slope")).alias("elasticity"),
        F.when(ok, F.col("icpt")).alias("intercept"),
        F.when(ok, r2).alias("r_squared"),
    )


def channel_ltv_cac_rank(channel_performance: DataFrame) -> DataFrame:
    """Rank 1 = highest LTV-to-CAC ratio; ties share a rank; NULL ratios last."""
    w = Window.orderBy(F.col("ltv_to_cac_ratio_6mo").desc_nulls_last())
    return channel_performance.select(
        "channel", "ltv_to_cac_ratio_6mo", "cac_6mo", F.rank().over(w).cast("int").alias("efficiency_rank")
    )


def cac_payback_months(channel_performance: DataFrame, rules_months: int = 12) -> DataFrame:
    monthly_revenue = F.col("avg_ltv_won_deals") / F.lit(float(rules_months))
    return channel_performance.select(
        "channel", "cac_6mo",
        monthly_revenue.alias("monthly_revenue"),
        F.try_divide(F.col("cac_6mo"), monthly_revenue).alias("payback_months"),
    )


def growth_scenarios(channel_performance: DataFrame, multipliers: tuple[int, ...] = (2, 3)) -> DataFrame:
    """Cost and value of multiplying wins, linear in the all-period CAC."""
    scen = channel_performance.select(
        "channel", "closed_won", "cac_6mo", "avg_ltv_won_deals",
        F.explode(F.array(*[F.lit(m) for m in multipliers])).alias("multiplier"),
    )
    target = F.col("closed_won") * F.col("multiplier")
    extra = target - F.col("closed_won")
    return scen.select(
        "channel",
        F.col("multiplier").cast("int").alias("multiplier"),
        target.cast("bigint").alias("target_wins"),
        extra.cast("bigint").alias("extra_wins"),
        (extra * F.col("cac_6mo")).alias("extra_cost"),
        (target * F.col("avg_ltv_won_deals")).alias("target_annual_value"),
    )


def cost_breakdown(costs: DataFrame) -> DataFrame:
    """Totals per channel and component, channel subtotals and a grand total."""
    components = costs.select(
        "channel",
        F.expr("stack(2, 'advertising', advertising_cost, 'team', team_cost)").alias("component", "amount"),
    ).groupBy("channel", "component").agg(F.sum("amount").alias("total"))
    subtotals = costs.rollup("channel").agg(
        F.sum("total_channel_cost").alias("total")
    ).select("channel", F.lit(None).cast("string").alias("component"), "total")
    return components.unionByName(subtotals).select(
        "channel", "component", F.col("total").cast("decimal(23,2)").alias("total")
    )


def funnel_leak_sizing(lost_share: DataFrame, kpis: DataFrame, reason: str = "No Demo Held",
                       share: Decimal = Decimal("0.5")) -> DataFrame:
    """Revenue recoverable by holding demos for ``share`` of deals lost to ``reason``.

    Both inputs are single-row summaries, so combining them moves one row.
    """
    lost = lost_share.where(F.col("lost_reason") == F.lit(reason)).agg(
        F.coalesce(F.max("lost_count"), F.lit(0)).cast("bigint").alias("lost_count")
    )
    combined = lost.crossJoin(F.broadcast(kpis.select("won_per_held_pct", "avg_won_ltv")))
    demos = F.floor(F.col("lost_count") * F.lit(share)).cast("bigint")
    wins = F.round(demos * F.col("won_per_held_pct") / F.lit(100.0), 0).cast("bigint")
    return combined.select(
        F.lit(reason).alias("lost_reason"),
        "lost_count",
        demos.alias("recovered_demos"),
        "won_per_held_pct",
        wins.alias("recovered_wins"),
        "avg_won_ltv",
        (wins * F.col("avg_won_ltv")).alias("recoverable_revenue"),
    )


def budget_allocation(
    response_fit: DataFrame,
    channel_performance: DataFrame,
    monthly_costs: DataFrame,
    budget: Decimal | None = None,
    steps: int = 20,
) -> DataFrame:
    """Split a monthly growth budget between inbound ads and outbound selling.

    Inbound wins follow the fitted response ``exp(intercept) * spend **
    elasticity`` (diminishing returns when the elasticity is below one);
    outbound wins grow linearly at the channel's all-period CAC.  Every split
    of the budget in ``steps`` equal parts is scored on expected wins and on
    expected annual value over the budget (LTV-to-CAC); the best split for
    each goal is flagged.  ``budget`` defaults to the mean monthly total cost
    of both channels.  All inputs are single-row or per-channel summaries.
    """
    mean_cost = monthly_costs.groupBy("expense_month").agg(F.sum("total_channel_cost").alias("c")).agg(
        ratio(F.sum("c"), F.count("c")).alias("mean_monthly_cost")
    )
    per_channel = channel_performance.groupBy().agg(
        F.max(F.when(F.col("channel") == "outbound", F.col("cac_6mo"))).alias("outbound_cac"),
        F.max(F.when(F.col("channel") == "inbound", F.col("avg_ltv_won_deals"))).alias("inbound_ltv"),
        F.max(F.when(F.col("channel") == "outbound", F.col("avg_ltv_won_deals"))).alias("outbound_ltv"),
    )
    budget_col = F.lit(float(budget)) if budget is not None else F.col("mean_monthly_cost").cast("double")
    # Three single-row summaries side by side: one row, nothing grows with data.
    inputs = response_fit.crossJoin(per_channel).crossJoin(mean_cost).select(
        budget_col.alias("budget"), "elasticity", "intercept", "outbound_cac", "inbound_ltv", "outbound_ltv",
        F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("_step"),
    )
    share = F.col("_step") / F.lit(float(steps))
    inbound_spend = F.col("budget") * share
    outbound_spend = F.col("budget") - inbound_spend
    inbound_wins = F.when(inbound_spend > 0, F.exp(F.col("intercept")) * F.pow(inbound_spend, F.col("elasticity"))) \
        .otherwise(F.when(F.col("elasticity").isNotNull(), F.lit(0.0)))
    outbound_wins = F.coalesce(F.try_divide(outbound_spend, F.col("outbound_cac")), F.lit(0.0))
    scored = inputs.select(
        "budget",
        share.alias("inbound_share"),
        inbound_spend.alias("inbound_spend"),
        outbound_spend.alias("outbound_spend"),
        inbound_wins.alias("expected_inbound_wins"),
        outbound_wins.alias("expected_outbound_wins"),
        "inbound_ltv",
        "outbound_ltv",
    ).withColumn("expected_wins", F.col("expected_inbound_wins") + F.col("expected_outbound_wins")).withColumn(
        "expected_annual_value",
        F.col("expected_inbound_wins") * F.col("inbound_ltv") + F.col("expected_outbound_wins") * F.col("outbound_ltv"),
    ).withColumn("ltv_to_cac", F.try_divide(F.col("expected_annual_value"), F.col("budget")))
    everything = Window.partitionBy()
    return scored.select(
        "budget", "inbound_share", "inbound_spend", "outbound_spend", "expected_inbound_wins",
        "expected_outbound_wins", "expected_wins", "expected_annual_value", "ltv_to_cac",
        F.coalesce(F.col("expected_wins") == F.max("expected_wins").over(everything), F.lit(False))
        .alias("best_for_wins"),
        F.coalesce(F.col("ltv_to_cac") == F.max("ltv_to_cac").over(everything), F.lit(False))
        .alias("best_for_ltv_to_cac"),
    )


def deal_outcomes(funnel: DataFrame) -> DataFrame:
    """One row per channel and deal: won, closed (won or lost), open, created, days to close, mean annual value.

    Rows created before 2000 carry a year typo and are left out.
    """
    closed_row = F.coalesce(F.col("is_closed_won") | F.col("is_closed_lost"), F.lit(False))
    return (
        funnel.where(F.col("opportunity_id").isNotNull() & (F.year("opportunity_created_date") >= 2000))
        .groupBy("resolved_channel", "opportunity_id")
        .agg(
            F.coalesce(F.bool_or("is_closed_won"), F.lit(False)).alias("won"),
            F.coalesce(F.bool_or(closed_row), F.lit(False)).alias("closed"),
            F.coalesce(F.bool_or("is_open"), F.lit(False)).alias("open"),
            F.min("opportunity_created_date").cast("date").alias("created"),
            F.max(F.when(closed_row, F.col("days_to_close"))).alias("days"),
            mean(F.col("estimated_annual_ltv")).alias("estimated_annual_ltv"),
        )
    )


def open_deal_forecast(funnel: DataFrame, as_of: date = date(2024, 12, 31)) -> DataFrame:
    """Chance to win and expected annual value of each open deal.

    A deal of some age is compared with the closed deals of its channel that
    took longer than that to close.  They are counted per channel and day
    first, so the running totals work on a table bounded by the calendar.
    """
    deals = deal_outcomes(funnel)
    still_open = deals.where(~F.col("closed") & F.col("open") & (F.col("created") <= F.lit(as_of))).withColumn(
        "age_days", F.datediff(F.lit(as_of), F.col("created")).cast("bigint")
    )
    days = deals.where("closed AND days IS NOT NULL").select(
        "resolved_channel", "days", F.lit(1).alias("n"), F.col("won").cast("int").alias("wins")
    ).unionByName(still_open.select(
        "resolved_channel", F.col("age_days").alias("days"), F.lit(0).alias("n"), F.lit(0).alias("wins")
    ))
    longer = Window.partitionBy("resolved_channel").orderBy("days").rowsBetween(1, Window.unboundedFollowing)
    outcomes = days.groupBy("resolved_channel", "days").agg(F.sum("n").alias("n"), F.sum("wins").alias("wins")).select(
        "resolved_channel", F.col("days").alias("age_days"),
        F.coalesce(F.sum("n").over(longer), F.lit(0)).alias("comparable_deals"),
        F.sum("wins").over(longer).alias("comparable_wins"),
    )
    return still_open.join(outcomes, ["resolved_channel", "age_days"]).select(
        "resolved_channel", "opportunity_id", "age_days", "comparable_deals",
        ratio(F.col("comparable_wins"), F.col("comparable_deals")).alias("win_probability"),
        "estimated_annual_ltv",
    ).withColumn("expected_annual_value", F.col("win_probability") * F.col("estimated_annual_ltv"))


def fully_loaded_cac(report: DataFrame, executive_costs: DataFrame) -> DataFrame:
    """CAC per month and channel with the account executives' cost included.

    Account executives work the deals of all channels, so a month's cost is
    split by the channels' numbers of deals.  NULL in months without a
    readable cost.
    """
    share = ratio(F.col("total_opportunities"), F.sum("total_opportunities").over(Window.partitionBy("month")))
    executives = F.broadcast(executive_costs.select(F.col("expense_month").alias("month"), "executive_team_cost"))
    return report.join(executives, "month", "left").select(
        "month", "channel", "closed_won", "total_channel_cost",
        (F.col("executive_team_cost").cast("double") * share).alias("executive_cost"), "cac",
    ).withColumn(
        "fully_loaded_cac", ratio(F.col("total_channel_cost") + F.col("executive_cost"), F.col("closed_won"))
    )


RESTATED_METRICS = ["total_leads", "total_opportunities", "demos_set", "demos_held", "closed_won", "closed_lost",
                    "open_pipeline", "total_estimated_annual_revenue", "cac"]


def report_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each headline figure of two versions of the monthly report, one row per month, channel and metric."""
    figures = F.struct(*[F.col(m).cast("double").alias(m) for m in RESTATED_METRICS])
    old, new = (r.select("month", "channel", figures.alias(name)) for r, name in ((before, "old"), (after, "new")))
    metrics = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"old.{m}").alias("value_before"), F.col(f"new.{m}").alias("value_after"))
        for m in RESTATED_METRICS
    ])
    return old.join(new, ["month", "channel"], "full").select("month", "channel", F.inline(metrics)).withColumn(
        "change", F.col("value_after") - F.col("value_before")
    )
