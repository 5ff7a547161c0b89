"""How long won customers stay, and what they are worth over several years.

A customer is a deal with at least one subscription.  Subscriptions are
reduced to one row per customer before they meet the funnel; everything after
that works on counts per start month, end date and channel, whose number the
calendar bounds.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.ratios import mean, percent

AS_OF = date(2025, 2, 28)
HORIZON_YEARS = (1, 2, 3, 5)


def customers(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """(opportunity_id, started, ended) as known on ``as_of``.

    A customer starts with the first subscription and ends with the last one
    once all are cancelled, so a pause in between counts as subscribed.
    """
    known = subscriptions.where(F.col("opportunity_id").isNotNull() & (F.col("started_on") <= F.lit(as_of)))
    running = F.coalesce(F.col("cancelled_on") > F.lit(as_of), F.lit(True))
    return known.groupBy("opportunity_id").agg(
        F.min("started_on").alias("started"),
        F.when(~F.bool_or(running), F.max("cancelled_on")).alias("ended"),
    )


def customer_retention_cohorts(funnel: DataFrame, subscriptions: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Customers per start month and channel, and how many are left after each further month.

    A customer whose leads resolve to several channels counts in each;
    customers without a lead are 'unlinked'.
    """
    channels = funnel.where(F.col("opportunity_id").isNotNull()).select("opportunity_id", "resolved_channel").distinct()
    groups = (
        customers(subscriptions, as_of)
        .join(channels, "opportunity_id", "left")
        .groupBy(
            F.trunc("started", "month").alias("cohort_month"),
            F.coalesce("resolved_channel", F.lit("unlinked")).alias("resolved_channel"),
            "ended",
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    last = F.months_between(F.trunc(F.lit(as_of), "month"), F.col("cohort_month")).cast("int")
    months = groups.withColumn("months_since", F.explode(F.sequence(F.lit(0), last)))
    month_end = F.last_day(F.add_months("cohort_month", F.col("months_since")))
    active = F.col("ended").isNull() | (F.col("ended") > month_end)
    return (
        months.groupBy("cohort_month", "resolved_channel", "months_since")
        .agg(
            F.sum("n").alias("customers"),
            F.sum(F.when(active, F.col("n")).otherwise(0)).alias("active_customers"),
        )
        .withColumn("retention_pct", percent(F.col("active_customers"), F.col("customers")))
    )


def recurring_revenue_bridge(funnel: DataFrame, subscriptions: DataFrame, as_of: date = AS_OF,
                             monthly_fee: int = 500) -> DataFrame:
    """Customers at the start and end of each month per channel, and those who came, returned and left.

    A customer is reduced to the months at whose end it is subscribed, a list
    that the calendar bounds; every move follows from neighbours in it.
    """
    known = subscriptions.where(F.col("opportunity_id").isNotNull() & (F.col("started_on") <= F.lit(as_of)))
    this_month = F.trunc(F.lit(as_of), "month")
    month = F.explode(F.sequence(F.trunc("started_on", "month"), this_month, F.expr("interval 1 month")))
    ends = known.select("opportunity_id", "started_on", "cancelled_on", month.alias("month")).groupBy("opportunity_id").agg(
        F.min("month").alias("first_month"),
        F.sort_array(F.collect_set(F.when(
            F.coalesce(F.col("cancelled_on") > F.last_day("month"), F.lit(True)), F.col("month")
        ))).alias("months"),
    )
    next_month = lambda m: F.add_months(m, 1)
    before = lambda m: F.array_contains("months", F.add_months(m, -1))
    moves = F.concat(
        F.transform("months", lambda m: F.struct(
            m.alias("month"), F.lit(1).alias("closing"), F.when(before(m), 1).otherwise(0).alias("opening"),
            F.when(m == F.col("months")[0], 1).otherwise(0).alias("new"), F.lit(0).alias("lost"),
        )),
        F.transform(
            F.filter("months", lambda m: (next_month(m) <= this_month) & ~F.array_contains("months", next_month(m))),
            lambda m: F.struct(
                next_month(m).alias("month"), F.lit(0).alias("closing"), F.lit(1).alias("opening"), F.lit(0).alias("new"),
                F.lit(1).alias("lost"),
            ),
        ),
    )
    channels = funnel.where(F.col("opportunity_id").isNotNull()).select("opportunity_id", "resolved_channel").distinct()
    customer = ends.join(channels, "opportunity_id", "left").withColumn(
        "resolved_channel", F.coalesce("resolved_channel", F.lit("unlinked"))
    )
    # One row without a move for each channel and month, so quiet months are listed too.
    start = F.min(F.min("first_month")).over(Window.partitionBy())
    calendar = customer.groupBy("resolved_channel").agg(start.alias("start")).select(
        "resolved_channel", F.explode(F.sequence("start", this_month, F.expr("interval 1 month"))).alias("month"),
        *[F.lit(0).alias(c) for c in ("closing", "opening", "new", "lost")],
    )
    totals = customer.select("resolved_channel", F.inline(moves)).unionByName(calendar).groupBy("month", "resolved_channel").agg(
        *[F.sum(c).alias(c) for c in ("opening", "new", "lost", "closing")]
    )
    returned = F.col("closing") - F.col("opening") - F.col("new") + F.col("lost")
    return totals.select(
        "month", "resolved_channel", F.col("opening").alias("opening_customers"), F.col("new").alias("new_customers"),
        returned.alias("returned_customers"), F.col("lost").alias("lost_customers"),
        F.col("closing").alias("closing_customers"), (F.col("closing") * monthly_fee).alias("monthly_revenue"),
    )


def cohort_cash_payback(cohorts: DataFrame, costs: DataFrame, monthly_fee: int = 500) -> DataFrame:
    """Subscription revenue each month's new customers have brought so far, against that month's channel cost.

    ``cohorts`` are the retention cohorts; a cohort has a row a month, so its
    running sum is bounded by the calendar.
    """
    month_costs = F.broadcast(costs.select(
        F.col("expense_month").alias("cohort_month"), F.col("channel").alias("resolved_channel"),
        F.col("total_channel_cost").alias("channel_cost"),
    ))
    cohort = Window.partitionBy("cohort_month", "resolved_channel")
    revenue = F.sum("active_customers").over(cohort.orderBy("months_since")) * monthly_fee
    paid = cohorts.join(month_costs, ["cohort_month", "resolved_channel"], "left").withColumn("revenue_to_date", revenue)
    back = F.when(F.col("revenue_to_date") >= F.col("channel_cost"), F.col("months_since"))
    return paid.select(
        "cohort_month", "resolved_channel", "months_since", "active_customers", "revenue_to_date", "channel_cost",
        percent(F.col("revenue_to_date"), F.col("channel_cost")).alias("paid_back_pct"),
        F.min(back).over(cohort).alias("payback_months"),
    )


def multi_year_ltv(funnel: DataFrame, subscriptions: DataFrame, as_of: date = AS_OF,
                   years: tuple[int, ...] = HORIZON_YEARS) -> DataFrame:
    """Value of a won customer per channel over several years, given the churn seen so far.

    ``monthly_churn`` is cancelled customers over months of subscription.  A
    customer is then expected to pay for the sum of its chances to be left at
    the start of each month of the horizon.  NULL where no month of
    subscription has been seen.
    """
    deals = (
        funnel.where(F.col("opportunity_id").isNotNull())
        .groupBy("resolved_channel", "opportunity_id")
        .agg(mean(F.col("estimated_annual_ltv")).alias("annual_value"))
    )
    tenure = F.greatest(
        F.months_between(F.coalesce("ended", F.lit(as_of)), F.col("started")), F.lit(0.0)
    )
    channels = (
        deals.join(customers(subscriptions, as_of), "opportunity_id")
        .groupBy("resolved_channel")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.least(F.try_divide(F.count("ended").cast("double"), F.sum(tenure)), F.lit(1.0)).alias("monthly_churn"),
            F.avg("annual_value").alias("mean_annual_value"),
        )
        .withColumn("years", F.explode(F.array(*[F.lit(y) for y in years])))
    )
    churn, months = F.col("monthly_churn"), F.col("years") * 12
    expected = F.when(churn == 0, months.cast("double")).otherwise(F.try_divide(1 - F.pow(1 - churn, months), churn))
    return channels.select(
        "resolved_channel", "years", "customers", "monthly_churn", "mean_annual_value",
        expected.alias("expected_months"),
        (F.col("mean_annual_value") / 12 * expected).alias("lifetime_value"),
    )
