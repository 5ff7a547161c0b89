"""Monthly cost per channel from ad spend and team costs.

Both inputs have one row per month, so the join is tiny; the cost table is
joined to funnel metrics only after those are aggregated, never to lead rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COST_COLUMNS = ["expense_month", "channel", "advertising_cost", "team_cost", "total_channel_cost"]


def monthly_channel_costs(ad_spend: DataFrame, team_costs: DataFrame) -> DataFrame:
    """Inbound = advertising + inbound team (months in both); outbound = team."""
    inbound = ad_spend.join(team_costs, "expense_month", "inner").select(
        "expense_month",
        F.lit("inbound").alias("channel"),
        F.col("advertising_spend").alias("advertising_cost"),
        F.col("inbound_sales_team_cost").alias("team_cost"),
        (F.col("advertising_spend") + F.col("inbound_sales_team_cost"))
        .cast("decimal(13,2)")
        .alias("total_channel_cost"),
    )
    outbound = team_costs.select(
        "expense_month",
        F.lit("outbound").alias("channel"),
        F.lit(0).cast("decimal(12,2)").alias("advertising_cost"),
        F.col("outbound_sales_team_cost").alias("team_cost"),
        F.col("outbound_sales_team_cost").cast("decimal(13,2)").alias("total_channel_cost"),
    )
    return inbound.unionByName(outbound)
