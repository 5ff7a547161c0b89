"""Junction rows from the list-as-text lead columns and rates per listed value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.lists import list_tokens, normalized, reads_as_list, token_value
from funnelworks.functions.ratios import percent
from funnelworks.operators.breakdowns import WON_STAGE_LABEL

LIST_COLUMNS = ["marketplaces_used", "online_ordering_used", "cuisine_types"]


def explode_list(df: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """One row per element of ``column`` with ``position`` (1-based) and ``value``."""
    return df.select(
        *keep, F.posexplode(list_tokens(F.col(column))).alias("_pos", "_token")
    ).select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("position"),
        token_value(F.col("_token")).alias("value"),
    )


def lead_list_values(leads: DataFrame) -> DataFrame:
    """lead_id, list_name, position, value for every element of the three lists."""
    parts = [
        explode_list(leads.select("lead_id", column), column, ["lead_id"]).select(
            "lead_id", F.lit(column).alias("list_name"), "position", "value"
        )
        for column in LIST_COLUMNS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def lead_outcomes(funnel: DataFrame) -> DataFrame:
    """Per distinct lead_id: converted on any row, won on any funnel row."""
    return funnel.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        F.bool_or("is_converted").alias("converted"),
        F.bool_or(F.col("funnel_stage") == F.lit(WON_STAGE_LABEL)).alias("won"),
    )


def listed_value_win_rates(leads: DataFrame, funnel: DataFrame, column: str, out_name: str) -> DataFrame:
    """Leads listing each (normalized) value, and how many converted and won."""
    values = (
        explode_list(leads.where(F.col("lead_id").isNotNull()).select("lead_id", column), column, ["lead_id"])
        .select("lead_id", normalized(F.col("value")).alias(out_name))
        .where(F.col(out_name).isNotNull())
        .distinct()
    )
    joined = values.join(lead_outcomes(funnel), "lead_id", "inner")
    agg = joined.groupBy(out_name).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if("converted").alias("converted"),
        F.count_if("won").alias("won"),
    )
    return agg.select(
        out_name, "leads", "converted", "won",
        percent(F.col("converted"), F.col("leads")).alias("conversion_pct"),
        percent(F.col("won"), F.col("leads")).alias("win_pct"),
    )


def ordering_tool_adoption(leads: DataFrame) -> DataFrame:
    """Share of leads (with a readable tool list) using each ordering tool, per channel."""
    readable = leads.where(F.col("lead_id").isNotNull() & reads_as_list(F.col("online_ordering_used")))
    base = readable.groupBy("inferred_channel").agg(F.count_distinct("lead_id").alias("_base"))
    using = (
        explode_list(readable.select("lead_id", "inferred_channel", "online_ordering_used"),
                     "online_ordering_used", ["lead_id", "inferred_channel"])
        .select("lead_id", "inferred_channel", normalized(F.col("value")).alias("tool"))
        .where(F.col("tool").isNotNull())
        .groupBy("inferred_channel", "tool")
        .agg(F.count_distinct("lead_id").alias("leads_using"))
    )
    # One row per channel: tiny, safe to broadcast.
    return using.join(F.broadcast(base), "inferred_channel", "inner").select(
        "inferred_channel", "tool", "leads_using",
        percent(F.col("leads_using"), F.col("_base")).alias("share_pct"),
    )
