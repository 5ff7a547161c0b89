"""Funnel metrics defined once and grouped by whatever the report needs.

Counts are exact distinct counts of lead or opportunity ids.  Conditional
counts use ``count(DISTINCT id) FILTER (WHERE ...)``: Catalyst expands each
row once per distinct column rather than once per condition, and the expanded
rows are combined map-side before the shuffle, so a hot opportunity id is
collapsed to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelworks.functions.ratios import mean


def distinct_ids(id_col: str, where: str | None = None) -> Column:
    """Exact number of distinct non-NULL ids, optionally among rows matching ``where``."""
    if where is None:
        return F.count_distinct(F.col(id_col))
    return F.expr(f"count(DISTINCT {id_col}) FILTER (WHERE {where})")


def opportunity_counts() -> dict[str, Column]:
    return {
        "total_opportunities": distinct_ids("opportunity_id"),
        "demos_set": distinct_ids("opportunity_id", "demo_set_date IS NOT NULL"),
        "demos_held": distinct_ids("opportunity_id", "demo_held"),
    }


def won_lost_counts() -> dict[str, Column]:
    return {
        "closed_won": distinct_ids("opportunity_id", "is_closed_won"),
        "closed_lost": distinct_ids("opportunity_id", "is_closed_lost"),
    }


def won_ltv_values() -> Column:
    """estimated_annual_ltv on won rows, NULL elsewhere."""
    return F.when(F.col("is_closed_won"), F.col("estimated_annual_ltv"))


def won_ltv_sum() -> Column:
    return F.sum(won_ltv_values())


def won_ltv_mean() -> Column:
    return mean(won_ltv_values())


def named(measures: dict[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in measures.items()]


__all__ = [
    "distinct_ids",
    "opportunity_counts",
    "won_lost_counts",
    "won_ltv_sum",
    "won_ltv_mean",
    "won_ltv_values",
    "mean",
    "named",
]
