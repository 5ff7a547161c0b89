"""Row selections: reproducible samples and top-k prospect lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.parsing import present
from funnelworks.operators.funnel import estimated_annual_ltv
from funnelworks.settings import DEFAULT_RULES, FunnelRules

_SCALE = 1_000_000_000


def stratified_lead_sample(leads: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every row of about ``fraction`` of the distinct lead ids.

    Each id is kept or not by a seeded hash of the id, so all its rows share
    the choice, channels are sampled in proportion, and the same seed and
    input give the same sample without any shuffle.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("lead_id")), F.lit(_SCALE))
    chosen = F.col("lead_id").isNotNull() & (bucket < F.lit(int(round(fraction * _SCALE))))
    return leads.where(chosen).withColumn("sample_channel", F.col("inferred_channel"))


def high_value_outbound_prospects(leads: DataFrame, top_n: int = 100,
                                  rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """The ``top_n`` unconverted outbound leads with the highest predicted sales."""
    outbound_prediction = F.when(
        F.col("inferred_channel") == F.lit("outbound"), F.col("predicted_sales_with_owner")
    )
    per_lead = leads.where(present("lead_id")).groupBy("lead_id").agg(
        F.bool_or("is_converted").alias("_converted"),
        F.max(outbound_prediction).alias("predicted_sales_with_owner"),
    )
    candidates = per_lead.where(~F.col("_converted") & F.col("predicted_sales_with_owner").isNotNull())
    # orderBy + limit plans as a per-partition top-k merged once: no global sort.
    top = candidates.orderBy(F.desc("predicted_sales_with_owner"), F.asc("lead_id")).limit(top_n)
    rank = Window.orderBy(F.desc("predicted_sales_with_owner"), F.asc("lead_id"))
    return top.select(
        F.row_number().over(rank).cast("int").alias("prospect_rank"),
        "lead_id",
        "predicted_sales_with_owner",
        estimated_annual_ltv(F.col("predicted_sales_with_owner"), rules).alias("estimated_annual_ltv"),
    )
