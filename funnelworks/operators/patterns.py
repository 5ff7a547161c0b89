"""Frequent patterns: sequences of items that many rows hold in the same order.

Patterns grow by one item per pass.  Behind a pattern stand the rows that
hold it, each cut to what follows the pattern's first occurrence; rows with
the same rest are one row with added counts.  Only patterns that are frequent
themselves are grown, since a longer one is never more frequent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.lists import list_tokens, normalized, token_value
from funnelworks.functions.ratios import percent
from funnelworks.operators.breakdowns import location_band
from funnelworks.operators.lists import LIST_COLUMNS, lead_outcomes
from funnelworks.sources.sinks import work_dir


def _stored(df: DataFrame) -> DataFrame:
    """Write one pass to the shared work folder, so the next starts from files and survives lost executors."""
    path = f"{work_dir(df.sparkSession)}/patterns-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frequent_sequences(rows: DataFrame, items: str, counts: list[str], least: Column | float) -> DataFrame:
    """(pattern, *counts) of every non-empty sequence whose first count is at least ``least``.

    ``items`` is an array column.  A row holds a pattern if the pattern's
    items occur in it in this order, with others between them or not, and
    adds its ``counts`` once.
    """
    sums = [F.sum(c).alias(c) for c in counts]
    held = _stored(rows.groupBy(F.col(items).alias("rest")).agg(*sums)).withColumn("pattern", F.array().cast("array<string>"))
    found = None
    while True:
        item = F.explode(F.array_distinct("rest")).alias("item")
        grown = held.select("pattern", "rest", *counts, item).select(
            F.array_append("pattern", F.col("item")).alias("pattern"),
            F.slice("rest", F.array_position("rest", F.col("item")).cast("int") + 1, F.size("rest")).alias("rest"), *counts,
        )
        frequent = _stored(grown.groupBy("pattern").agg(*sums).where(F.col(counts[0]) >= least))
        if frequent.isEmpty():
            return frequent if found is None else found
        found = frequent if found is None else found.unionByName(frequent)
        # Rests are moved only for patterns that will be grown: most new patterns are rare.
        growing = grown.where(F.size("rest") > 0).join(frequent.select("pattern"), "pattern", "left_semi")
        held = _stored(growing.groupBy("pattern", "rest").agg(*sums))


def winning_stage_paths(history: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stage sequences that at least ``min_share`` of all deals pass through, and how often they end in a win.

    A deal's steps are its stages before the first closed one, which is its
    outcome; a NULL stage is no step.  Of periods that start together the one
    that ends first comes first.
    """
    history = history.withColumn("at", F.struct("valid_from", F.col("valid_to").isNull().alias("current"), "valid_to"))
    closed = F.col("stage_name").isin("Closed Won", "Closed Lost")
    steps = history.groupBy("opportunity_id").agg(
        F.min(F.when(closed, F.struct("at", "stage_name"))).alias("end"),
        F.collect_list(F.when(F.col("stage_name").isNotNull(), F.struct("at", "stage_name"))).alias("steps"),
    )
    open_steps = F.filter("steps", lambda s: F.col("end").isNull() | (s["at"] < F.col("end.at")))
    deals = steps.select(
        F.transform(F.array_sort(open_steps), lambda s: s["stage_name"]).alias("steps"), F.lit(1).alias("deals"),
        F.coalesce(F.col("end.stage_name") == "Closed Won", F.lit(False)).cast("int").alias("won"),
        F.coalesce(F.col("end.stage_name") == "Closed Lost", F.lit(False)).cast("int").alias("lost"),
    )
    least = min_share * history.select("opportunity_id").distinct().count()
    return frequent_sequences(deals, "steps", ["deals", "won", "lost"], max(least, 1)).select(
        F.col("pattern").alias("path"), "deals", "won", "lost",
        percent(F.col("won"), F.col("won") + F.col("lost")).alias("win_rate_pct"),
    )


def lead_traits(leads: DataFrame) -> DataFrame:
    """(lead_id, traits): the listed values and location bands of each lead, distinct and in order."""
    # One array per row of the export, so that a lead is one row, not one for each value, where rows move.
    listed = [
        F.coalesce(
            F.transform(list_tokens(F.col(c)), lambda t: F.concat(F.lit(f"{c}:"), normalized(token_value(t)))),
            F.array().cast("array<string>"),
        )
        for c in LIST_COLUMNS
    ]
    band = F.array(F.concat(F.lit("location_band:"), location_band(F.col("location_count"))))
    return leads.where(F.col("lead_id").isNotNull() & (F.col("lead_id") != "")).select(
        "lead_id", F.array_compact(F.concat(band, *listed)).alias("traits")
    ).groupBy("lead_id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("traits")))).alias("traits"))


def ideal_customer_profiles(leads: DataFrame, funnel: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Sets of traits that at least ``min_share`` of all leads have together, and how often these leads are won.

    A lead's traits are in order, so each set of them is one sequence.
    Traits rarer than the share can be in no set and are left out first.
    """
    rows = _stored(lead_traits(leads).join(lead_outcomes(funnel), "lead_id").select("traits", F.col("won").cast("int").alias("won")))
    total, won = rows.agg(F.count("*"), F.sum("won")).first()
    least = max(min_share * total, 1)
    # Each lead has few traits, so few can reach the share.
    common = [r["trait"] for r in rows.select(F.explode("traits").alias("trait")).groupBy("trait").count().where(F.col("count") >= least).collect()]
    known = F.array(*[F.lit(t) for t in common]).cast("array<string>")
    kept = rows.select(F.filter("traits", lambda t: F.array_contains(known, t)).alias("traits"), F.lit(1).alias("leads"), "won")
    sets = frequent_sequences(kept, "traits", ["leads", "won"], least)
    win_pct = percent(F.col("won"), F.col("leads"))
    return sets.select(
        F.col("pattern").alias("traits"), "leads", "won", win_pct.alias("win_pct"),
        F.try_divide(win_pct, F.lit(100.0 * won / total if total else None).cast("double")).alias("lift"),
    )
