"""Breaks in the daily flow of new deals."""

from __future__ import annotations

import math
import sys
from datetime import date

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.ratios import ratio

# Tasks get this module's functions with them, so executors do not need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AS_OF = date(2024, 12, 31)


def best_periods(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """First places of the periods with the smallest sum of errors plus ``penalty`` for each period.

    A period has ``least`` values or more; its error is the squared distance
    from its own straight line.  Exact: the best cut of all values up to a
    place follows from the best cuts before it.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    x = np.arange(n, dtype=float)
    # Sums up to each place give the line of any period at once.
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x, values, values * values, x * values)]
    cost, begin = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    cost[0] = 0.0
    for end in range(least, n + 1):
        starts = np.arange(0, end - least + 1)
        size = end - starts
        sx, sxx, sy, syy, sxy = (s[end] - s[starts] for s in sums)
        xx, yy, xy = sxx - sx * sx / size, syy - sy * sy / size, sxy - sx * sy / size
        total = cost[starts] + np.maximum(yy - xy * xy / xx, 0) + penalty
        begin[end] = starts[np.argmin(total)]
        cost[end] = total.min()
    cuts, end = [], n
    while end:
        end = int(begin[end])
        cuts.append(end)
    return cuts[::-1]


def deal_flow_breaks(funnel: DataFrame, as_of: date = AS_OF, least_days: int = 7, strictness: float = 3.0) -> DataFrame:
    """Periods of steady or steadily changing deal flow per channel; each begins with a break.

    Deals are counted per channel and day by Spark.  What reaches one task is
    a channel's days, which the calendar bounds.  The square root evens out
    the noise of counts, so busy and quiet times are cut alike.
    """
    deals = funnel.where(
        F.col("opportunity_id").isNotNull() & (F.year("opportunity_created_date") >= 2000)
        & (F.to_date("opportunity_created_date") <= F.lit(as_of))
    ).groupBy("resolved_channel", "opportunity_id").agg(F.min(F.to_date("opportunity_created_date")).alias("day"))
    counts = deals.groupBy("resolved_channel", "day").agg(F.count("*").alias("deals"))
    first = F.min("day").over(Window.partitionBy("resolved_channel"))
    counts = counts.withColumn("place", F.datediff("day", first))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        days = (as_of - rows["day"].min()).days + 1
        flow = np.zeros(days)
        flow[rows["place"].to_numpy()] = rows["deals"].to_numpy()
        starts = best_periods(2 * np.sqrt(flow), least_days, strictness * math.log(days))
        ends = [*starts[1:], days]
        first_day = pd.Timestamp(rows["day"].min())
        return pd.DataFrame({
            "resolved_channel": rows["resolved_channel"].iloc[0],
            "first_day": [(first_day + pd.Timedelta(days=a)).date() for a in starts],
            "last_day": [(first_day + pd.Timedelta(days=b - 1)).date() for b in ends],
            "deals": [int(flow[a:b].sum()) for a, b in zip(starts, ends)],
        })

    periods = counts.groupBy("resolved_channel").applyInPandas(
        cut, "resolved_channel string, first_day date, last_day date, deals bigint"
    )
    return periods.withColumn("deals_per_day", ratio(F.col("deals"), F.datediff("last_day", "first_day") + 1))
