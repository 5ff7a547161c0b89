"""Daily demo outcomes from the opportunity change stream with a watermark.

The watermark after extract run ``b`` is the greatest ``modified_at`` seen in
runs up to ``b`` minus two days; a row of run ``b`` whose ``modified_at`` is
below the watermark left by the runs before it arrives too late and is
dropped.  The event-time clock keeps the greatest ``modified_at`` of each run,
so it does not matter in how many files or micro-batches a run arrives.  It is
versioned by micro-batch next to the state: a replayed batch sees exactly the
clock it saw the first time and a restart gives the same result.  Kept rows are reduced to the latest version per deal (exact
repeats collapse in the same maximum) and merged into versioned state, from
which the daily counts are derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks.functions.parsing import flag_true, wall_clock_timestamp
from funnelworks.streaming import state

LATENESS = "INTERVAL 2 DAYS"


def latest_per_deal(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("opportunity_id").isNotNull())
        .groupBy("opportunity_id")
        .agg(F.max(F.struct("modified_at", "batch_id", "is_deleted", "demo_time", "demo_held")).alias("_v"))
        .select("opportunity_id", "_v")
    )


def daily_outcomes(latest: DataFrame) -> DataFrame:
    live = latest.where(~F.col("_v.is_deleted"))
    day = wall_clock_timestamp(F.col("_v.demo_time")).cast("date")
    held = flag_true(F.col("_v.demo_held"))
    return (
        live.select(day.alias("demo_day"), held.alias("_held"))
        .where(F.col("demo_day").isNotNull())
        .groupBy("demo_day")
        .agg(
            F.count_if("_held").alias("demos_held"),
            F.count_if(~F.col("_held")).alias("demos_not_held"),
            F.count(F.lit(1)).alias("opportunities"),
        )
    )


def run_daily_demo_outcomes(spark: SparkSession, stream: DataFrame, state_root: str, checkpoint: str) -> DataFrame:
    clock_root = f"{state_root}_run_clock"

    def apply(batch: DataFrame, epoch_id: int) -> None:
        clock = state.read_before(spark, clock_root, epoch_id)
        seen = batch.groupBy("batch_id").agg(F.max("modified_at").alias("max_seen"))
        runs = seen if clock is None else clock.unionByName(seen)
        new_clock = runs.groupBy("batch_id").agg(F.max("max_seen").alias("max_seen"))
        # One row per extract run: small enough for every task.
        before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        limits = new_clock.select("batch_id", (F.max("max_seen").over(before) - F.expr(LATENESS)).alias("_watermark"))
        kept = (
            batch.join(F.broadcast(limits), "batch_id")
            .where(F.col("_watermark").isNull() | (F.col("modified_at") >= F.col("_watermark")))
            .select(batch.columns)
        )
        current = state.read_before(spark, state_root, epoch_id)
        fresh = latest_per_deal(kept)
        merged = fresh if current is None else current.unionByName(fresh)
        state.commit(merged.groupBy("opportunity_id").agg(F.max("_v").alias("_v")), state_root, epoch_id)
        state.commit(new_clock.coalesce(1), clock_root, epoch_id)

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = state.read_latest(spark, state_root)
    if latest is None:
        latest = latest_per_deal(spark.createDataFrame([], stream.schema))
    return daily_outcomes(latest)
