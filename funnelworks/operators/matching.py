"""Effect of follow-up on demo attendance, from matched pairs of similar demos.

Reps do not follow up at random, so a plain comparison mixes the effect with
the choice.  Each demo gets the probability of being followed up, learned from
what was known when it was set, and every followed-up demo is compared with
the one that was not and has the nearest probability.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.ratios import mean, percent

FEATURES = ["locations", "sales", "has_sales", "set_day", "from_form"]
#: Scores are matched bucket by bucket, so a channel of any size is spread over tasks.
BUCKETS = 1024


def demos(funnel: DataFrame, touches: int) -> DataFrame:
    """One row per channel and deal with a demo: held, followed_up and what was known when it was set."""
    sales = mean(F.col("predicted_sales_with_owner"))
    return funnel.where(F.col("demo_set_date").isNotNull() & F.col("opportunity_id").isNotNull()).groupBy(
        "resolved_channel", "opportunity_id"
    ).agg(
        F.coalesce(F.bool_or("demo_held"), F.lit(False)).alias("held"),
        F.coalesce(F.bool_or(F.col("total_touches") >= touches), F.lit(False)).alias("followed_up"),
        F.coalesce(mean(F.col("location_count")), F.lit(0.0)).alias("locations"),
        F.coalesce(sales, F.lit(0.0)).alias("sales"),
        sales.isNotNull().cast("double").alias("has_sales"),
        F.min(F.unix_date("demo_set_date")).cast("double").alias("set_day"),
        F.max((F.col("inferred_channel") == "inbound").cast("double")).alias("from_form"),
    )


def follow_up_score(rows: DataFrame):
    """Probability of being followed up, as a column over ``rows``.

    Coefficients are rounded, so that sums made in another order give the
    same scores.  With only one outcome every demo has the same score.
    """
    followed, total = rows.agg(F.count_if("followed_up"), F.count("*")).first()
    if followed in (0, total):
        return F.lit(float(followed > 0))
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        rows.withColumn("label", F.col("followed_up").cast("double"))
    )
    model = LogisticRegression(maxIter=100, tol=1e-9).fit(data)
    rounded = lambda x: F.lit(float(f"{x:.4g}"))
    # The day is large beside its effect, so it is measured from the mean.
    centre = {f: float(f"{m:.4g}") for f, m in zip(FEATURES, rows.agg(*[F.avg(f) for f in FEATURES]).first())}
    level = model.intercept + sum(c * centre[f] for f, c in zip(FEATURES, model.coefficients))
    odds = sum(((F.col(f) - centre[f]) * rounded(c) for f, c in zip(FEATURES, model.coefficients)), rounded(level))
    return 1 / (1 + F.exp(-odds))


def nearest_matches(scored: DataFrame) -> DataFrame:
    """(resolved_channel, score, match_id): for every score, the nearest demo that was not followed up.

    The smallest id wins among equally near ones.  Equal scores are one row;
    a bucket is completed by the last candidate before it and the first one
    after it, so the nearest is never missed.
    """
    candidate = F.min(F.when(~F.col("followed_up"), F.col("opportunity_id")))
    scores = scored.groupBy("resolved_channel", "score").agg(candidate.alias("id")).select(
        "resolved_channel", "score", F.when(F.col("id").isNotNull(), F.struct("score", "id")).alias("own"),
        F.floor(F.col("score") * BUCKETS).alias("bucket"),
    )
    # What follows a row is read as what comes before it in falling order: such
    # a frame grows with the rows, while one that ends last is read anew for each.
    preceding = (Window.unboundedPreceding, Window.currentRow)
    by_bucket = Window.partitionBy("resolved_channel")
    edges = scores.groupBy("resolved_channel", "bucket").agg(F.min("own").alias("low"), F.max("own").alias("high")).select(
        "resolved_channel", "bucket",
        F.last("high", ignorenulls=True).over(by_bucket.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("lower"),
        F.last("low", ignorenulls=True).over(by_bucket.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)).alias("upper"),
    )
    inside = Window.partitionBy("resolved_channel", "bucket")
    before = F.last("own", ignorenulls=True).over(inside.orderBy("score").rowsBetween(*preceding))
    after = F.last("own", ignorenulls=True).over(inside.orderBy(F.desc("score")).rowsBetween(*preceding))
    near = scores.join(edges, ["resolved_channel", "bucket"]).select(
        "resolved_channel", "score", F.array(F.coalesce(before, "lower"), F.coalesce(after, "upper")).alias("near")
    )
    ranked = F.transform(
        F.filter("near", lambda c: c.isNotNull()),
        lambda c: F.struct(F.abs(c["score"] - F.col("score")).alias("distance"), c["id"].alias("id")),
    )
    return near.select("resolved_channel", "score", F.array_min(ranked)["id"].alias("match_id"))


def match_follow_ups(rows: DataFrame) -> DataFrame:
    """Demos with their score and, for followed-up ones, the match and whether it was held."""
    keys = ["resolved_channel", "score"]
    matched = rows.join(nearest_matches(rows), keys)
    match_id = F.when(F.col("followed_up"), F.col("match_id"))
    others = rows.select("resolved_channel", F.col("opportunity_id").alias("match_id"), F.col("held").alias("match_held"))
    return matched.withColumn("match_id", match_id).join(others, ["resolved_channel", "match_id"], "left").select(
        "resolved_channel", "opportunity_id", "held", "followed_up", "score", "match_id", "match_held"
    )


def follow_up_effect(matched: DataFrame) -> DataFrame:
    """Per channel, the show rates of followed-up demos, their matches and all others, and both differences."""
    paired = F.col("followed_up") & F.col("match_id").isNotNull()
    rate = lambda held, among: percent(F.count_if(among & F.col(held)), F.count_if(among))
    rates = matched.groupBy("resolved_channel").agg(
        F.count_if(paired).alias("matched_demos"),
        rate("held", paired).alias("followed_up_pct"), rate("match_held", paired).alias("matches_pct"),
        rate("held", F.col("followed_up")).alias("all_followed_up_pct"), rate("held", ~F.col("followed_up")).alias("others_pct"),
    )
    return rates.withColumn("effect_pct", F.col("followed_up_pct") - F.col("matches_pct")).withColumn(
        "unmatched_difference_pct", F.col("all_followed_up_pct") - F.col("others_pct")
    )
