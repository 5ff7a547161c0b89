"""Predictive models: lead scoring, demo show-up and lost-reason imputation.

Features are built with native column expressions, one row per distinct id;
training and scoring use Spark ML pipelines, which fit with distributed
aggregations and score partition by partition.  Ids whose last character is
a digit are held out of training so the scores can be checked honestly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.lists import list_tokens
from funnelworks.functions.parsing import present
from funnelworks.operators.breakdowns import WON_STAGE_LABEL, delay_bucket
from funnelworks.settings import DEFAULT_RULES, FunnelRules


def holdout(id_col: str) -> Column:
    """Ids ending in a digit are held out of training."""
    return F.coalesce(F.col(id_col).rlike(r"[0-9]$"), F.lit(False))


def _num(name: str, expr: Column) -> list[Column]:
    """A numeric feature with NULL as 0 plus a NULL indicator."""
    return [F.coalesce(expr.cast("double"), F.lit(0.0)).alias(name),
            F.when(expr.isNull(), 1.0).otherwise(0.0).alias(f"{name}_missing")]


def _classifier(numeric: list[str], categorical: list[str], label: str, *, text: str | None = None,
                family: str = "binomial", reg: float = 0.01) -> Pipeline:
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
        encoded.append(f"{c}_vec")
    if text is not None:
        stages.append(RegexTokenizer(inputCol=text, outputCol="_words", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True))
        stages.append(HashingTF(inputCol="_words", outputCol="_tf", numFeatures=1 << 12))
        stages.append(IDF(inputCol="_tf", outputCol="_tfidf"))
        encoded.append("_tfidf")
    stages.append(VectorAssembler(inputCols=numeric + encoded, outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=reg,
                                     elasticNetParam=0.0, family=family, standardization=True))
    return Pipeline(stages=stages)


def _list_size(c: str) -> Column:
    return F.size(list_tokens(F.col(c)))


def lead_features(leads: DataFrame) -> DataFrame:
    """One row per distinct present lead id with outcome-free features."""
    rows = leads.where(present("lead_id"))
    per_lead = rows.groupBy("lead_id").agg(
        F.max(F.when(F.col("inferred_channel") == "inbound", 1.0).otherwise(0.0)).alias("inbound"),
        F.max("total_touches").alias("touches"),
        F.max("sales_call_count").alias("calls"),
        F.max("sales_text_count").alias("texts"),
        F.max("sales_email_count").alias("emails"),
        F.max("location_count").alias("locations"),
        F.max("predicted_sales_with_owner").alias("prediction"),
        F.max(F.col("connected_with_decision_maker").cast("double")).alias("decision_maker"),
        F.max("days_to_first_contact").alias("days_to_contact"),
        F.max(F.col("first_meeting_booked_date").isNotNull().cast("double")).alias("meeting_booked"),
        F.max(F.col("first_text_sent_date").isNotNull().cast("double")).alias("text_sent"),
        F.max(F.datediff("last_sales_activity_date", "first_sales_call_date")).alias("activity_span"),
        F.max(_list_size("marketplaces_used")).alias("n_marketplaces"),
        F.max(_list_size("online_ordering_used")).alias("n_tools"),
        F.max(_list_size("cuisine_types")).alias("n_cuisines"),
    )
    return per_lead.select(
        "lead_id",
        *_num("inbound", F.col("inbound")),
        *_num("touches", F.col("touches")),
        *_num("calls", F.col("calls")),
        *_num("texts", F.col("texts")),
        *_num("emails", F.col("emails")),
        *_num("locations", F.log1p(F.col("locations"))),
        *_num("predicted_sales", F.log1p(F.greatest(F.col("prediction").cast("double"), F.lit(0.0)))),
        *_num("decision_maker", F.col("decision_maker")),
        *_num("days_to_contact", F.col("days_to_contact")),
        *_num("meeting_booked", F.col("meeting_booked")),
        *_num("text_sent", F.col("text_sent")),
        *_num("activity_span", F.col("activity_span")),
        *_num("n_marketplaces", F.col("n_marketplaces")),
        *_num("n_tools", F.col("n_tools")),
        *_num("n_cuisines", F.col("n_cuisines")),
    )


def lead_scoring_model(leads: DataFrame, funnel: DataFrame,
                       store: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Score every distinct lead id by its likelihood of becoming a won customer.

    Training reads the features several times and scoring once more, so
    ``store`` may keep them and return what it kept.
    """
    labels = funnel.where(present("lead_id")).groupBy("lead_id").agg(
        F.max(F.when(F.col("funnel_stage") == WON_STAGE_LABEL, 1.0).otherwise(0.0)).alias("label")
    )
    data = store(lead_features(leads).join(labels, "lead_id", "inner").withColumn("in_holdout", holdout("lead_id")))
    numeric = [c for c in data.columns if c not in ("lead_id", "label", "in_holdout")]
    model = _classifier(numeric, [], "label").fit(data.where(~F.col("in_holdout")))
    scored = model.transform(data)
    return scored.select("lead_id", vector_to_array("probability")[1].alias("score"), "in_holdout")


def demo_features(funnel: DataFrame) -> DataFrame:
    """One row per distinct opportunity with a demo date; facts known before the demo."""
    demos = funnel.where(F.col("demo_set_date").isNotNull() & F.col("opportunity_id").isNotNull())
    delay = F.datediff(F.col("demo_time").cast("date"), F.col("demo_set_date"))
    # Year typos put some delays hundreds of years away; clip to a month.
    clipped = F.least(F.greatest(delay, F.lit(-1)), F.lit(31))
    per_deal = demos.groupBy("opportunity_id").agg(
        F.max(F.col("demo_held").cast("double")).alias("label"),
        F.max(clipped).alias("delay"),
        F.max(delay_bucket(F.col("demo_set_date"), F.col("demo_time"))).alias("delay_bucket"),
        F.max(F.col("demo_time").isNull().cast("double")).alias("unscheduled"),
        F.max("days_to_demo").alias("days_to_demo"),
        F.max(F.hour("demo_time")).alias("demo_hour"),
        F.max(F.dayofweek("demo_time")).alias("demo_dow"),
        F.max("total_touches").alias("touches"),
        F.max("location_count").alias("locations"),
        F.max("predicted_sales_with_owner").alias("prediction"),
        F.max(F.col("connected_with_decision_maker").cast("double")).alias("decision_maker"),
        F.max("days_to_first_contact").alias("days_to_contact"),
        F.max("resolved_channel").alias("channel"),
        F.max("opp_attributed_channel").alias("attributed"),
        F.max(F.coalesce(F.col("business_issue"), F.lit("<none>"))).alias("issue"),
    )
    return per_deal.select(
        "opportunity_id", "label", "channel", "attributed", "issue", "delay_bucket",
        *_num("delay", F.col("delay")),
        *_num("unscheduled", F.col("unscheduled")),
        *_num("days_to_demo", F.col("days_to_demo")),
        *_num("demo_hour", F.col("demo_hour")),
        *_num("demo_dow", F.col("demo_dow")),
        *_num("touches", F.col("touches")),
        *_num("locations", F.log1p(F.col("locations"))),
        *_num("predicted_sales", F.log1p(F.greatest(F.col("prediction").cast("double"), F.lit(0.0)))),
        *_num("decision_maker", F.col("decision_maker")),
        *_num("days_to_contact", F.col("days_to_contact")),
    )


def demo_show_model(funnel: DataFrame) -> DataFrame:
    """Probability that each scheduled demo is held."""
    data = demo_features(funnel).withColumn("in_holdout", holdout("opportunity_id"))
    categorical = ["channel", "attributed", "issue", "delay_bucket"]
    numeric = [c for c in data.columns if c not in ("opportunity_id", "label", "in_holdout", *categorical)]
    model = _classifier(numeric, categorical, "label").fit(data.where(~F.col("in_holdout")))
    return model.transform(data).select(
        "opportunity_id", vector_to_array("probability")[1].alias("show_probability"), "in_holdout"
    )


def impute_lost_reasons(opportunities: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Predict one of the standard lost reasons for every lost deal from its notes and facts."""
    reasons = list(rules.standard_lost_reasons)
    lost = opportunities.where(F.col("is_closed_lost") & F.col("opportunity_id").isNotNull())
    known = F.when(F.col("lost_reason").isin(*reasons), F.col("lost_reason"))
    per_deal = lost.groupBy("opportunity_id").agg(
        F.max(known).alias("known_reason"),
        # Every different note of the deal; repeats are dropped map-side, so a
        # deal on many rows gathers only its distinct notes.
        F.array_join(F.array_sort(F.collect_set("closed_lost_notes")), " ").alias("notes"),
        F.max(F.col("demo_held").cast("double")).alias("held"),
        F.max(F.col("demo_time").isNull().cast("double")).alias("no_demo_time"),
        F.max("days_to_close").alias("days_to_close"),
        F.max(F.coalesce(F.col("business_issue"), F.lit("<none>"))).alias("issue"),
        F.max("attributed_channel").alias("attributed"),
    )
    # Class index i is the i-th standard reason, so every prediction maps back to one.
    label = F.lit(None).cast("double")
    for i, reason in enumerate(reasons):
        label = F.when(F.col("known_reason") == reason, F.lit(float(i))).otherwise(label)
    data = per_deal.select(
        "opportunity_id", "known_reason", "notes", "issue", "attributed",
        label.alias("label"),
        *_num("held", F.col("held")),
        *_num("no_demo_time", F.col("no_demo_time")),
        *_num("days_to_close", F.col("days_to_close")),
    ).withColumn("in_holdout", F.col("known_reason").isNotNull() & holdout("opportunity_id"))
    numeric = ["held", "held_missing", "no_demo_time", "no_demo_time_missing", "days_to_close",
               "days_to_close_missing"]
    train = data.where(F.col("label").isNotNull() & ~F.col("in_holdout"))
    model = _classifier(numeric, ["issue", "attributed"], "label", text="notes", family="multinomial").fit(train)
    names = F.array(*[F.lit(r) for r in reasons])
    return model.transform(data).select(
        "opportunity_id",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_reason"),
        "known_reason",
        "in_holdout",
    )
