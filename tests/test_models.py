"""Scoring models reach their quality bars on held-out ids."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from funnelworks.operators import models
from funnelworks.plans import analyses
from funnelworks.plans.build import GtmModels


@pytest.fixture(scope="module")
def gtm(spark, sf01):
    return GtmModels.load(spark, sf01)


def auc(df, score, label):
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label).evaluate(df)


def test_lead_scoring(gtm):
    scores = models.lead_scoring_model(gtm.clean_leads, gtm.lead_funnel)
    labels = gtm.lead_funnel.where("lead_id IS NOT NULL AND lead_id <> ''").groupBy("lead_id").agg(
        F.max(F.when(F.col("funnel_stage") == "5_closed_won", 1.0).otherwise(0.0)).alias("label")
    )
    held = scores.join(labels, "lead_id").where("in_holdout")
    assert scores.count() == scores.select("lead_id").distinct().count()
    assert auc(held, "score", "label") >= 0.70
    again = models.lead_scoring_model(gtm.clean_leads, gtm.lead_funnel)
    diff = scores.join(again.withColumnRenamed("score", "s2"), ["lead_id", "in_holdout"]).where("abs(score - s2) > 1e-9")
    assert diff.count() == 0


def test_demo_show(gtm):
    scores = models.demo_show_model(gtm.lead_funnel)
    labels = gtm.lead_funnel.where("demo_set_date IS NOT NULL AND opportunity_id IS NOT NULL").groupBy(
        "opportunity_id").agg(F.max(F.col("demo_held").cast("double")).alias("label"))
    held = scores.join(labels, "opportunity_id").where("in_holdout")
    assert auc(held, "show_probability", "label") >= 0.60


def test_impute_lost_reasons(gtm):
    out = models.impute_lost_reasons(gtm.clean_opportunities)
    held = out.where("in_holdout")
    accuracy = held.select(F.avg((F.col("predicted_reason") == F.col("known_reason")).cast("double"))).first()[0]
    assert accuracy >= 0.55
    standard = set(gtm.rules.standard_lost_reasons)
    assert {r[0] for r in out.select("predicted_reason").distinct().collect()} <= standard


def test_lead_scores_come_from_stored_features(spark, sf001):
    files = analyses.lead_scoring_model(spark, sf001).inputFiles()
    assert files and all("/lead_features/" in f for f in files)
