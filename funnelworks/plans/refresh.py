"""The build entry point: every model from the four raw exports.

Cleaned and intermediate relations are published by name; both reports are
written as whole tables; the declared key tests run afterwards.  The cost
exports are validated before anything is written, so an unreadable month
label fails the run with nothing stored.  A rerun rebuilds from scratch and
stores the same tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from funnelworks.operators import audits
from funnelworks.operators.economics import CHANNEL_PERFORMANCE_KEYS, UNIT_ECONOMICS_KEYS
from funnelworks.plans.build import GtmModels
from funnelworks.plans.quality import key_test_relations
from funnelworks.sources.sinks import publish, write_table

LOG = logging.getLogger(__name__)

PUBLISHED = [
    "clean_leads",
    "clean_opportunities",
    "clean_ad_spend",
    "clean_team_costs",
    "lead_funnel",
    "monthly_channel_costs",
]

BUILD_SCHEMA = StructType(
    [
        StructField("relation", StringType(), False),
        StructField("row_count", LongType(), False),
        StructField("stored", BooleanType(), False),
    ]
)


def refresh_gtm_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all eight models; one row per relation with its row count."""
    m = GtmModels.load(spark, data_dir)
    counts: dict[str, int] = {}
    # Month labels are read first: a bad label raises here, before any write.
    for name in ("clean_ad_spend", "clean_team_costs"):
        counts[name] = getattr(m, name).agg(F.count("*"), F.max("expense_month")).first()[0]
    funnel = m.keep_funnel()
    for name in PUBLISHED:
        publish(getattr(m, name), name)
    stored = {
        "unit_economics": write_table(m.unit_economics, spark, "unit_economics", UNIT_ECONOMICS_KEYS, small=True),
        "channel_performance": write_table(
            m.channel_performance, spark, "channel_performance", CHANNEL_PERFORMANCE_KEYS, small=True
        ),
    }
    counts["lead_funnel"] = funnel.count()
    for name in PUBLISHED:
        if name not in counts:
            counts[name] = getattr(m, name).count()
    for name, df in stored.items():
        counts[name] = df.count()
    tests = audits.run_data_tests(key_test_relations(m)).collect()
    failed = [f"{t['relation']}.{t['column_name']} {t['test']}" for t in tests if t["status"] != "pass"]
    if failed:
        LOG.warning("funnel models built; key tests failing: %s", ", ".join(failed))
    funnel.unpersist()
    rows = [(name, counts[name], name in stored) for name in PUBLISHED + list(stored)]
    return spark.createDataFrame(rows, BUILD_SCHEMA)
