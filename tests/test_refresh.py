"""The build entry point: all-or-nothing on bad month labels, repeatable."""

import os
import tempfile

import pytest

from funnelworks.plans.refresh import refresh_gtm_models
from funnelworks.sources.schemas import ADVERTISING
from funnelworks.sources.sinks import table_location
from tests.fixtures import golden_raw, money


def write_raw(spark, raw, folder, advertising=None):
    """Store made-up raw tables as Parquet exports in ``folder``."""
    for name, df in (("leads", raw.leads), ("opportunities", raw.opportunities),
                     ("advertising", advertising if advertising is not None else raw.advertising),
                     ("expenses_salary_and_commissions", raw.team_costs)):
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def table_dir(spark):
    before = spark.conf.get("funnelworks.table.dir")
    spark.conf.set("funnelworks.table.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield
    spark.conf.set("funnelworks.table.dir", before)


def test_refresh_twice_gives_same_tables(spark, table_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_raw(spark, golden_raw(spark), folder)
    first = {r.relation: (r.row_count, r.stored) for r in refresh_gtm_models(spark, folder).collect()}
    stored1 = sorted(tuple(r) for r in spark.read.parquet(table_location(spark, "unit_economics")).collect())
    second = {r.relation: (r.row_count, r.stored) for r in refresh_gtm_models(spark, folder).collect()}
    stored2 = sorted(tuple(r) for r in spark.read.parquet(table_location(spark, "unit_economics")).collect())
    assert first == second and stored1 == stored2
    assert first["unit_economics"] == (3, True) and first["channel_performance"] == (2, True)
    assert first["lead_funnel"] == (10, False) and first["monthly_channel_costs"] == (5, False)
    assert spark.table("lead_funnel").count() == 10


def test_bad_month_label_stores_nothing(spark, table_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = golden_raw(spark)
    bad_ads = spark.createDataFrame([("Jan-24", money("1000,00")), ("Janvier 24", money("5,00"))], ADVERTISING)
    write_raw(spark, raw, folder, advertising=bad_ads)
    with pytest.raises(Exception, match="unreadable"):
        refresh_gtm_models(spark, folder)
    assert not os.path.exists(table_location(spark, "unit_economics").replace("file:", ""))
    assert not os.path.exists(table_location(spark, "channel_performance").replace("file:", ""))
