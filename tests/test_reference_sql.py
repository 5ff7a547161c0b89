"""Spark jobs against their reference SQL run by DuckDB on the same tables."""

import math
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from funnelworks.plans import (
    analyses,
    analyses_sql,
    changes,
    changes_sql,
    insights,
    insights_sql,
    lists_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    refresh,
)

TABLES = ["leads", "opportunities", "advertising", "expenses_salary_and_commissions", "lead_updates",
          "opportunity_updates", "account_executive_costs", "form_submissions", "subscriptions"]

CASES = {
    "clean_leads": (models.clean_leads, models_sql.CLEAN_LEADS_SQL),
    "clean_opportunities": (models.clean_opportunities, models_sql.CLEAN_OPPORTUNITIES_SQL),
    "clean_ad_spend": (models.clean_ad_spend, models_sql.CLEAN_AD_SPEND_SQL),
    "clean_team_costs": (models.clean_team_costs, models_sql.CLEAN_TEAM_COSTS_SQL),
    "lead_funnel": (models.lead_funnel, models_sql.LEAD_FUNNEL_SQL),
    "monthly_channel_costs": (models.monthly_channel_costs, models_sql.MONTHLY_CHANNEL_COSTS_SQL),
    "unit_economics": (models.unit_economics, models_sql.UNIT_ECONOMICS_SQL),
    "channel_performance": (models.channel_performance, models_sql.CHANNEL_PERFORMANCE_SQL),
    "refresh_gtm_models": (refresh.refresh_gtm_models, models_sql.REFRESH_GTM_MODELS_SQL),
}


for _const in dir(analyses_sql):
    if _const.endswith("_SQL"):
        _name = _const[: -len("_SQL")].lower()
        _job = getattr(analyses, _name, None) or getattr(quality, _name)
        CASES[_name] = (_job, getattr(analyses_sql, _const))


for _const in dir(changes_sql):
    if _const.endswith("_SQL"):
        _name = _const[: -len("_SQL")].lower()
        CASES[_name] = (getattr(changes, _name), getattr(changes_sql, _const))


for _const in dir(quality_sql):
    if _const.endswith("_SQL"):
        _name = _const[: -len("_SQL")].lower()
        CASES[_name] = (getattr(quality, _name), getattr(quality_sql, _const))


for _const in dir(lists_sql):
    if _const.endswith("_SQL"):
        _name = _const[: -len("_SQL")].lower()
        CASES[_name] = (getattr(analyses, _name), getattr(lists_sql, _const))


for _const in dir(insights_sql):
    if _const.endswith("_SQL") and hasattr(insights, _const[: -len("_SQL")].lower()):
        _name = _const[: -len("_SQL")].lower()
        CASES[_name] = (getattr(insights, _name), getattr(insights_sql, _const))


def norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        v = v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    return v


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(v) for v in row) for row in rel.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(spark, data_root, scale, name):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, scale)
    df = job(spark, data_dir)
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(norm(v) for v in row) for row in df.collect()]
    assert Counter(got) == Counter(expected)
    if name in ("unit_economics", "channel_performance"):
        assert got == expected  # both are sorted by their keys
