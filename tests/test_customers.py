"""Customer value, fully loaded CAC and key repair on small hand-made tables."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from funnelworks.operators import repair, retention, trends

# Made-up deals and amounts; the expected figures are worked out by hand.


def test_multi_year_ltv(spark):
    funnel = spark.createDataFrame(
        [("inbound", "a", 6000.0), ("inbound", "a", 6000.0), ("inbound", "b", 12000.0), ("outbound", "c", 1200.0),
         ("outbound", None, 9.0)],
        "resolved_channel string, opportunity_id string, estimated_annual_ltv double",
    )
    subscriptions = spark.createDataFrame(
        [("a", date(2024, 1, 1), date(2024, 6, 1)), ("a", date(2024, 1, 1), date(2024, 6, 1)),
         ("b", date(2024, 1, 1), None), ("c", date(2024, 1, 1), None), (None, date(2024, 1, 1), None),
         ("unknown", date(2024, 1, 1), None)],
        "opportunity_id string, started_on date, cancelled_on date",
    )
    rows = {r["resolved_channel"]: r for r in
            retention.multi_year_ltv(funnel, subscriptions, as_of=date(2024, 6, 1), years=(1,)).collect()}
    assert set(rows) == {"inbound", "outbound"}
    # One of two customers left within ten months of subscription.
    assert rows["inbound"]["monthly_churn"] == pytest.approx(0.1)
    months = sum(0.9**m for m in range(12))
    assert rows["inbound"]["expected_months"] == pytest.approx(months)
    assert rows["inbound"]["lifetime_value"] == pytest.approx(9000 / 12 * months)
    assert rows["outbound"]["lifetime_value"] == pytest.approx(1200)


def test_fully_loaded_cac(spark):
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    report = spark.createDataFrame(
        [(may, "inbound", 30, 2, 100.0, 50.0), (may, "outbound", 10, 0, 80.0, None), (june, "inbound", 5, 1, 10.0, 10.0)],
        "month date, channel string, total_opportunities long, closed_won long, total_channel_cost double, cac double",
    )
    costs = spark.createDataFrame([(may, 400.0)], "expense_month date, executive_team_cost double")
    rows = {(r["month"], r["channel"]): (r["executive_cost"], r["fully_loaded_cac"])
            for r in trends.fully_loaded_cac(report, costs).collect()}
    assert rows == {(may, "inbound"): (300.0, 200.0), (may, "outbound"): (100.0, None), (june, "inbound"): (None, None)}


def test_key_repair_keeps_the_current_row_and_accounts_for_the_rest(spark):
    raw = spark.createDataFrame(
        [("a", 1), ("a", 3), ("a", 3), ("a", None), ("b", None), ("b", None), (None, 7), (None, 7), ("", 8)],
        "deal string, version long",
    )
    keys = repair.KeyRepair(repair.count_rows(raw), "deal", [F.col("version")])
    assert sorted(map(tuple, keys.repaired.collect())) == [("a", 3), ("b", None)]
    assert Counter(map(tuple, keys.removed.collect())) == Counter([
        ("a", 3, "repeat", 1), ("a", 1, "superseded", 1), ("a", None, "superseded", 1), ("b", None, "repeat", 1),
        (None, 7, "missing_key", 2), ("", 8, "missing_key", 1),
    ])


def test_key_repair_moves_the_rows_once(spark, capsys):
    raw = spark.createDataFrame(
        [("a", 1), ("a", 3), ("a", 3), ("a", None), ("b", None), (None, 7), (None, 7), ("", 8)], "deal string, version long"
    )
    dealt, plain = (repair.KeyRepair(repair.count_rows(raw, *key), "deal", [F.col("version")]) for key in (["deal"], []))
    for rows in ("repaired", "removed"):
        assert Counter(map(tuple, getattr(dealt, rows).collect())) == Counter(map(tuple, getattr(plain, rows).collect()))
    dealt.ranked.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_current_rows_of_the_exports(spark):
    deals = spark.createDataFrame(
        [("d", "Demo Set", "2025-01-01"), ("d", "Closed Won", "2024-01-01"), ("d", "Closed Lost", "2024-02-01"),
         ("d", None, None)],
        "opportunity_id string, stage_name string, close_date string",
    )
    kept = repair.KeyRepair(repair.count_rows(deals), "opportunity_id", repair.opportunity_currency()).repaired
    assert [r["stage_name"] for r in kept.collect()] == ["Closed Lost"]
