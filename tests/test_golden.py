"""Hand-worked expected values of the funnel, costs and both reports."""

from datetime import date
from decimal import Decimal

import pytest

from funnelworks.plans.build import GtmModels
from tests.fixtures import golden_raw, rows_by


@pytest.fixture(scope="module")
def models(spark):
    return GtmModels(golden_raw(spark))


def test_funnel_rows(models):
    funnel = rows_by(models.lead_funnel, "lead_id")
    assert len(funnel) == 10
    expect = {
        "L1": ("inbound", "5_closed_won", Decimal("6600.3000")),
        "L2": ("inbound", "5_closed_won", None),
        "L3": ("outbound", "4_closed_lost_after_demo", None),
        "L4": ("outbound", "3_closed_lost_no_demo", Decimal("6000.0000")),
        "L5": ("inbound", "2_open_opportunity", Decimal("7200.0000")),
        "L6": ("outbound", "2_open_opportunity", None),
        "L7": ("outbound", "5_closed_won", Decimal("9000.0000")),
        "L8": ("outbound", "5_closed_won", Decimal("7500.0000")),
        "L9": ("inbound", "2_open_opportunity", None),
        "L10": ("outbound", "1_lead_only", None),
    }
    for lead_id, (channel, stage, ltv) in expect.items():
        row = funnel[lead_id]
        assert (row["resolved_channel"], row["funnel_stage"], row["estimated_annual_ltv"]) == (
            channel,
            stage,
            ltv,
        ), lead_id
    assert funnel["L1"]["days_to_first_contact"] == 1
    assert funnel["L3"]["days_to_first_contact"] == -1
    assert all(funnel[k]["days_to_first_contact"] is None for k in expect if k not in ("L1", "L3"))


def test_costs(models):
    costs = rows_by(models.monthly_channel_costs, "expense_month", "channel")
    assert len(costs) == 5
    assert costs[(date(2024, 1, 1), "inbound")]["total_channel_cost"] == Decimal("1500.00")
    assert costs[(date(2024, 2, 1), "inbound")]["total_channel_cost"] == Decimal("3000.00")
    assert costs[(date(2024, 3, 1), "outbound")]["total_channel_cost"] == Decimal("300.00")
    assert (date(2024, 3, 1), "inbound") not in costs


def test_unit_economics(models):
    rows = models.unit_economics.collect()
    assert [(r["month"], r["channel"]) for r in rows] == [
        (date(2024, 1, 1), "inbound"),
        (date(2024, 2, 1), "outbound"),
        (date(2024, 3, 1), "inbound"),
    ]
    jan, feb, mar = (r.asDict() for r in rows)
    assert [jan[k] for k in ("total_leads", "total_opportunities", "demos_set", "demos_held",
                             "demos_not_held", "closed_won", "closed_lost", "open_pipeline")] == [2, 2, 2, 2, 0, 2, 0, 0]
    assert [feb[k] for k in ("total_leads", "total_opportunities", "demos_set", "demos_held",
                             "demos_not_held", "closed_won", "closed_lost", "open_pipeline")] == [4, 3, 2, 2, 1, 1, 2, 0]
    assert [mar[k] for k in ("total_leads", "total_opportunities", "demos_set", "demos_held",
                             "demos_not_held", "closed_won", "closed_lost", "open_pipeline")] == [1, 1, 1, 0, 1, 0, 0, 1]
    assert jan["total_estimated_annual_revenue"] == Decimal("6600.3000")
    assert feb["total_estimated_annual_revenue"] == Decimal("16500.0000")
    assert mar["total_estimated_annual_revenue"] is None
    assert feb["avg_ltv_per_won_deal"] == pytest.approx(8250)
    assert jan["avg_predicted_monthly_sales"] == pytest.approx(1000.5)
    assert feb["avg_touches_per_lead"] == pytest.approx(4.5)
    assert jan["avg_days_to_close"] == pytest.approx(15)
    assert feb["avg_days_to_close"] == pytest.approx(8)
    assert mar["avg_days_to_close"] is None
    assert jan["cac"] == pytest.approx(750)
    assert feb["cac"] == pytest.approx(900)
    assert jan["ltv_to_cac_ratio"] == pytest.approx(8.8004)
    assert feb["ltv_to_cac_ratio"] == pytest.approx(9.166667, rel=1e-6)
    assert (feb["cost_per_lead"], feb["cost_per_opportunity"], feb["cost_per_demo"]) == pytest.approx((225, 300, 450))
    assert mar["total_channel_cost"] is None and mar["cac"] is None


def test_channel_performance(models):
    rows = models.channel_performance.collect()
    assert [r["channel"] for r in rows] == ["inbound", "outbound"]
    inbound, outbound = (r.asDict() for r in rows)
    counts = ("total_leads", "converted_leads", "total_opportunities", "demos_set", "demos_held",
              "closed_won", "closed_lost")
    assert [inbound[k] for k in counts] == [4, 4, 3, 3, 2, 2, 0]
    assert [outbound[k] for k in counts] == [6, 5, 4, 2, 2, 1, 2]
    rates = ("lead_to_opp_rate_pct", "opp_to_demo_set_rate_pct", "demo_set_to_held_rate_pct",
             "demo_held_to_won_rate_pct", "win_rate_pct")
    assert [inbound[k] for k in rates] == [100.0, 100.0, 66.67, 100.0, 100.0]
    assert [outbound[k] for k in rates] == [83.33, 50.0, 100.0, 50.0, 33.33]
    assert inbound["avg_days_to_demo"] == pytest.approx(2)
    assert outbound["avg_days_to_demo"] == pytest.approx(3.333333, rel=1e-6)
    assert outbound["avg_touches_per_lead"] == pytest.approx(3.166667, rel=1e-6)
    assert inbound["total_cost_6mo"] == Decimal("4500.00")
    assert outbound["total_cost_6mo"] == Decimal("1800.00")
    assert inbound["ltv_to_cac_ratio_6mo"] == pytest.approx(2.933467, rel=1e-6)
    assert outbound["cost_per_lead_6mo"] == pytest.approx(300)
    assert inbound["top_lost_reason"] is None and inbound["top_lost_reason_count"] is None
    assert (outbound["top_lost_reason"], outbound["top_lost_reason_count"]) == ("No Demo Held", 1)
