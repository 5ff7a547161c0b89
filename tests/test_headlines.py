"""Headline analyses on the hand-built tables, worked out by hand."""

import pytest

from funnelworks.operators import audits, breakdowns, trends
from funnelworks.plans.build import GtmModels
from funnelworks.sources.schemas import LEADS
from tests.fixtures import golden_raw, lead


@pytest.fixture(scope="module")
def golden(spark):
    return GtmModels(golden_raw(spark))


def test_demo_kpis(golden):
    row = breakdowns.demo_kpis(golden.lead_funnel).first()
    # Set: O1 to O5.  Held: O1, O2, O3, O7.  Won: O1, O2, O7; O8 has no lead.
    assert (row.demos_set, row.demos_held, row.closed_won) == (5, 4, 3)
    assert (row.show_rate_pct, row.won_per_held_pct) == (80.0, 75.0)
    # L1, L7 and L8; L2 has no prediction.
    assert row.avg_won_ltv == pytest.approx((6600.30 + 9000 + 7500) / 3)


def test_funnel_leak_sizing(golden):
    share, kpis = breakdowns.lost_reason_share(golden.clean_opportunities), breakdowns.demo_kpis(golden.lead_funnel)
    half = trends.funnel_leak_sizing(share, kpis).first()
    assert (half.lost_count, half.recovered_demos, half.recovered_wins, half.recoverable_revenue) == (1, 0, 0, 0.0)
    price = trends.funnel_leak_sizing(share, kpis, reason="Price", share=1).first()
    # One demo at a win rate of 75 percent is one win.
    assert (price.recovered_demos, price.recovered_wins) == (1, 1) and price.recoverable_revenue == pytest.approx(7700.10)
    assert trends.funnel_leak_sizing(share, kpis, reason="Weather").first().lost_count == 0


def test_lead_channel_mix(golden):
    # A form date that cannot be read still means a form; an empty one does not.
    assert {tuple(r) for r in breakdowns.lead_channel_mix(golden.clean_leads).collect()} == {("inbound", 5, 50.0), ("outbound", 5, 50.0)}


def test_attribution_coverage(golden):
    # Empty: O2, O5, O6.  Unknown as well: O4, whose label is misspelled.
    assert tuple(breakdowns.attribution_coverage(golden.clean_opportunities).first()) == (8, 3, 4, 37.5, 50.0)


def test_audit_not_null_keys(spark):
    rows = spark.createDataFrame([lead("a", calls=1), lead(None, calls=2), lead("", calls=3), lead(None, calls=2)], LEADS)
    assert [(r.lead_id, r.sales_call_count) for r in audits.audit_not_null_keys(rows).collect()] == [(None, 2), (None, 2)]
