"""Jobs whose results SQL does not state, against plain versions of the same definitions."""

import itertools
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelworks.operators.changes import opportunity_stage_history
from funnelworks.operators.outcomes import poisson_weight
from funnelworks.operators.patterns import frequent_sequences, lead_traits
from funnelworks.operators.reconcile import reconcile_exports
from funnelworks.operators.segments import best_periods
from funnelworks.plans import insights, models
from funnelworks.sources.tables import read_raw


def subsequences(items):
    return {c for n in range(1, len(items) + 1) for c in itertools.combinations(items, n)}


def test_frequent_sequences_equal_an_enumeration(spark):
    rng = np.random.default_rng(5)
    rows = [(list(rng.choice(["a", "b", "c", "d"], size=rng.integers(0, 6))), int(rng.integers(1, 4)), int(rng.integers(0, 2))) for _ in range(80)]
    rows = [([str(x) for x in items], n, won) for items, n, won in rows]
    want = defaultdict(lambda: [0, 0])
    for items, n, won in rows:
        for pattern in subsequences(items):
            want[pattern][0] += n
            want[pattern][1] += won
    df = spark.createDataFrame(rows, "items array<string>, n int, won int")
    found = {tuple(r.pattern): [r.n, r.won] for r in frequent_sequences(df, "items", ["n", "won"], 12).collect()}
    assert found == {p: v for p, v in want.items() if v[0] >= 12}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_winning_stage_paths(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    history = opportunity_stage_history(read_raw(spark, data_dir, "opportunity_updates")).collect()
    deals = defaultdict(list)
    for r in history:
        deals[r.opportunity_id].append(r)
    counts = defaultdict(Counter)
    for periods in deals.values():
        periods.sort(key=lambda r: (r.valid_from, r.valid_to is None, r.valid_to))
        stages = [r.stage_name for r in periods]
        end = next((i for i, s in enumerate(stages) if s in ("Closed Won", "Closed Lost")), None)
        outcome = "open" if end is None else stages[end]
        for path in subsequences([s for s in stages[:end] if s is not None]):
            counts[path][outcome] += 1
    want = {(p, c.total(), c["Closed Won"], c["Closed Lost"]) for p, c in counts.items() if c.total() >= 0.01 * len(deals)}
    assert {(tuple(r.path), r.deals, r.won, r.lost) for r in insights.winning_stage_paths(spark, data_dir).collect()} == want


def test_ideal_customer_profiles_keep_every_part_of_a_set(spark, sf001):
    found = {tuple(r.traits): r for r in insights.ideal_customer_profiles(spark, sf001).collect()}
    leads = models.clean_leads(spark, sf001).where("lead_id != ''")
    total = leads.select("lead_id").distinct().count()
    assert found and all(r.leads >= 0.02 * total and r.won <= r.leads for r in found.values())
    for traits, row in found.items():
        assert list(traits) == sorted(traits)
        assert all(found[p].leads >= row.leads for p in itertools.combinations(traits, len(traits) - 1) if p)
    alone = leads.where("location_count = 1").select("lead_id").distinct().count()
    assert found[("location_band:1",)].leads == alone


def line_error(values):
    x = np.arange(len(values))
    return float(np.sum((values - np.polyval(np.polyfit(x, values, 1), x)) ** 2))


def test_best_periods_equal_all_ways_to_cut():
    rng = np.random.default_rng(1)
    for n in (5, 9, 13, 16):
        values, penalty = np.concatenate([rng.normal(1, 1, n // 2), rng.normal(5, 1, n - n // 2)]), 2.0
        cost = {}
        for k in range(n // 4 + 1):
            for cuts in itertools.combinations(range(1, n), k):
                edges = [0, *cuts, n]
                if k == 0 or all(b - a >= 4 for a, b in zip(edges, edges[1:])):
                    cost[edges[:-1] and tuple(edges[:-1])] = sum(line_error(values[a:b]) + penalty for a, b in zip(edges, edges[1:]))
        found = tuple(best_periods(values, 4, penalty))
        assert cost[found] == pytest.approx(min(cost.values()), abs=1e-9)


def test_deal_flow_breaks_cover_each_day_once(spark, sf01):
    periods = defaultdict(list)
    for r in insights.deal_flow_breaks(spark, sf01).collect():
        periods[r.resolved_channel].append(r)
        assert r.deals_per_day == pytest.approx(r.deals / ((r.last_day - r.first_day).days + 1))
    for rows in periods.values():
        rows.sort(key=lambda r: r.first_day)
        assert all((b.first_day - a.last_day).days == 1 for a, b in zip(rows, rows[1:]))
        assert str(rows[-1].last_day) == "2024-12-31"


def test_poisson_weights(spark):
    drawn = spark.range(100_000).select(poisson_weight(1, F.col("id")).alias("w")).groupBy("w").count().collect()
    for r in drawn:
        expected = 100_000 * math.exp(-1) / math.factorial(r.w)
        assert abs(r["count"] - expected) < 5 * math.sqrt(expected) + 3


def test_ltv_cac_confidence_agrees_with_a_plain_bootstrap(spark, sf01):
    rows = {r.channel: r for r in insights.ltv_cac_confidence(spark, sf01).collect()}
    report = {r.channel: r for r in models.channel_performance(spark, sf01).collect()}
    rng, draws = np.random.default_rng(9), 4000
    won = models.lead_funnel(spark, sf01).where("is_closed_won").groupBy("resolved_channel", "opportunity_id").agg(
        F.sum("estimated_annual_ltv").cast("double").alias("v"), F.count("estimated_annual_ltv").alias("n")
    ).toPandas().fillna(0)
    deals = {d: i for i, d in enumerate(sorted(won.opportunity_id.unique()))}
    weights = rng.poisson(1, (draws, len(deals)))
    for channel, group in won.groupby("resolved_channel"):
        w = weights[:, [deals[d] for d in group.opportunity_id]]
        ratios = (w @ group.v.to_numpy()) / (w @ group.n.to_numpy()) * w.sum(axis=1) / float(report[channel].total_cost_6mo)
        low, high = np.percentile(ratios, [2.5, 97.5])
        row = rows[channel]
        assert row.ltv_to_cac_ratio_6mo == report[channel].ltv_to_cac_ratio_6mo
        assert abs(row.ratio_low - low) < 0.15 * (high - low) and abs(row.ratio_high - high) < 0.15 * (high - low)
    assert sum(r.best_share for r in rows.values()) == pytest.approx(1)


def test_leads_worked_over_months_are_close_to_exact_counts(spark, sf01):
    columns = ["first_sales_call_date", "first_text_sent_date", "first_meeting_booked_date", "last_sales_call_date",
               "last_sales_activity_date", "last_sales_email_date"]
    worked = defaultdict(set)
    for r in models.clean_leads(spark, sf01).where("lead_id != ''").select("lead_id", "inferred_channel", *columns).collect():
        for c in columns:
            if r[c] is not None and r[c].year >= 2000:
                worked[r.inferred_channel, r[c].date().replace(day=1)].add(r.lead_id)
    spans = insights.leads_worked_over_months(spark, sf01).collect()
    months = Counter(channel for channel, _ in worked)
    assert len(spans) == sum(n * (n + 1) // 2 for n in months.values())
    for r in spans:
        exact = len(set().union(*(ids for (c, m), ids in worked.items() if c == r.inferred_channel and r.from_month <= m <= r.to_month)))
        assert abs(r.approx_leads - exact) <= max(0.05 * exact, 2)


def test_reconciling_counts_all_exports_at_once(spark, capsys):
    """Keys and stages are made up for the test."""
    leads = spark.createDataFrame(
        [("L1", "D1", "2024-01-01"), ("L1", "D1", None), ("L2", "D2", ""), ("", "D3", None), (None, None, None)],
        "lead_id string, converted_opportunity_id string, form_submission_date string",
    )
    deals = spark.createDataFrame(
        [("D1", "Closed Won"), ("D1", None), ("D2", "Open"), ("D4", None), ("", "Closed Won")], "opportunity_id string, stage_name string"
    )
    forms = spark.createDataFrame([("L2",), ("L3",), ("L3",), (None,)], "lead_id string")
    billed = spark.createDataFrame([("D2",), ("D2",), ("D5",), (None,)], "opportunity_id string")
    found = reconcile_exports(leads, deals, forms, billed)
    assert sorted(map(tuple, found.collect())) == [
        ("billed_not_won", "D2", 2), ("billed_unknown_deal", "D5", 1), ("deal_without_lead", "D4", 1),
        ("form_without_lead", "L3", 2), ("lead_without_form", "L1", 2), ("unknown_deal", "D3", 1), ("won_not_billed", "D1", 2),
    ]
    found.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Sort" not in plan


def test_traits_of_leads_are_read_in_one_pass(spark, capsys):
    """The leads are made up for the test."""
    leads = spark.createDataFrame(
        [("L1", 1, "['B', 'a ', None]", "[]", None), ("L1", 1, "['b']", "no list", "['Thai']"), ("L2", None, None, None, None), ("", 1, None, None, None)],
        "lead_id string, location_count long, marketplaces_used string, online_ordering_used string, cuisine_types string",
    )
    traits = lead_traits(leads)
    got = {r.lead_id: r.traits for r in traits.collect()}
    assert set(got) == {"L1", "L2"}
    assert [t for t in got["L1"] if not t.startswith("location_band:")] == ["cuisine_types:thai", "marketplaces_used:a", "marketplaces_used:b"]
    traits.explain()
    assert "Union" not in capsys.readouterr().out
