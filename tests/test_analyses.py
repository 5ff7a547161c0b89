"""Analyses checked against plain pandas computations over the same funnel.

Runs on the small test tables and on the odd copy (NULLs, repeated rows and
repeated keys).
"""

import math
import os

import numpy as np
import pandas as pd
import pytest

from funnelworks.operators import audits, breakdowns, distributions, economics, selection, trends
from funnelworks.plans.build import GtmModels


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def gtm(request, spark, data_root):
    return GtmModels.load(spark, os.path.join(data_root, request.param))


FUNNEL_COLS = ["lead_id", "opportunity_id", "resolved_channel", "funnel_stage", "total_touches",
               "days_to_close", "is_closed_won"]


@pytest.fixture(scope="module")
def funnel_pd(gtm):
    # Timestamps are left out: pandas cannot hold the year-typo dates.
    return gtm.lead_funnel.select(*FUNNEL_COLS).toPandas()


def as_set(df, cols, digits=9):
    out = set()
    for row in df[cols].itertuples(index=False):
        vals = []
        for v in row:
            if v is None or (isinstance(v, float) and math.isnan(v)):
                vals.append(None)
            elif isinstance(v, float):
                vals.append(round(v, digits))
            else:
                vals.append(v)
        out.add(tuple(vals))
    return out


def spark_set(df, cols):
    return as_set(df.toPandas(), cols)


def nunique(s):
    return s.dropna().nunique()


def test_lost_reason_share(gtm):
    opps = gtm.clean_opportunities.select("opportunity_id", "lost_reason", "is_closed_lost").toPandas()
    lost = opps[opps.is_closed_lost.fillna(False).astype(bool)]
    total = nunique(lost.opportunity_id)
    exp = lost.groupby("lost_reason", dropna=False).opportunity_id.agg(nunique).reset_index(name="lost_count")
    exp["share_pct"] = 100.0 * exp.lost_count / total
    exp["lost_reason"] = exp.lost_reason.astype(object).where(exp.lost_reason.notna(), None)
    cols = ["lost_reason", "lost_count", "share_pct"]
    assert spark_set(breakdowns.lost_reason_share(gtm.clean_opportunities), cols) == as_set(exp, cols)


def test_funnel_stage_counts(gtm, funnel_pd):
    f = funnel_pd
    exp = f.groupby(["resolved_channel", "funnel_stage"]).agg(
        lead_rows=("funnel_stage", "size"), leads=("lead_id", nunique), opportunities=("opportunity_id", nunique)
    ).reset_index()
    exp["stage_share_pct"] = 100.0 * exp.lead_rows / exp.groupby("resolved_channel").lead_rows.transform("sum")
    cols = ["resolved_channel", "funnel_stage", "lead_rows", "leads", "opportunities", "stage_share_pct"]
    assert spark_set(breakdowns.funnel_stage_counts(gtm.lead_funnel), cols) == as_set(exp, cols)


def nearest_rank(values, q):
    v = sorted(values)
    return v[max(1, math.ceil(q * len(v) - 1e-12)) - 1]


def test_deal_velocity_percentiles(gtm, funnel_pd):
    f = funnel_pd
    won = f[f.is_closed_won.fillna(False).astype(bool) & f.days_to_close.notna()]
    won = won[["resolved_channel", "opportunity_id", "days_to_close"]].drop_duplicates()
    rows = []
    for ch, g in won.groupby("resolved_channel"):
        vals = list(g.days_to_close.astype(int))
        rows.append((ch, len(vals), *[nearest_rank(vals, q) for q in (0.25, 0.5, 0.75, 0.9)], float(np.mean(vals))))
    exp = pd.DataFrame(rows, columns=["resolved_channel", "won_deals", "p25", "p50", "p75", "p90", "mean_days"])
    cols = list(exp.columns)
    assert spark_set(distributions.deal_velocity_percentiles(gtm.lead_funnel), cols) == as_set(exp, cols)


def test_touches_by_stage(gtm, funnel_pd):
    rows = []
    for (ch, st), g in funnel_pd.groupby(["resolved_channel", "funnel_stage"]):
        t = list(g.total_touches.astype(int))
        rows.append((ch, st, len(t), min(t), max(t), float(np.mean(t)), nearest_rank(t, 0.5), nearest_rank(t, 0.9)))
    cols = ["resolved_channel", "funnel_stage", "lead_rows", "min_touches", "max_touches", "mean_touches",
            "median_touches", "p90_touches"]
    assert spark_set(distributions.touches_by_stage(gtm.lead_funnel), cols) == as_set(pd.DataFrame(rows, columns=cols), cols)


def test_approximate_results_within_bounds(gtm, funnel_pd):
    f = funnel_pd[funnel_pd.days_to_close.notna()]
    approx = distributions.approx_days_to_close_quantiles(gtm.lead_funnel).toPandas()
    for row in approx.itertuples():
        vals = np.array(f[f.resolved_channel == row.resolved_channel].days_to_close.astype(int))
        n = len(vals)
        assert row.n_values == n
        for q, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            assert v in set(vals)
            assert (vals < v).sum() <= q * n + 0.01 * n
            assert (vals <= v).sum() >= q * n - 0.01 * n
    exact = economics.monthly_funnel_metrics(gtm.lead_funnel).select(
        "month", "channel", "total_leads", "total_opportunities").toPandas()
    est = distributions.approx_distinct_leads_by_month_channel(gtm.lead_funnel).toPandas()
    both = exact.merge(est, on=["month", "channel"], how="outer")
    assert len(both) == len(exact) == len(est)
    for a, b in ((both.approx_leads, both.total_leads), (both.approx_opportunities, both.total_opportunities)):
        rel = (a - b).abs() / b.clip(lower=1)
        assert (rel <= 0.05).mean() >= 0.95 and (rel <= 0.15).all()


def test_stratified_sample(gtm):
    leads = gtm.clean_leads.select("lead_id", "inferred_channel").toPandas()
    sample = selection.stratified_lead_sample(gtm.clean_leads).select("lead_id").toPandas()
    chosen = set(sample.lead_id)
    # Whole leads are chosen: every row of a chosen id is present.
    assert len(sample) == leads.lead_id.isin(chosen).sum()
    again = selection.stratified_lead_sample(gtm.clean_leads).select("lead_id").toPandas()
    assert set(again.lead_id) == chosen
    for ch, g in leads[leads.lead_id.notna()].groupby("inferred_channel"):
        n = g.lead_id.nunique()
        k = len(set(g.lead_id) & chosen)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_high_value_prospects(gtm):
    leads = gtm.clean_leads.select(
        "lead_id", "is_converted", "inferred_channel", "predicted_sales_with_owner").toPandas()
    present = leads[leads.lead_id.notna() & (leads.lead_id != "")]
    conv = present.groupby("lead_id").is_converted.any()
    out = present[(present.inferred_channel == "outbound") & present.predicted_sales_with_owner.notna()]
    pred = out.groupby("lead_id").predicted_sales_with_owner.max()
    cand = pred[~conv.reindex(pred.index).astype(bool)]
    ranked = sorted(cand.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = selection.high_value_outbound_prospects(gtm.clean_leads).orderBy("prospect_rank").select(
        "lead_id", "prospect_rank").toPandas()
    assert list(got.lead_id) == [k for k, _ in ranked]
    assert list(got.prospect_rank) == list(range(1, len(ranked) + 1))


def test_unique_key_audit_and_tests(gtm):
    leads = gtm.raw.leads.select("lead_id").toPandas()
    counts = leads.lead_id.dropna().value_counts()
    exp = {("leads", k, v) for k, v in counts[counts > 1].items()}
    got = {tuple(r) for r in audits.audit_unique_keys(gtm.raw.leads, gtm.raw.opportunities).collect() if r[0] == "leads"}
    assert got == exp
    tests = {(r.relation, r.test): r.failures for r in audits.run_data_tests(
        [("leads", gtm.raw.leads, "lead_id")]).collect()}
    assert tests[("leads", "unique")] == len(exp)
    assert tests[("leads", "not_null")] == leads.lead_id.isna().sum()


def test_cost_breakdown_and_trends(gtm):
    costs = gtm.monthly_channel_costs.toPandas()
    got = {(r.channel, r.component): r.total for r in trends.cost_breakdown(gtm.monthly_channel_costs).collect()}
    assert got[(None, None)] == costs.total_channel_cost.dropna().sum()
    for ch, g in costs.groupby("channel"):
        assert got[(ch, None)] == g.total_channel_cost.dropna().sum()
        assert got[(ch, "team")] == g.team_cost.dropna().sum()
    ue = gtm.unit_economics.select("month", "channel", "closed_won").toPandas()
    roll = {(r.month, r.channel): r for r in trends.rolling_3mo_cac(gtm.unit_economics).collect()}
    for row in ue.itertuples():
        window = ue[(ue.channel == row.channel) & (ue.month <= row.month)
                    & (ue.month > (pd.Timestamp(row.month) - pd.DateOffset(months=3)).date())]
        r = roll[(row.month, row.channel)]
        assert r.months_in_window == len(window)
        assert r.wins_3mo == window.closed_won.sum()


def test_budget_allocation_finds_analytic_optimum(spark):
    """sqrt response inbound and CAC 100 outbound: the best inbound spend is 2500 of 10000.

    The summaries are made up for the test.
    """
    from decimal import Decimal

    fit = spark.createDataFrame([(4, 0.5, 0.0, 1.0)], "months_used bigint, elasticity double, intercept double, r_squared double")
    perf = spark.createDataFrame(
        [("inbound", 50.0, 1000.0), ("outbound", 100.0, 1000.0)], "channel string, cac_6mo double, avg_ltv_won_deals double"
    )
    costs = spark.createDataFrame([], "expense_month date, channel string, total_channel_cost decimal(13,2)")
    rows = trends.budget_allocation(fit, perf, costs, budget=Decimal("10000")).collect()
    assert len(rows) == 21
    best = [r for r in rows if r.best_for_wins]
    assert [r.inbound_spend for r in best] == [2500.0]
    assert best[0].expected_wins == pytest.approx(50 + 75)


def test_lost_note_keywords(gtm):
    from funnelworks.operators.text import lost_note_keywords

    opps = gtm.clean_opportunities.select(
        "opportunity_id", "is_closed_lost", "lost_reason", "closed_lost_notes").collect()
    per_reason = {}
    for r in opps:
        if not r.is_closed_lost or not r.lost_reason or r.closed_lost_notes is None:
            continue
        words, cur = set(), []
        for ch in r.closed_lost_notes.lower() + " ":
            if ch.isalpha() or ch.isdecimal():
                cur.append(ch)
            else:
                if len(cur) >= 3:
                    words.add("".join(cur))
                cur = []
        for w in words:
            per_reason.setdefault(r.lost_reason, {}).setdefault(w, set()).add(r.opportunity_id)
    expected = set()
    for reason, words in per_reason.items():
        ranked = sorted(((-len(ids - {None}), w) for w, ids in words.items()))
        for rank, (neg, w) in enumerate(ranked[:20], start=1):
            expected.add((reason, w, -neg, rank))
    got = {tuple(r) for r in lost_note_keywords(gtm.clean_opportunities).collect()}
    assert got == expected


def test_close_month_median_counts_unknown_days(spark):
    """Won deals with an unreadable creation date count, but never at or below a value.

    The leads and deals are made up for the test.
    """
    from funnelworks.plans.build import GtmModels
    from funnelworks.sources.schemas import ADVERTISING, LEADS, OPPORTUNITIES, TEAM_COSTS
    from funnelworks.sources.tables import RawTables
    from tests.fixtures import lead, opp

    leads = [lead(f"L{i}", None, 1, 0, 0, None, "1000", f"O{i}") for i in range(1, 6)]
    opps = [
        opp("O1", "Closed Won", None, "Cold call", "2024-03-01 09:00:00", "TRUE", None, None, "2024-03-06"),
        opp("O2", "Closed Won", None, "Cold call", "bad", "TRUE", None, None, "2024-03-20"),
        opp("O3", "Closed Won", None, "Youtube", "2024-03-01 09:00:00", "TRUE", None, None, "2024-03-04"),
        opp("O4", "Closed Won", None, "Youtube", "bad", "TRUE", None, None, "2024-03-10"),
        opp("O5", "Closed Won", None, "Youtube", "bad", "TRUE", None, None, "2024-03-11"),
    ]
    raw = RawTables(
        spark.createDataFrame(leads, LEADS), spark.createDataFrame(opps, OPPORTUNITIES),
        spark.createDataFrame([], ADVERTISING), spark.createDataFrame([], TEAM_COSTS),
    )
    got = {r.resolved_channel: (r.closed_won, r.median_days_to_close)
           for r in distributions.closed_deals_by_close_month(GtmModels(raw).lead_funnel).collect()}
    # outbound: 2 won, one known value (5) covers half -> 5; inbound: 3 won, one known (3) < half -> NULL.
    assert got == {"outbound": (2, 5), "inbound": (3, None)}
