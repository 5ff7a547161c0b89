"""Reference SQL (DuckDB dialect) of the analysis and audit jobs.

Each constant computes over the raw exports, on top of the model CTEs of
``models_sql``, what the job of the same name returns.  Percentages are
``double(100 * n) / double(d)``, means ``double(sum) / double(count)``, and
exact percentiles are nearest-rank: the smallest value with at least the
requested share of values at or below it.
"""

from funnelworks.plans.models_sql import CHANNEL_PERFORMANCE_CTES, UNIT_ECONOMICS_CTES, with_models


def pct(n: str, d: str) -> str:
    return f"(100 * ({n}))::DOUBLE / nullif(({d}), 0)::DOUBLE"


def mean(x: str, where: str | None = None) -> str:
    f = f" FILTER (WHERE {where})" if where else ""
    return f"sum({x}){f}::DOUBLE / nullif(count({x}){f}, 0)"


WIN_COUNTS = """count(DISTINCT lead_id) AS leads,
    count(DISTINCT lead_id) FILTER (WHERE is_converted) AS converted,
    count(DISTINCT opportunity_id) FILTER (WHERE is_closed_won) AS closed_won,
    count(DISTINCT opportunity_id) FILTER (WHERE is_closed_lost) AS closed_lost"""


def win_rate_breakdown(key_exprs: str, key_names: str) -> str:
    return with_models(f"""
SELECT {key_names}, leads, converted, closed_won, closed_lost,
  {pct('closed_won', 'closed_won + closed_lost')} AS win_rate_pct, avg_won_ltv
FROM (SELECT {key_exprs}, {WIN_COUNTS}, {mean('estimated_annual_ltv', 'is_closed_won')} AS avg_won_ltv
      FROM lead_funnel GROUP BY ALL)""")


def lead_rate_breakdown(key_exprs: str, key_names: str, where: str) -> str:
    return with_models(f"""
SELECT {key_names}, leads, converted, won, {pct('converted', 'leads')} AS conversion_pct,
  {pct('won', 'leads')} AS win_pct
FROM (SELECT {key_exprs}, count(DISTINCT lead_id) AS leads,
        count(DISTINCT lead_id) FILTER (WHERE is_converted) AS converted,
        count(DISTINCT lead_id) FILTER (WHERE funnel_stage = '5_closed_won') AS won
      FROM lead_funnel WHERE {where} GROUP BY ALL)""")


def show_rate_breakdown(key_exprs: str, key_names: str, where: str) -> str:
    return with_models(f"""
SELECT {key_names}, demos_set, demos_held, {pct('demos_held', 'demos_set')} AS show_rate_pct
FROM (SELECT {key_exprs}, count(DISTINCT opportunity_id) AS demos_set,
        count(DISTINCT opportunity_id) FILTER (WHERE demo_held) AS demos_held
      FROM lead_funnel WHERE {where} GROUP BY ALL)""")


LOST_REASON_SHARE_SQL = with_models(f"""
SELECT lost_reason, count(DISTINCT opportunity_id) AS lost_count,
  {pct('count(DISTINCT opportunity_id)', '(SELECT count(DISTINCT opportunity_id) FROM lost)')} AS share_pct
FROM lost GROUP BY lost_reason""", "lost AS (SELECT * FROM clean_opportunities WHERE is_closed_lost)")

DEMO_KPIS_SQL = with_models(f"""
SELECT demos_set, demos_held, closed_won, {pct('demos_held', 'demos_set')} AS show_rate_pct,
  {pct('closed_won', 'demos_held')} AS won_per_held_pct, avg_won_ltv
FROM (SELECT count(DISTINCT opportunity_id) FILTER (WHERE demo_set_date IS NOT NULL) AS demos_set,
        count(DISTINCT opportunity_id) FILTER (WHERE demo_held) AS demos_held,
        count(DISTINCT opportunity_id) FILTER (WHERE is_closed_won) AS closed_won,
        {mean('estimated_annual_ltv', 'is_closed_won')} AS avg_won_ltv
      FROM lead_funnel)""")

LEAD_CHANNEL_MIX_SQL = with_models(f"""
SELECT inferred_channel, count(DISTINCT lead_id) AS leads,
  {pct('count(DISTINCT lead_id)', '(SELECT count(DISTINCT lead_id) FROM clean_leads)')} AS share_pct
FROM clean_leads GROUP BY inferred_channel""")

LOST_REASON_COUNTS_SQL = with_models("""
SELECT resolved_channel, lost_reason, lost_count,
  row_number() OVER (PARTITION BY resolved_channel ORDER BY lost_count DESC, lost_reason)::INTEGER AS reason_rank
FROM (SELECT resolved_channel, lost_reason, count(DISTINCT opportunity_id) AS lost_count
      FROM lead_funnel WHERE is_closed_lost AND coalesce(lost_reason <> '', false) GROUP BY ALL)""")

LOST_REASON_BY_MONTH_SQL = with_models(f"""
SELECT opportunity_created_month AS month, resolved_channel, lost_reason,
  count(DISTINCT opportunity_id) AS lost_count,
  {pct('count(DISTINCT opportunity_id)', 'any_value(t.n)')} AS month_share_pct
FROM lost JOIN (SELECT opportunity_created_month, resolved_channel, count(DISTINCT opportunity_id) AS n
                FROM lost GROUP BY ALL) t USING (opportunity_created_month, resolved_channel)
GROUP BY ALL""", """lost AS (SELECT * FROM lead_funnel WHERE is_closed_lost AND coalesce(lost_reason <> '', false)
               AND opportunity_created_month IS NOT NULL)""")

MONTHLY_SHOW_RATE_SQL = with_models(
    f"SELECT month, channel, demos_set, demos_held, {pct('demos_held', 'demos_set')} AS show_rate_pct "
    "FROM unit_economics", *UNIT_ECONOMICS_CTES)

# Nearest-rank percentile q of column v within partition keys, over table t.
def nearest_rank(t: str, keys: str, v: str, q: float, name: str) -> str:
    return (f"{name} AS (SELECT {keys}, min({v}) AS v FROM (SELECT *, "
            f"row_number() OVER (PARTITION BY {keys} ORDER BY {v}) AS rn, "
            f"count(*) OVER (PARTITION BY {keys}) AS n FROM {t}) WHERE rn >= ceil({q} * n - 1e-9) GROUP BY ALL)")


CLOSED_DEALS_BY_CLOSE_MONTH_SQL = with_models("""
SELECT c.close_month, c.resolved_channel, closed_won, closed_lost, won_annual_ltv, m.v AS median_days_to_close
FROM (SELECT close_month, resolved_channel,
        count(DISTINCT opportunity_id) FILTER (WHERE is_closed_won) AS closed_won,
        count(DISTINCT opportunity_id) FILTER (WHERE is_closed_lost) AS closed_lost,
        sum(estimated_annual_ltv) FILTER (WHERE is_closed_won) AS won_annual_ltv
      FROM closed GROUP BY ALL) c
LEFT JOIN med m USING (close_month, resolved_channel)""",
    """closed AS (SELECT *, date_trunc('month', close_date)::DATE AS close_month FROM lead_funnel
                 WHERE close_date IS NOT NULL AND (is_closed_won OR is_closed_lost))""",
    """per_deal AS (SELECT close_month, resolved_channel, opportunity_id,
                   coalesce(min(days_to_close), 4611686018427387904) AS d
                   FROM closed WHERE is_closed_won GROUP BY ALL)""",
    nearest_rank("per_deal", "close_month, resolved_channel", "d", 0.5, "med_any"),
    """med AS (SELECT close_month, resolved_channel, CASE WHEN v < 4611686018427387904 THEN v END AS v
              FROM med_any)""")

INBOUND_COHORT_CONVERSION_SQL = lead_rate_breakdown(
    "date_trunc('month', form_submission_date)::DATE AS form_month", "form_month",
    "form_submission_date IS NOT NULL")

SPEED_TO_LEAD_CONVERSION_SQL = lead_rate_breakdown(
    """CASE WHEN days_to_first_contact IS NULL THEN 'unknown' WHEN days_to_first_contact < 0 THEN '<0'
       WHEN days_to_first_contact = 0 THEN '0' WHEN days_to_first_contact = 1 THEN '1'
       WHEN days_to_first_contact <= 3 THEN '2-3' WHEN days_to_first_contact <= 7 THEN '4-7'
       ELSE '8+' END AS contact_bucket""", "contact_bucket", "inferred_channel = 'inbound'")

DELAY = "date_diff('day', demo_set_date, demo_time::DATE)"
SHOW_RATE_BY_SCHEDULING_DELAY_SQL = show_rate_breakdown(
    f"""resolved_channel, CASE WHEN demo_time IS NULL THEN 'unscheduled' WHEN {DELAY} < 0 THEN '<0'
       WHEN {DELAY} = 0 THEN '0' WHEN {DELAY} = 1 THEN '1' WHEN {DELAY} <= 3 THEN '2-3'
       WHEN {DELAY} <= 7 THEN '4-7' WHEN {DELAY} <= 14 THEN '8-14' ELSE '15+' END AS delay_bucket""",
    "resolved_channel, delay_bucket", "demo_set_date IS NOT NULL")

SHOW_RATE_BY_FOLLOW_UP_TOUCHES_SQL = show_rate_breakdown(
    """resolved_channel, CASE WHEN total_touches <= 0 THEN '0' WHEN total_touches <= 2 THEN '1-2'
       WHEN total_touches <= 5 THEN '3-5' WHEN total_touches <= 10 THEN '6-10'
       WHEN total_touches <= 25 THEN '11-25' ELSE '26+' END AS touch_bucket""",
    "resolved_channel, touch_bucket", "demo_set_date IS NOT NULL")

SAME_DAY_DEMO_SHOW_RATE_SQL = show_rate_breakdown(
    "resolved_channel, demo_time::DATE = demo_set_date AS same_day", "resolved_channel, same_day",
    "demo_set_date IS NOT NULL AND demo_time IS NOT NULL")

DECISION_MAKER_WIN_RATES_SQL = win_rate_breakdown(
    "resolved_channel, connected_with_decision_maker", "resolved_channel, connected_with_decision_maker")

PREDICTION_BAND_WIN_RATES_SQL = win_rate_breakdown(
    """CASE WHEN predicted_sales_with_owner IS NULL THEN 'none'
       WHEN predicted_sales_with_owner >= 100000 THEN '100000+'
       WHEN predicted_sales_with_owner >= 30000 THEN '30000-99999.99'
       WHEN predicted_sales_with_owner >= 15000 THEN '15000-29999.99'
       WHEN predicted_sales_with_owner >= 5000 THEN '5000-14999.99' ELSE '<5000' END AS prediction_band""",
    "prediction_band")

LOCATION_COUNT_WIN_RATES_SQL = win_rate_breakdown(
    """CASE WHEN location_count >= 20 THEN '20+' WHEN location_count >= 5 THEN '5-19'
       WHEN location_count >= 2 THEN '2-4' WHEN location_count >= 1 THEN '1' ELSE '0' END AS location_band""",
    "location_band")

FUNNEL_STAGE_COUNTS_SQL = with_models(f"""
SELECT resolved_channel, funnel_stage, lead_rows, leads, opportunities,
  {pct('lead_rows', 'sum(lead_rows) OVER (PARTITION BY resolved_channel)')} AS stage_share_pct
FROM (SELECT resolved_channel, funnel_stage, count(*) AS lead_rows, count(DISTINCT lead_id) AS leads,
        count(DISTINCT opportunity_id) AS opportunities FROM lead_funnel GROUP BY ALL)""")

CHANNEL_ATTRIBUTION_AGREEMENT_SQL = with_models(f"""
SELECT inferred_channel, opp_attributed_channel, count(DISTINCT opportunity_id) AS opportunities,
  count(*) AS lead_rows,
  CASE WHEN opp_attributed_channel = 'unknown' THEN NULL ELSE inferred_channel = opp_attributed_channel END
    AS agrees,
  {pct('count(DISTINCT opportunity_id)', 'any_value(t.n)')} AS share_pct
FROM linked JOIN (SELECT opp_attributed_channel, count(DISTINCT opportunity_id) AS n FROM linked GROUP BY ALL) t
  USING (opp_attributed_channel)
GROUP BY inferred_channel, opp_attributed_channel""",
    "linked AS (SELECT * FROM lead_funnel WHERE opportunity_id IS NOT NULL)")

ATTRIBUTION_COVERAGE_SQL = with_models(f"""
SELECT n AS opportunity_rows, u AS unattributed_rows, k AS unknown_channel_rows,
  {pct('u', 'n')} AS unattributed_pct, {pct('k', 'n')} AS unknown_channel_pct
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE NOT coalesce(how_did_you_hear_about_us <> '', false)) AS u,
        count(*) FILTER (WHERE attributed_channel = 'unknown') AS k FROM clean_opportunities)""")

LEAD_STATUS_BREAKDOWN_SQL = with_models(f"""
SELECT lead_status, leads, converted_leads, {pct('converted_leads', 'leads')} AS conversion_pct
FROM (SELECT lead_status, count(DISTINCT lead_id) AS leads,
        count(DISTINCT lead_id) FILTER (WHERE is_converted) AS converted_leads
      FROM clean_leads GROUP BY ALL)""")

BUSINESS_ISSUE_WIN_RATES_SQL = with_models(f"""
SELECT business_issue, opportunities, closed_won, closed_lost,
  {pct('closed_won', 'closed_won + closed_lost')} AS win_rate_pct
FROM (SELECT business_issue, count(DISTINCT opportunity_id) AS opportunities,
        count(DISTINCT opportunity_id) FILTER (WHERE is_closed_won) AS closed_won,
        count(DISTINCT opportunity_id) FILTER (WHERE is_closed_lost) AS closed_lost
      FROM clean_opportunities GROUP BY ALL)""")

ACCOUNT_ROLLUP_SQL = with_models("""
SELECT account_id, count(DISTINCT opportunity_id) AS opportunities,
  count(DISTINCT opportunity_id) FILTER (WHERE is_closed_won) AS closed_won,
  count(DISTINCT opportunity_id) FILTER (WHERE is_closed_lost) AS closed_lost,
  count(DISTINCT lead_id) AS leads,
  sum(estimated_annual_ltv) FILTER (WHERE is_closed_won) AS won_annual_ltv,
  min(opportunity_created_date) AS first_created, max(close_date) AS last_close
FROM lead_funnel WHERE coalesce(account_id <> '', false) GROUP BY account_id""")

OPEN_DEAL_AGING_SQL = with_models("""
SELECT resolved_channel, age_bucket, count(DISTINCT opportunity_id) AS open_deals,
  count(DISTINCT opportunity_id) FILTER (WHERE demo_held) AS with_demo_held
FROM (SELECT *, CASE WHEN opportunity_created_date IS NULL THEN 'unknown'
        WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
        WHEN age <= 90 THEN '61-90' WHEN age <= 180 THEN '91-180' ELSE '181+' END AS age_bucket
      FROM (SELECT *, date_diff('day', opportunity_created_date::DATE, DATE '2024-12-31') AS age
            FROM lead_funnel WHERE is_open))
GROUP BY ALL""")

TOUCHES_BY_STAGE_SQL = with_models(f"""
SELECT resolved_channel, funnel_stage, count(*) AS lead_rows, min(total_touches) AS min_touches,
  max(total_touches) AS max_touches, {mean('total_touches')} AS mean_touches,
  any_value(p50.v) AS median_touches, any_value(p90.v) AS p90_touches
FROM lead_funnel JOIN p50 USING (resolved_channel, funnel_stage) JOIN p90 USING (resolved_channel, funnel_stage)
GROUP BY ALL""",
    nearest_rank("lead_funnel", "resolved_channel, funnel_stage", "total_touches", 0.5, "p50"),
    nearest_rank("lead_funnel", "resolved_channel, funnel_stage", "total_touches", 0.9, "p90"))

DEAL_VELOCITY_PERCENTILES_SQL = with_models(f"""
SELECT resolved_channel, count(*) AS won_deals, any_value(a.v) AS p25, any_value(b.v) AS p50,
  any_value(c.v) AS p75, any_value(d.v) AS p90, {mean('days_to_close')} AS mean_days
FROM won JOIN a USING (resolved_channel) JOIN b USING (resolved_channel) JOIN c USING (resolved_channel)
  JOIN d USING (resolved_channel)
GROUP BY resolved_channel""",
    """won AS (SELECT DISTINCT resolved_channel, opportunity_id, days_to_close FROM lead_funnel
              WHERE is_closed_won AND days_to_close IS NOT NULL)""",
    nearest_rank("won", "resolved_channel", "days_to_close", 0.25, "a"),
    nearest_rank("won", "resolved_channel", "days_to_close", 0.5, "b"),
    nearest_rank("won", "resolved_channel", "days_to_close", 0.75, "c"),
    nearest_rank("won", "resolved_channel", "days_to_close", 0.9, "d"))

COST_BREAKDOWN_SQL = with_models("""
SELECT channel, 'advertising' AS component, CAST(sum(advertising_cost) AS DECIMAL(23,2)) AS total
FROM monthly_channel_costs GROUP BY channel
UNION ALL SELECT channel, 'team', CAST(sum(team_cost) AS DECIMAL(23,2)) FROM monthly_channel_costs GROUP BY channel
UNION ALL SELECT channel, NULL, CAST(sum(total_channel_cost) AS DECIMAL(23,2)) FROM monthly_channel_costs
  GROUP BY channel
UNION ALL SELECT NULL, NULL, CAST(sum(total_channel_cost) AS DECIMAL(23,2)) FROM monthly_channel_costs""")

CHANNEL_LTV_CAC_RANK_SQL = with_models(
    "SELECT channel, ltv_to_cac_ratio_6mo, cac_6mo, "
    "rank() OVER (ORDER BY ltv_to_cac_ratio_6mo DESC NULLS LAST)::INTEGER AS efficiency_rank "
    "FROM channel_performance", *CHANNEL_PERFORMANCE_CTES)

CAC_PAYBACK_MONTHS_SQL = with_models(
    "SELECT channel, cac_6mo, avg_ltv_won_deals / 12.0 AS monthly_revenue, "
    "cac_6mo / nullif(avg_ltv_won_deals / 12.0, 0) AS payback_months FROM channel_performance",
    *CHANNEL_PERFORMANCE_CTES)

GROWTH_SCENARIOS_SQL = with_models(
    "SELECT channel, m::INTEGER AS multiplier, closed_won * m AS target_wins, closed_won * m - closed_won "
    "AS extra_wins, (closed_won * m - closed_won) * cac_6mo AS extra_cost, "
    "(closed_won * m) * avg_ltv_won_deals AS target_annual_value "
    "FROM channel_performance, (VALUES (2), (3)) v(m)", *CHANNEL_PERFORMANCE_CTES)

AD_SPEND_VS_INBOUND_WINS_SQL = with_models("""
SELECT s.month, s.advertising_spend, s.inbound_wins,
  s.advertising_spend::DOUBLE / nullif(s.inbound_wins, 0) AS spend_per_win,
  p.advertising_spend AS prev_spend, p.inbound_wins AS prev_wins, s.inbound_wins - p.inbound_wins AS wins_change
FROM spend s LEFT JOIN spend p ON p.month = s.month - INTERVAL 1 MONTH""",
    *UNIT_ECONOMICS_CTES,
    """spend AS (SELECT a.expense_month AS month, a.advertising_spend, coalesce(u.closed_won, 0) AS inbound_wins
                FROM clean_ad_spend a LEFT JOIN unit_economics u
                ON u.month = a.expense_month AND u.channel = 'inbound')""")

ROLLING_3MO_CAC_SQL = with_models("""
SELECT u.month, u.channel, CAST(sum(w.total_channel_cost) AS DECIMAL(23,2)) AS cost_3mo,
  sum(w.closed_won)::BIGINT AS wins_3mo,
  sum(w.total_channel_cost)::DOUBLE / nullif(sum(w.closed_won), 0) AS cac_3mo,
  count(*)::INTEGER AS months_in_window
FROM unit_economics u JOIN unit_economics w
  ON w.channel = u.channel AND w.month <= u.month AND w.month >= u.month - INTERVAL 2 MONTH
GROUP BY u.month, u.channel""", *UNIT_ECONOMICS_CTES)

CUMULATIVE_WINS_BY_CHANNEL_SQL = with_models("""
SELECT month, channel, cum_won, CAST(cum_revenue AS DECIMAL(38,4)) AS cum_revenue,
  CAST(cum_cost AS DECIMAL(23,2)) AS cum_cost, cum_cost::DOUBLE / nullif(cum_won, 0) AS cum_cac
FROM (SELECT month, channel,
        sum(closed_won) OVER w::BIGINT AS cum_won,
        sum(total_estimated_annual_revenue) OVER w AS cum_revenue,
        sum(total_channel_cost) OVER w AS cum_cost
      FROM unit_economics WINDOW w AS (PARTITION BY channel ORDER BY month
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))""", *UNIT_ECONOMICS_CTES)

MONTH_OVER_MONTH_GROWTH_SQL = with_models(f"""
SELECT u.month, u.channel,
  {pct('u.total_leads - p.total_leads', 'p.total_leads')} AS leads_growth_pct,
  {pct('u.total_opportunities - p.total_opportunities', 'p.total_opportunities')} AS opportunities_growth_pct,
  {pct('u.closed_won - p.closed_won', 'p.closed_won')} AS won_growth_pct
FROM unit_economics u LEFT JOIN unit_economics p
  ON p.channel = u.channel AND p.month = u.month - INTERVAL 1 MONTH""", *UNIT_ECONOMICS_CTES)

AUDIT_UNIQUE_KEYS_SQL = """
SELECT 'leads' AS table_name, lead_id AS key_value, count(*) AS occurrences FROM leads
WHERE lead_id IS NOT NULL GROUP BY lead_id HAVING count(*) > 1
UNION ALL
SELECT 'opportunities', opportunity_id, count(*) FROM opportunities
WHERE opportunity_id IS NOT NULL GROUP BY opportunity_id HAVING count(*) > 1"""

AUDIT_NOT_NULL_KEYS_SQL = "SELECT * FROM leads WHERE lead_id IS NULL"

HIGH_VALUE_OUTBOUND_PROSPECTS_SQL = with_models("""
SELECT row_number() OVER (ORDER BY p DESC, lead_id)::INTEGER AS prospect_rank, lead_id,
  p AS predicted_sales_with_owner, CAST(6000 + 0.60 * p AS DECIMAL(19,4)) AS estimated_annual_ltv
FROM (SELECT lead_id, max(predicted_sales_with_owner) FILTER (WHERE inferred_channel = 'outbound') AS p,
        bool_or(is_converted) AS conv
      FROM clean_leads WHERE coalesce(lead_id <> '', false) GROUP BY lead_id)
WHERE NOT conv AND p IS NOT NULL
ORDER BY p DESC, lead_id LIMIT 100""")

FUNNEL_LEAK_SIZING_SQL = with_models(f"""
SELECT 'No Demo Held' AS lost_reason, lost_count, recovered_demos, won_per_held_pct,
  recovered_wins, avg_won_ltv, recovered_wins * avg_won_ltv AS recoverable_revenue
FROM (SELECT lost_count, recovered_demos, won_per_held_pct, avg_won_ltv,
        round(recovered_demos * won_per_held_pct / 100.0)::BIGINT AS recovered_wins
      FROM (SELECT lost_count, floor(lost_count * 0.5)::BIGINT AS recovered_demos FROM lost_reason),
           (SELECT {pct('closed_won', 'demos_held')} AS won_per_held_pct, avg_won_ltv
            FROM (SELECT count(DISTINCT opportunity_id) FILTER (WHERE demo_held) AS demos_held,
                    count(DISTINCT opportunity_id) FILTER (WHERE is_closed_won) AS closed_won,
                    {mean('estimated_annual_ltv', 'is_closed_won')} AS avg_won_ltv
                  FROM lead_funnel)))""",
    """lost_reason AS (SELECT count(DISTINCT opportunity_id) AS lost_count FROM clean_opportunities
                      WHERE is_closed_lost AND lost_reason = 'No Demo Held')""")

INBOUND_SPEND_RESPONSE_FIT_SQL = with_models("""
SELECT n AS months_used,
  CASE WHEN ok THEN slope END AS elasticity,
  CASE WHEN ok THEN icpt END AS intercept,
  CASE WHEN ok THEN 1.0 - (syy - sxy * sxy / sxx) / nullif(syy, 0) END AS r_squared
FROM (SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS icpt, regr_sxx(y, x) AS sxx,
        regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy, count(*) >= 3 AND regr_sxx(y, x) > 0 AS ok
      FROM (SELECT ln(advertising_spend::DOUBLE) AS x, ln(inbound_wins::DOUBLE) AS y FROM spend
            WHERE advertising_spend > 0 AND inbound_wins > 0))""",
    *UNIT_ECONOMICS_CTES,
    """spend AS (SELECT a.expense_month AS month, a.advertising_spend, coalesce(u.closed_won, 0) AS inbound_wins
                FROM clean_ad_spend a LEFT JOIN unit_economics u
                ON u.month = a.expense_month AND u.channel = 'inbound')""")

BUDGET_ALLOCATION_SQL = with_models("""
SELECT budget, inbound_share, inbound_spend, outbound_spend, expected_inbound_wins, expected_outbound_wins,
  expected_wins, expected_annual_value, ltv_to_cac,
  coalesce(expected_wins = max(expected_wins) OVER (), false) AS best_for_wins,
  coalesce(ltv_to_cac = max(ltv_to_cac) OVER (), false) AS best_for_ltv_to_cac
FROM (SELECT *, expected_inbound_wins + expected_outbound_wins AS expected_wins,
        expected_inbound_wins * inbound_ltv + expected_outbound_wins * outbound_ltv AS expected_annual_value,
        (expected_inbound_wins * inbound_ltv + expected_outbound_wins * outbound_ltv) / nullif(budget, 0)
          AS ltv_to_cac
      FROM (SELECT budget, inbound_share, inbound_spend, budget - inbound_spend AS outbound_spend,
              CASE WHEN inbound_spend > 0 THEN exp(intercept) * pow(inbound_spend, elasticity)
                   WHEN elasticity IS NOT NULL THEN 0.0 END AS expected_inbound_wins,
              coalesce((budget - inbound_spend) / nullif(outbound_cac, 0), 0.0) AS expected_outbound_wins,
              inbound_ltv, outbound_ltv
            FROM (SELECT *, step / 20.0 AS inbound_share, budget * (step / 20.0) AS inbound_spend
                  FROM fit, perf, month_budget, range(0, 21) r(step))))""",
    *UNIT_ECONOMICS_CTES, *CHANNEL_PERFORMANCE_CTES,
    """spend AS (SELECT a.expense_month AS month, a.advertising_spend, coalesce(u.closed_won, 0) AS inbound_wins
                FROM clean_ad_spend a LEFT JOIN unit_economics u
                ON u.month = a.expense_month AND u.channel = 'inbound')""",
    """fit AS (SELECT CASE WHEN count(*) >= 3 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS elasticity,
                      CASE WHEN count(*) >= 3 AND regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept
              FROM (SELECT ln(advertising_spend::DOUBLE) AS x, ln(inbound_wins::DOUBLE) AS y FROM spend
                    WHERE advertising_spend > 0 AND inbound_wins > 0))""",
    """perf AS (SELECT max(cac_6mo) FILTER (WHERE channel = 'outbound') AS outbound_cac,
                       max(avg_ltv_won_deals) FILTER (WHERE channel = 'inbound') AS inbound_ltv,
                       max(avg_ltv_won_deals) FILTER (WHERE channel = 'outbound') AS outbound_ltv
               FROM channel_performance)""",
    """month_budget AS (SELECT sum(c)::DOUBLE / nullif(count(c), 0) AS budget
                FROM (SELECT expense_month, sum(total_channel_cost) AS c FROM monthly_channel_costs GROUP BY ALL))""")

SHOW_RATE_BY_MONTH_AND_TOUCHES_SQL = with_models(f"""
SELECT month, touch_bucket, demos_set, demos_held, {pct('demos_held', 'demos_set')} AS show_rate_pct,
  {pct('demos_set', 'month_demos')} AS share_of_demos_pct
FROM (SELECT month, touch_bucket, count(DISTINCT opportunity_id) AS demos_set,
        count(DISTINCT opportunity_id) FILTER (WHERE demo_held) AS demos_held FROM demos GROUP BY ALL)
JOIN (SELECT month, count(DISTINCT opportunity_id) AS month_demos FROM demos GROUP BY month) USING (month)""",
    """demos AS (SELECT *, opportunity_created_month AS month,
         CASE WHEN total_touches <= 0 THEN '0' WHEN total_touches <= 2 THEN '1-2'
           WHEN total_touches <= 5 THEN '3-5' WHEN total_touches <= 10 THEN '6-10'
           WHEN total_touches <= 25 THEN '11-25' ELSE '26+' END AS touch_bucket
       FROM lead_funnel WHERE demo_set_date IS NOT NULL AND opportunity_id IS NOT NULL
         AND opportunity_created_month IS NOT NULL)""")

LEAD_RESPONSE_SLA_SQL = with_models(f"""
SELECT date_trunc('month', submitted)::DATE AS month, sla_hours, count(*) AS leads,
  count(*) FILTER (WHERE in_time) AS called_in_time,
  {pct('count(*) FILTER (WHERE in_time)', 'count(*)')} AS in_time_pct,
  {pct('count(*) FILTER (WHERE in_time AND converted)', 'count(*) FILTER (WHERE in_time)')} AS in_time_conversion_pct,
  {pct('count(*) FILTER (WHERE NOT in_time AND converted)', 'count(*) FILTER (WHERE NOT in_time)')}
    AS other_conversion_pct
FROM (SELECT *, coalesce(first_call >= submitted AND first_call <= submitted + to_hours(sla_hours), false) AS in_time
      FROM called JOIN sent USING (lead_id), (SELECT unnest([1, 4, 24])::INTEGER AS sla_hours))
GROUP BY ALL""",
    """called AS (SELECT lead_id, min(first_sales_call_date) AS first_call, bool_or(is_converted) AS converted
       FROM clean_leads WHERE lead_id <> '' GROUP BY lead_id HAVING bool_or(inferred_channel = 'inbound'))""",
    """sent AS (SELECT lead_id, min(submitted_at) AT TIME ZONE 'UTC' AS submitted
       FROM form_submissions WHERE lead_id <> '' GROUP BY lead_id)""")

OPEN_DEAL_FORECAST_SQL = with_models(f"""
SELECT resolved_channel, opportunity_id, age_days, comparable_deals,
  comparable_wins::DOUBLE / nullif(comparable_deals, 0) AS win_probability, estimated_annual_ltv,
  comparable_wins::DOUBLE / nullif(comparable_deals, 0) * estimated_annual_ltv AS expected_annual_value
FROM (SELECT o.resolved_channel, o.opportunity_id, o.age_days, o.estimated_annual_ltv,
        count(c.opportunity_id) AS comparable_deals, count(c.opportunity_id) FILTER (WHERE c.won) AS comparable_wins
      FROM (SELECT *, date_diff('day', created, DATE '2024-12-31') AS age_days FROM deals
            WHERE is_open AND NOT won AND NOT lost AND created <= DATE '2024-12-31') o
      LEFT JOIN (SELECT * FROM deals WHERE won OR lost) c
        ON c.resolved_channel = o.resolved_channel AND c.days > o.age_days
      GROUP BY ALL)""",
    f"""deals AS (SELECT resolved_channel, opportunity_id, coalesce(bool_or(is_closed_won), false) AS won,
         coalesce(bool_or(is_closed_lost), false) AS lost, coalesce(bool_or(is_open), false) AS is_open,
         min(opportunity_created_date)::DATE AS created,
         max(days_to_close) FILTER (WHERE is_closed_won OR is_closed_lost) AS days,
         {mean('estimated_annual_ltv')} AS estimated_annual_ltv
       FROM lead_funnel WHERE opportunity_id IS NOT NULL AND opportunity_created_date >= DATE '2000-01-01'
       GROUP BY ALL)""")

CUSTOMER_RETENTION_COHORTS_SQL = with_models(f"""
SELECT cohort_month, resolved_channel, months_since, count(*) AS customers,
  count(*) FILTER (WHERE active) AS active_customers, {pct('count(*) FILTER (WHERE active)', 'count(*)')} AS retention_pct
FROM (SELECT cohort_month, resolved_channel, months_since,
        ended IS NULL OR ended > last_day((cohort_month + to_months(months_since))::DATE) AS active
      FROM (SELECT *, unnest(range(0, date_diff('month', cohort_month, DATE '2025-02-28') + 1))::INTEGER AS months_since
            FROM (SELECT date_trunc('month', started)::DATE AS cohort_month, ended,
                    coalesce(resolved_channel, 'unlinked') AS resolved_channel
                  FROM customers LEFT JOIN (SELECT DISTINCT opportunity_id, resolved_channel FROM lead_funnel)
                    USING (opportunity_id))))
GROUP BY ALL""",
    """customers AS (SELECT opportunity_id, min(started_on) AS started,
         CASE WHEN bool_and(coalesce(cancelled_on <= DATE '2025-02-28', false)) THEN max(cancelled_on) END AS ended
       FROM subscriptions WHERE opportunity_id IS NOT NULL AND started_on <= DATE '2025-02-28'
       GROUP BY opportunity_id)""")
