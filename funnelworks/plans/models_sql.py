"""Reference SQL (DuckDB dialect) of the funnel models and reports.

Each constant states in plain SQL what the matching job computes, over the
raw exports registered as views under their table names.  Tests run these
with DuckDB and compare them with the Spark jobs.  Quotients follow the
library's arithmetic: means are double(exact sum) / double(count) and
rounded percentages are computed with integers.
"""

# A date text with year typo repair; NULL unless it reads as year-month-day.
_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]+-[0-9]+-[0-9]+') "
    "THEN try_strptime(regexp_replace({c}, '^00', '20'), '%Y-%m-%d')::DATE END"
)
# Wall-clock timestamp: a zone suffix is dropped before reading.
_TS = "try_cast(regexp_replace(trim({c}), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$', '') AS TIMESTAMP)"
# Amount of a finance export: digits and commas only, comma as decimal point.
_MONEY = "try_cast(replace(regexp_replace({c}, '[^0-9,]', '', 'g'), ',', '.') AS DECIMAL(12,2))"


def sql_date(c: str) -> str:
    return _DATE.format(c=c)


def sql_timestamp(c: str) -> str:
    return _TS.format(c=c)


def sql_money(c: str) -> str:
    return _MONEY.format(c=c)


CLEAN_LEADS_CTE = f"""
clean_leads AS (
  SELECT
    lead_id,
    {sql_date('form_submission_date')} AS form_submission_date,
    coalesce(sales_call_count, 0) AS sales_call_count,
    coalesce(sales_text_count, 0) AS sales_text_count,
    coalesce(sales_email_count, 0) AS sales_email_count,
    {sql_timestamp('first_sales_call_date')} AS first_sales_call_date,
    {sql_timestamp('first_text_sent_date')} AS first_text_sent_date,
    {sql_timestamp('first_meeting_booked_date')} AS first_meeting_booked_date,
    {sql_timestamp('last_sales_call_date')} AS last_sales_call_date,
    {sql_timestamp('last_sales_activity_date')} AS last_sales_activity_date,
    {sql_timestamp('last_sales_email_date')} AS last_sales_email_date,
    CASE WHEN predicted_sales_with_owner NOT IN ('nan', '', '0')
         THEN try_cast(replace(predicted_sales_with_owner, ',', '.') AS DECIMAL(12,2)) END
      AS predicted_sales_with_owner,
    marketplaces_used,
    online_ordering_used,
    cuisine_types,
    coalesce(location_count, 0) AS location_count,
    coalesce(upper(connected_with_decision_maker) = 'TRUE', false) AS connected_with_decision_maker,
    status AS lead_status,
    converted_opportunity_id,
    CASE WHEN coalesce(form_submission_date <> '', false) THEN 'inbound' ELSE 'outbound' END AS inferred_channel,
    coalesce(sales_call_count, 0) + coalesce(sales_text_count, 0) + coalesce(sales_email_count, 0)
      AS total_touches,
    date_diff('day', {sql_date('form_submission_date')}, ({sql_timestamp('first_sales_call_date')})::DATE)
      AS days_to_first_contact,
    coalesce(converted_opportunity_id <> '', false) AS is_converted
  FROM leads
)"""

CLEAN_OPPORTUNITIES_CTE = f"""
clean_opportunities AS (
  SELECT
    opportunity_id,
    stage_name,
    lost_reason_c AS lost_reason,
    closed_lost_notes_c AS closed_lost_notes,
    business_issue_c AS business_issue,
    how_did_you_hear_about_us_c AS how_did_you_hear_about_us,
    {sql_timestamp('created_date')} AS created_date,
    coalesce(upper(demo_held) = 'TRUE', false) AS demo_held,
    {sql_date('demo_set_date')} AS demo_set_date,
    {sql_timestamp('demo_time')} AS demo_time,
    {sql_date('close_date')} AS close_date,
    {sql_timestamp('last_sales_call_date_time')} AS last_sales_call_date_time,
    account_id,
    stage_name = 'Closed Won' AS is_closed_won,
    stage_name = 'Closed Lost' AS is_closed_lost,
    stage_name NOT IN ('Closed Won', 'Closed Lost') AS is_open,
    CASE WHEN how_did_you_hear_about_us_c IN ('Facebook/IG', 'Media Outlet', 'Youtube', 'Word of mouth')
           THEN 'inbound'
         WHEN how_did_you_hear_about_us_c = 'Cold call' THEN 'outbound'
         ELSE 'unknown' END AS attributed_channel,
    date_diff('day', ({sql_timestamp('created_date')})::DATE, {sql_date('close_date')}) AS days_to_close,
    date_diff('day', ({sql_timestamp('created_date')})::DATE, ({sql_timestamp('demo_time')})::DATE) AS days_to_demo,
    date_trunc('month', ({sql_timestamp('created_date')})::DATE)::DATE AS created_month
  FROM opportunities
)"""

CLEAN_AD_SPEND_CTE = f"""
clean_ad_spend AS (
  SELECT strptime('01-' || month, '%d-%b-%y')::DATE AS expense_month,
         {sql_money('advertising')} AS advertising_spend
  FROM advertising
)"""

CLEAN_TEAM_COSTS_CTE = f"""
clean_team_costs AS (
  SELECT strptime('01-' || month, '%d-%b-%y')::DATE AS expense_month,
         {sql_money('outbound_sales_team')} AS outbound_sales_team_cost,
         {sql_money('inbound_sales_team')} AS inbound_sales_team_cost
  FROM expenses_salary_and_commissions
)"""

LEAD_FUNNEL_CTE = """
lead_funnel AS (
  SELECT
    l.lead_id, l.form_submission_date, l.lead_status, l.inferred_channel, l.predicted_sales_with_owner,
    l.sales_call_count, l.sales_text_count, l.sales_email_count, l.total_touches, l.days_to_first_contact,
    l.connected_with_decision_maker, l.location_count, l.cuisine_types, l.marketplaces_used,
    l.online_ordering_used, l.is_converted, l.first_sales_call_date, l.last_sales_activity_date,
    o.opportunity_id, o.stage_name, o.lost_reason, o.closed_lost_notes, o.business_issue,
    o.how_did_you_hear_about_us, o.created_date AS opportunity_created_date, o.demo_held, o.demo_set_date,
    o.demo_time, o.close_date, o.is_closed_won, o.is_closed_lost, o.is_open,
    o.attributed_channel AS opp_attributed_channel, o.days_to_close, o.days_to_demo,
    o.created_month AS opportunity_created_month, o.account_id,
    coalesce(nullif(o.attributed_channel, 'unknown'), l.inferred_channel) AS resolved_channel,
    CASE WHEN coalesce(o.is_closed_won, false) THEN '5_closed_won'
         WHEN coalesce(o.is_closed_lost, false) AND o.demo_held THEN '4_closed_lost_after_demo'
         WHEN coalesce(o.is_closed_lost, false) THEN '3_closed_lost_no_demo'
         WHEN coalesce(o.is_open, false) OR l.is_converted THEN '2_open_opportunity'
         ELSE '1_lead_only' END AS funnel_stage,
    CAST(6000 + 0.60 * l.predicted_sales_with_owner AS DECIMAL(19,4)) AS estimated_annual_ltv
  FROM clean_leads l
  LEFT JOIN clean_opportunities o ON l.converted_opportunity_id = o.opportunity_id
)"""

MONTHLY_CHANNEL_COSTS_CTE = """
monthly_channel_costs AS (
  SELECT a.expense_month, 'inbound' AS channel, a.advertising_spend AS advertising_cost,
         t.inbound_sales_team_cost AS team_cost,
         CAST(a.advertising_spend + t.inbound_sales_team_cost AS DECIMAL(13,2)) AS total_channel_cost
  FROM clean_ad_spend a JOIN clean_team_costs t ON a.expense_month = t.expense_month
  UNION ALL
  SELECT expense_month, 'outbound', CAST(0 AS DECIMAL(12,2)), outbound_sales_team_cost,
         CAST(outbound_sales_team_cost AS DECIMAL(13,2))
  FROM clean_team_costs
)"""

ALL_MODELS = ",".join(
    [CLEAN_LEADS_CTE, CLEAN_OPPORTUNITIES_CTE, CLEAN_AD_SPEND_CTE, CLEAN_TEAM_COSTS_CTE,
     LEAD_FUNNEL_CTE, MONTHLY_CHANNEL_COSTS_CTE]
)


def with_models(select: str, *ctes: str) -> str:
    """A full statement: the model CTEs, then ``ctes``, then ``select``."""
    return "WITH " + ",".join([ALL_MODELS, *ctes]) + "\n" + select


CLEAN_LEADS_SQL = with_models("SELECT * FROM clean_leads")
CLEAN_OPPORTUNITIES_SQL = with_models("SELECT * FROM clean_opportunities")
CLEAN_AD_SPEND_SQL = with_models("SELECT * FROM clean_ad_spend")
CLEAN_TEAM_COSTS_SQL = with_models("SELECT * FROM clean_team_costs")
LEAD_FUNNEL_SQL = with_models("SELECT * FROM lead_funnel")
MONTHLY_CHANNEL_COSTS_SQL = with_models("SELECT * FROM monthly_channel_costs")

UNIT_ECONOMICS_METRICS_CTE = """
m AS (
  SELECT
    opportunity_created_month AS month, resolved_channel AS channel,
    count(DISTINCT lead_id) AS total_leads,
    count(DISTINCT opportunity_id) AS total_opportunities,
    count(DISTINCT opportunity_id) FILTER (WHERE demo_set_date IS NOT NULL) AS demos_set,
    count(DISTINCT opportunity_id) FILTER (WHERE demo_held) AS demos_held,
    count(DISTINCT opportunity_id) FILTER (WHERE NOT demo_held) AS demos_not_held,
    count(DISTINCT opportunity_id) FILTER (WHERE is_closed_won) AS closed_won,
    count(DISTINCT opportunity_id) FILTER (WHERE is_closed_lost) AS closed_lost,
    count(DISTINCT opportunity_id) FILTER (WHERE is_open) AS open_pipeline,
    sum(estimated_annual_ltv) FILTER (WHERE is_closed_won) AS total_estimated_annual_revenue,
    sum(estimated_annual_ltv) FILTER (WHERE is_closed_won)::DOUBLE
      / nullif(count(estimated_annual_ltv) FILTER (WHERE is_closed_won), 0) AS avg_ltv_per_won_deal,
    sum(predicted_sales_with_owner)::DOUBLE / nullif(count(predicted_sales_with_owner), 0)
      AS avg_predicted_monthly_sales,
    sum(total_touches)::DOUBLE / nullif(count(total_touches), 0) AS avg_touches_per_lead,
    sum(days_to_close)::DOUBLE / nullif(count(days_to_close), 0) AS avg_days_to_close
  FROM lead_funnel
  WHERE opportunity_created_month IS NOT NULL
  GROUP BY ALL
)
"""

UNIT_ECONOMICS_SELECT = """
SELECT m.*, c.advertising_cost, c.team_cost, c.total_channel_cost,
  c.total_channel_cost::DOUBLE / nullif(m.closed_won, 0) AS cac,
  m.avg_ltv_per_won_deal / nullif(c.total_channel_cost::DOUBLE / nullif(m.closed_won, 0), 0) AS ltv_to_cac_ratio,
  c.total_channel_cost::DOUBLE / nullif(m.total_leads, 0) AS cost_per_lead,
  c.total_channel_cost::DOUBLE / nullif(m.total_opportunities, 0) AS cost_per_opportunity,
  c.total_channel_cost::DOUBLE / nullif(m.demos_held, 0) AS cost_per_demo
FROM m LEFT JOIN monthly_channel_costs c ON m.month = c.expense_month AND m.channel = c.channel
"""

# Common table expressions that define unit_economics for further queries.
UNIT_ECONOMICS_CTES = (UNIT_ECONOMICS_METRICS_CTE, f"unit_economics AS ({UNIT_ECONOMICS_SELECT})")

UNIT_ECONOMICS_SQL = with_models(UNIT_ECONOMICS_SELECT + "ORDER BY month, channel", UNIT_ECONOMICS_METRICS_CTE)


def _pct2(n: str, d: str) -> str:
    """100 * n / d rounded half-up to two places, in integers."""
    return f"((20000 * ({n}) + ({d})) // nullif(2 * ({d}), 0)) / 100.0"


CHANNEL_PERFORMANCE_PARTS_CTE = """
s AS (
  SELECT resolved_channel AS channel,
    count(DISTINCT lead_id) AS total_leads,
    count(DISTINCT lead_id) FILTER (WHERE is_converted) AS converted_leads,
    count(DISTINCT opportunity_id) AS total_opportunities,
    count(DISTINCT opportunity_id) FILTER (WHERE demo_set_date IS NOT NULL) AS demos_set,
    count(DISTINCT opportunity_id) FILTER (WHERE demo_held) AS demos_held,
    count(DISTINCT opportunity_id) FILTER (WHERE is_closed_won) AS closed_won,
    count(DISTINCT opportunity_id) FILTER (WHERE is_closed_lost) AS closed_lost,
    sum(estimated_annual_ltv) FILTER (WHERE is_closed_won)::DOUBLE
      / nullif(count(estimated_annual_ltv) FILTER (WHERE is_closed_won), 0) AS avg_ltv_won_deals,
    sum(estimated_annual_ltv) FILTER (WHERE is_closed_won) AS total_ltv_won_deals,
    sum(days_to_close)::DOUBLE / nullif(count(days_to_close), 0) AS avg_days_to_close,
    sum(days_to_demo)::DOUBLE / nullif(count(days_to_demo), 0) AS avg_days_to_demo,
    sum(total_touches)::DOUBLE / nullif(count(total_touches), 0) AS avg_touches_per_lead
  FROM lead_funnel GROUP BY ALL
), costs AS (
  SELECT channel, sum(total_channel_cost) AS total_cost_6mo FROM monthly_channel_costs GROUP BY ALL
), reasons AS (
  SELECT resolved_channel AS channel, lost_reason, count(DISTINCT opportunity_id) AS lost_count
  FROM lead_funnel WHERE is_closed_lost AND coalesce(lost_reason <> '', false) GROUP BY ALL
), top AS (
  SELECT channel, lost_reason AS top_lost_reason, lost_count AS top_lost_reason_count
  FROM (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY lost_count DESC, lost_reason) AS rn
        FROM reasons) WHERE rn = 1
)
"""

CHANNEL_PERFORMANCE_SELECT = f"""
SELECT s.channel, total_leads, converted_leads, total_opportunities, demos_set, demos_held, closed_won,
  closed_lost,
  {_pct2('converted_leads', 'total_leads')} AS lead_to_opp_rate_pct,
  {_pct2('demos_set', 'total_opportunities')} AS opp_to_demo_set_rate_pct,
  {_pct2('demos_held', 'demos_set')} AS demo_set_to_held_rate_pct,
  {_pct2('closed_won', 'demos_held')} AS demo_held_to_won_rate_pct,
  {_pct2('closed_won', 'closed_won + closed_lost')} AS win_rate_pct,
  avg_ltv_won_deals, total_ltv_won_deals, avg_days_to_close, avg_days_to_demo, avg_touches_per_lead,
  total_cost_6mo,
  total_cost_6mo::DOUBLE / nullif(closed_won, 0) AS cac_6mo,
  avg_ltv_won_deals / nullif(total_cost_6mo::DOUBLE / nullif(closed_won, 0), 0) AS ltv_to_cac_ratio_6mo,
  total_cost_6mo::DOUBLE / nullif(total_leads, 0) AS cost_per_lead_6mo,
  top_lost_reason, top_lost_reason_count
FROM s LEFT JOIN costs USING (channel) LEFT JOIN top USING (channel)
"""

# Common table expressions that define channel_performance for further queries.
CHANNEL_PERFORMANCE_CTES = (
    CHANNEL_PERFORMANCE_PARTS_CTE,
    f"channel_performance AS ({CHANNEL_PERFORMANCE_SELECT})",
)

CHANNEL_PERFORMANCE_SQL = with_models(CHANNEL_PERFORMANCE_SELECT + "ORDER BY channel", CHANNEL_PERFORMANCE_PARTS_CTE)

# One row per built relation with its row count; the two reports are stored.
REFRESH_GTM_MODELS_SQL = with_models(
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS relation, count(*) AS row_count, {str(stored).lower()} AS stored FROM {name}"
        for name, stored in [
            ("clean_leads", False), ("clean_opportunities", False), ("clean_ad_spend", False),
            ("clean_team_costs", False), ("lead_funnel", False), ("monthly_channel_costs", False),
            ("unit_economics", True), ("channel_performance", True),
        ]
    ),
    *UNIT_ECONOMICS_CTES,
    *CHANNEL_PERFORMANCE_CTES,
)
