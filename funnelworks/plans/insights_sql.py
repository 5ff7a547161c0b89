"""DuckDB SQL for what the jobs in ``insights`` return, over views named as the raw tables."""

from __future__ import annotations

from funnelworks.plans.analyses_sql import CUSTOMER_RETENTION_COHORTS_SQL
from funnelworks.plans.changes_sql import OPPORTUNITY_STAGE_HISTORY_SQL
from funnelworks.plans.models_sql import CLEAN_LEADS_SQL, MONTHLY_CHANNEL_COSTS_SQL, with_models

TIME_TO_CLOSE_CURVES_SQL = with_models("""
SELECT resolved_channel, day, at_risk::BIGINT AS at_risk, won_deals, lost_deals, open_pct,
  sum(won_deals / at_risk * before) OVER w AS won_pct, sum(lost_deals / at_risk * before) OVER w AS lost_pct
FROM (SELECT *, coalesce(lag(open_pct) OVER (PARTITION BY resolved_channel ORDER BY day), 100) AS before
      FROM (SELECT *, 100 * product(1 - (won_deals + lost_deals) / at_risk) OVER (PARTITION BY resolved_channel ORDER BY day) AS open_pct
            FROM (SELECT e.resolved_channel, e.day, count(*) FILTER (WHERE e.won) AS won_deals,
                    count(*) FILTER (WHERE NOT e.won) AS lost_deals,
                    (SELECT count(*) FROM watched r WHERE r.resolved_channel = e.resolved_channel AND r.day >= e.day)::DOUBLE AS at_risk
                  FROM watched e WHERE e.ended GROUP BY ALL)))
WINDOW w AS (PARTITION BY resolved_channel ORDER BY day)""",
    """watched AS (SELECT resolved_channel, won, closed AND days <= age AS ended,
         CASE WHEN closed AND days <= age THEN days ELSE age END AS day
       FROM (SELECT resolved_channel, opportunity_id, coalesce(bool_or(is_closed_won), false) AS won,
               coalesce(bool_or(is_closed_won OR is_closed_lost), false) AS closed, coalesce(bool_or(is_open), false) AS is_open,
               date_diff('day', min(opportunity_created_date)::DATE, DATE '2024-12-31') AS age,
               max(days_to_close) FILTER (WHERE is_closed_won OR is_closed_lost) AS days
             FROM lead_funnel WHERE opportunity_id IS NOT NULL AND opportunity_created_date >= DATE '2000-01-01' GROUP BY ALL)
       WHERE age >= 0 AND (closed AND days >= 0 OR NOT closed AND is_open))""")

RECURRING_REVENUE_BRIDGE_SQL = with_models("""
SELECT month, resolved_channel, count(*) FILTER (WHERE opening) AS opening_customers,
  count(*) FILTER (WHERE closing AND NOT ever) AS new_customers,
  count(*) FILTER (WHERE closing AND ever AND NOT opening) AS returned_customers,
  count(*) FILTER (WHERE opening AND NOT closing) AS lost_customers,
  count(*) FILTER (WHERE closing) AS closing_customers, 500 * count(*) FILTER (WHERE closing) AS monthly_revenue
FROM (SELECT *, coalesce(lag(closing) OVER w, false) AS opening,
        coalesce(bool_or(closing) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS ever
      FROM (SELECT month, opportunity_id, coalesce(resolved_channel, 'unlinked') AS resolved_channel,
              bool_or(started_on <= last_day(month) AND coalesce(cancelled_on > last_day(month), true)) AS closing
            FROM (SELECT * FROM known, (SELECT unnest(range(date_trunc('month', min(started_on)), TIMESTAMP '2025-02-02', INTERVAL 1 MONTH))::DATE AS month FROM known))
            LEFT JOIN (SELECT DISTINCT opportunity_id, resolved_channel FROM lead_funnel) USING (opportunity_id)
            GROUP BY ALL)
      WINDOW w AS (PARTITION BY opportunity_id, resolved_channel ORDER BY month))
GROUP BY ALL""",
    "known AS (SELECT * FROM subscriptions WHERE opportunity_id IS NOT NULL AND started_on <= DATE '2025-02-28')")

COHORT_CASH_PAYBACK_SQL = f"""
SELECT cohort_month, resolved_channel, months_since, active_customers, revenue_to_date, channel_cost,
  100.0 * revenue_to_date / nullif(channel_cost::DOUBLE, 0) AS paid_back_pct,
  min(months_since) FILTER (WHERE revenue_to_date >= channel_cost) OVER (PARTITION BY cohort_month, resolved_channel) AS payback_months
FROM (SELECT *, total_channel_cost AS channel_cost,
        500 * sum(active_customers) OVER (PARTITION BY cohort_month, resolved_channel ORDER BY months_since) AS revenue_to_date
      FROM ({CUSTOMER_RETENTION_COHORTS_SQL}) c
      LEFT JOIN ({MONTHLY_CHANNEL_COSTS_SQL}) m ON m.expense_month = c.cohort_month AND m.channel = c.resolved_channel)"""

RECONCILE_EXPORTS_SQL = """
WITH l AS (SELECT * FROM leads), o AS (SELECT * FROM opportunities)
SELECT 'unknown_deal' AS problem, converted_opportunity_id AS record_id, count(*) AS source_rows FROM l
WHERE converted_opportunity_id <> '' AND converted_opportunity_id NOT IN (SELECT opportunity_id FROM o WHERE opportunity_id IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'deal_without_lead', opportunity_id, count(*) FROM o
WHERE opportunity_id <> '' AND opportunity_id NOT IN (SELECT converted_opportunity_id FROM l WHERE converted_opportunity_id IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'lead_without_form', lead_id, count(*) FROM l
WHERE lead_id <> '' AND lead_id NOT IN (SELECT lead_id FROM form_submissions WHERE lead_id IS NOT NULL)
GROUP BY ALL HAVING count(*) FILTER (WHERE form_submission_date <> '') > 0
UNION ALL SELECT 'form_without_lead', lead_id, count(*) FROM form_submissions
WHERE lead_id <> '' AND lead_id NOT IN (SELECT lead_id FROM l WHERE lead_id IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'won_not_billed', opportunity_id, count(*) FROM o
WHERE opportunity_id <> '' AND opportunity_id NOT IN (SELECT opportunity_id FROM subscriptions WHERE opportunity_id IS NOT NULL)
GROUP BY ALL HAVING count(*) FILTER (WHERE stage_name = 'Closed Won') > 0
UNION ALL SELECT 'billed_not_won', opportunity_id, count(*) FROM subscriptions
WHERE opportunity_id <> '' AND opportunity_id IN (SELECT opportunity_id FROM o)
  AND opportunity_id NOT IN (SELECT opportunity_id FROM o WHERE stage_name = 'Closed Won' AND opportunity_id IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'billed_unknown_deal', opportunity_id, count(*) FROM subscriptions
WHERE opportunity_id <> '' AND opportunity_id NOT IN (SELECT opportunity_id FROM o WHERE opportunity_id IS NOT NULL) GROUP BY ALL"""

_LEAD_VALUES = """coalesce(sales_call_count, 0) + coalesce(sales_text_count, 0) + coalesce(sales_email_count, 0) AS total_touches,
    CASE WHEN predicted_sales_with_owner NOT IN ('nan', '', '0')
         THEN try_cast(replace(predicted_sales_with_owner, ',', '.') AS DECIMAL(12,2)) END AS predicted_sales_with_owner,
    coalesce(upper(connected_with_decision_maker) = 'TRUE', false) AS connected_with_decision_maker"""

LEAD_STATE_AT_STAGE_MOVES_SQL = f"""
WITH moves AS (SELECT opportunity_id, valid_from, stage_name FROM ({OPPORTUNITY_STAGE_HISTORY_SQL})
               WHERE valid_to IS DISTINCT FROM valid_from),
updates AS (SELECT lead_id, converted_opportunity_id AS deal, modified_at, batch_id, extracted_at, is_deleted, {_LEAD_VALUES}
            FROM lead_updates WHERE lead_id <> ''),
base AS (SELECT lead_id, deal, max(total_touches) AS total_touches, max(predicted_sales_with_owner) AS predicted_sales_with_owner,
           bool_or(connected_with_decision_maker) AS connected_with_decision_maker
         FROM (SELECT lead_id, converted_opportunity_id AS deal, {_LEAD_VALUES} FROM leads WHERE lead_id <> '') GROUP BY ALL),
seen AS (SELECT DISTINCT m.*, l.lead_id
         FROM moves m JOIN (SELECT lead_id, deal FROM updates UNION SELECT lead_id, deal FROM base) l ON l.deal = m.opportunity_id),
latest AS (SELECT s.*, arg_max(u, (u.modified_at, u.batch_id, u.extracted_at)) AS v
           FROM seen s LEFT JOIN updates u ON u.lead_id = s.lead_id AND u.modified_at <= s.valid_from GROUP BY ALL)
SELECT opportunity_id, valid_from, stage_name, lead_id, v.modified_at AS version_from, v.total_touches AS total_touches,
  v.predicted_sales_with_owner AS predicted_sales_with_owner, v.connected_with_decision_maker AS connected_with_decision_maker
FROM latest WHERE v.lead_id IS NOT NULL AND NOT v.is_deleted AND v.deal = opportunity_id
UNION ALL
SELECT opportunity_id, valid_from, stage_name, l.lead_id, NULL, b.total_touches, b.predicted_sales_with_owner, b.connected_with_decision_maker
FROM latest l JOIN base b ON b.lead_id = l.lead_id AND b.deal = l.opportunity_id WHERE l.v.lead_id IS NULL"""
