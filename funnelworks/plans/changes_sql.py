"""Reference SQL (DuckDB dialect) of the change-extract jobs.

Over the raw tables registered as views under their names.  The latest
version of a record is the update row with the greatest
(modified_at, batch_id, extracted_at); exact repeated rows count once.
"""

from funnelworks.operators.trends import RESTATED_METRICS
from funnelworks.plans import models_sql
from funnelworks.sources.schemas import LEAD_FIELDS, OPPORTUNITY_FIELDS


def _upsert(base: str, updates: str, key: str, fields: list[str]) -> str:
    cols = ", ".join(fields)
    # Versions tied on every stamp: the greatest record, column by column.
    rest = ", ".join(f"{c} DESC NULLS LAST" for c in fields if c != key)
    return f"""
WITH u AS (SELECT DISTINCT * FROM {updates} WHERE {key} IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {key}
    ORDER BY modified_at DESC, batch_id DESC, extracted_at DESC, is_deleted DESC, {rest}) AS rn
  FROM u
)
SELECT {cols}, batch_id AS last_batch_id, modified_at AS last_modified_at
FROM ranked WHERE rn = 1 AND NOT is_deleted
UNION ALL
SELECT DISTINCT {cols}, CAST(0 AS BIGINT), CAST(NULL AS TIMESTAMPTZ)
FROM {base} b WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM u)
"""


UPSERT_LEADS_SQL = _upsert("leads", "lead_updates", "lead_id", LEAD_FIELDS)
UPSERT_OPPORTUNITIES_SQL = _upsert("opportunities", "opportunity_updates", "opportunity_id", OPPORTUNITY_FIELDS)

LEAD_CONVERSION_EVENTS_SQL = """
WITH conv AS (
  SELECT lead_id, converted_opportunity_id, batch_id, modified_at,
    row_number() OVER (PARTITION BY lead_id ORDER BY modified_at, batch_id) AS rn
  FROM lead_updates
  WHERE NOT is_deleted AND coalesce(converted_opportunity_id <> '', false) AND lead_id IS NOT NULL
), base AS (
  SELECT lead_id, bool_or(coalesce(converted_opportunity_id <> '', false)) AS had
  FROM leads WHERE lead_id IS NOT NULL GROUP BY lead_id
)
SELECT conv.lead_id, converted_opportunity_id, batch_id, modified_at AS converted_at,
  base.had IS NULL AS is_new_lead
FROM conv LEFT JOIN base USING (lead_id)
WHERE rn = 1 AND NOT coalesce(base.had, false)
"""

STAGE_TRANSITIONS_BY_BATCH_SQL = """
WITH base AS (
  SELECT opportunity_id,
    CASE WHEN count(DISTINCT stage_name) + CASE WHEN count(*) FILTER (WHERE stage_name IS NULL) > 0 THEN 1 ELSE 0 END = 1
         THEN max(stage_name) END AS base_stage
  FROM opportunities WHERE opportunity_id IS NOT NULL GROUP BY opportunity_id
), live AS (
  SELECT DISTINCT * FROM opportunity_updates WHERE NOT is_deleted AND opportunity_id IS NOT NULL
), ordered AS (
  SELECT live.*, base.base_stage,
    row_number() OVER w AS rn, lag(stage_name) OVER w AS prev_stage
  FROM live LEFT JOIN base USING (opportunity_id)
  WINDOW w AS (PARTITION BY opportunity_id ORDER BY modified_at, batch_id, stage_name NULLS FIRST)
), moves AS (
  SELECT batch_id, CASE WHEN rn = 1 THEN base_stage ELSE prev_stage END AS from_stage, stage_name AS to_stage,
    opportunity_id
  FROM ordered
)
SELECT batch_id, from_stage, to_stage, count(DISTINCT opportunity_id) AS opportunities
FROM moves WHERE from_stage IS DISTINCT FROM to_stage
GROUP BY ALL
"""

OPPORTUNITY_STAGE_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT * FROM opportunity_updates WHERE opportunity_id IS NOT NULL
), o AS (
  SELECT *, row_number() OVER w AS rn, lag(stage_name) OVER w AS prev_stage,
    lag(is_deleted) OVER w AS prev_deleted, lead(modified_at) OVER w AS next_modified
  FROM v WINDOW w AS (PARTITION BY opportunity_id
    ORDER BY modified_at, batch_id, extracted_at, is_deleted, stage_name NULLS FIRST)
), s AS (
  SELECT *, sum(CASE WHEN NOT is_deleted AND (rn = 1 OR prev_deleted OR stage_name IS DISTINCT FROM prev_stage)
                     THEN 1 ELSE 0 END) OVER (PARTITION BY opportunity_id ORDER BY rn) AS period
  FROM o
)
SELECT opportunity_id, arg_min_null(stage_name, rn) AS stage_name, arg_min(modified_at, rn) AS valid_from,
  arg_max_null(next_modified, rn) AS valid_to, arg_max_null(next_modified, rn) IS NULL AS is_current,
  count(*) AS versions
FROM s WHERE NOT is_deleted
GROUP BY opportunity_id, period
"""

STAGE_DWELL_TIMES_SQL = f"""
WITH history AS ({OPPORTUNITY_STAGE_HISTORY_SQL}),
d AS (SELECT *, CASE WHEN valid_to IS NOT NULL
                     THEN epoch(valid_to)::BIGINT - epoch(valid_from)::BIGINT END AS seconds FROM history),
d2 AS (SELECT *, seconds / 3600.0 AS hours FROM d),
ranked AS (SELECT stage_name, hours,
             row_number() OVER (PARTITION BY stage_name ORDER BY hours) AS rn,
             count(hours) OVER (PARTITION BY stage_name) AS n
           FROM d2 WHERE hours IS NOT NULL)
SELECT stage_name, count(hours) AS closed_periods, count(*) FILTER (WHERE is_current) AS open_periods,
  sum(seconds)::DOUBLE / nullif(count(seconds), 0) / 3600.0 AS mean_hours,
  (SELECT min(hours) FROM ranked r WHERE r.stage_name IS NOT DISTINCT FROM d2.stage_name
     AND r.rn >= ceil(0.5 * r.n - 1e-9)) AS median_hours
FROM d2 GROUP BY stage_name
"""


def _report_over(leads: str, opportunities: str) -> str:
    """The monthly report as rows (month, channel, metric, value) over other lead and deal tables."""
    values = ", ".join(f"{{'metric': '{m}', 'value': {m}::DOUBLE}}" for m in RESTATED_METRICS)
    return f"""(WITH leads AS (SELECT * FROM {leads}), opportunities AS (SELECT * FROM {opportunities})
  SELECT month, channel, unnest([{values}], recursive := true) FROM ({models_sql.UNIT_ECONOMICS_SQL}))"""


UNIT_ECONOMICS_RESTATEMENT_SQL = f"""
WITH leads_before AS (SELECT DISTINCT * FROM leads WHERE lead_id IS NOT NULL),
opportunities_before AS (SELECT DISTINCT * FROM opportunities WHERE opportunity_id IS NOT NULL),
leads_after AS ({UPSERT_LEADS_SQL}),
opportunities_after AS ({UPSERT_OPPORTUNITIES_SQL})
SELECT month, channel, metric, b.value AS value_before, a.value AS value_after, a.value - b.value AS change
FROM {_report_over('leads_before', 'opportunities_before')} b
FULL JOIN {_report_over('leads_after', 'opportunities_after')} a USING (month, channel, metric)
"""
