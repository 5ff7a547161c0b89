"""Reference SQL (DuckDB dialect) of the list-text and text jobs."""

from funnelworks.plans.analyses_sql import pct
from funnelworks.plans.models_sql import with_models

# One list element: a quoted string with backslash escapes, or None.
ELEMENT = r"""'(?:[^'\\]|\\[\s\S])*'|"(?:[^"\\]|\\[\s\S])*"|None"""
# A whole list: brackets around zero or more comma-separated elements.
LIST = rf"""^\s*\[\s*(?:(?:{ELEMENT})(?:\s*,\s*(?:{ELEMENT}))*)?\s*\]\s*$"""
# White space as Unicode defines it.
SPACE = r"[\s\p{Z}\x{85}]"


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _elements(column: str) -> str:
    """(lead_id, position, token) rows of one list column of clean_leads."""
    return (
        f"SELECT lead_id, inferred_channel, '{column}' AS list_name, t.position, t.token "
        f"FROM clean_leads, LATERAL (SELECT generate_subscripts(toks, 1) AS position, unnest(toks) AS token "
        f"FROM (SELECT regexp_extract_all({column}, {_sql_text('(' + ELEMENT + ')')}) AS toks)) t "
        f"WHERE regexp_matches({column}, {_sql_text(LIST)})"
    )


def _value(token: str) -> str:
    body = f"substring({token}, 2, length({token}) - 2)"
    return f"CASE WHEN {token} <> 'None' THEN regexp_replace({body}, '(?s)\\\\(.)', '\\1', 'g') END"


def _normalized(v: str) -> str:
    return f"lower(regexp_replace({v}, {_sql_text('^' + SPACE + '+|' + SPACE + '+$')}, '', 'g'))"


ELEMENTS_CTE = "elements AS (" + " UNION ALL ".join(
    _elements(c) for c in ("marketplaces_used", "online_ordering_used", "cuisine_types")
) + ")"

LEAD_LIST_VALUES_SQL = with_models(
    f"SELECT lead_id, list_name, position::INTEGER AS position, {_value('token')} AS value FROM elements",
    ELEMENTS_CTE,
)


def _listed_value_win_rates(column: str, out: str) -> str:
    return with_models(f"""
SELECT {out}, count(*) AS leads, count(*) FILTER (WHERE converted) AS converted,
  count(*) FILTER (WHERE won) AS won,
  {pct('count(*) FILTER (WHERE converted)', 'count(*)')} AS conversion_pct,
  {pct('count(*) FILTER (WHERE won)', 'count(*)')} AS win_pct
FROM (SELECT DISTINCT lead_id, {_normalized(_value('token'))} AS {out}
      FROM elements WHERE list_name = '{column}' AND lead_id IS NOT NULL) v
JOIN (SELECT lead_id, bool_or(is_converted) AS converted, bool_or(funnel_stage = '5_closed_won') AS won
      FROM lead_funnel WHERE lead_id IS NOT NULL GROUP BY lead_id) o USING (lead_id)
WHERE {out} IS NOT NULL
GROUP BY {out}""", ELEMENTS_CTE)


CUISINE_WIN_RATES_SQL = _listed_value_win_rates("cuisine_types", "cuisine")
MARKETPLACE_WIN_RATES_SQL = _listed_value_win_rates("marketplaces_used", "marketplace")

ORDERING_TOOL_ADOPTION_SQL = with_models(f"""
SELECT inferred_channel, tool, count(DISTINCT lead_id) AS leads_using,
  {pct('count(DISTINCT lead_id)', 'any_value(b.base)')} AS share_pct
FROM (SELECT lead_id, inferred_channel, {_normalized(_value('token'))} AS tool
      FROM elements WHERE list_name = 'online_ordering_used' AND lead_id IS NOT NULL) t
JOIN (SELECT inferred_channel, count(DISTINCT lead_id) AS base FROM clean_leads
      WHERE lead_id IS NOT NULL AND regexp_matches(online_ordering_used, {_sql_text(LIST)})
      GROUP BY inferred_channel) b USING (inferred_channel)
WHERE tool IS NOT NULL
GROUP BY inferred_channel, tool""", ELEMENTS_CTE)

LOST_NOTE_KEYWORDS_SQL = with_models("""
SELECT lost_reason, word, opportunities, word_rank::INTEGER AS word_rank
FROM (SELECT lost_reason, word, count(DISTINCT opportunity_id) AS opportunities,
        row_number() OVER (PARTITION BY lost_reason ORDER BY count(DISTINCT opportunity_id) DESC, word) AS word_rank
      FROM (SELECT lost_reason, opportunity_id,
              unnest(regexp_split_to_array(lower(closed_lost_notes), '[^\\p{L}\\p{Nd}]+')) AS word
            FROM clean_opportunities
            WHERE is_closed_lost AND coalesce(lost_reason <> '', false) AND closed_lost_notes IS NOT NULL)
      WHERE length(word) >= 3
      GROUP BY lost_reason, word)
WHERE word_rank <= 20""")
