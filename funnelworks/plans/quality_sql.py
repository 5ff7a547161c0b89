"""Reference SQL (DuckDB dialect) of the data-quality jobs."""

from funnelworks.plans.models_sql import sql_date, sql_timestamp, with_models
from funnelworks.operators.cleaning import LEAD_TIMESTAMPS, OPPORTUNITY_DATES, OPPORTUNITY_TIMESTAMPS


def _key_findings(table: str, key: str) -> list[str]:
    return [
        f"SELECT {key}, '{key}' AS column_name, 'null_key' AS problem, NULL::VARCHAR AS bad_value "
        f"FROM {table} WHERE {key} IS NULL",
        f"SELECT {key}, '{key}', 'empty_key', NULL FROM {table} WHERE {key} = ''",
        f"SELECT {key}, '{key}', 'duplicate_key', {key} FROM {table} WHERE {key} IN "
        f"(SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)",
    ]


VALIDATE_RAW_LEADS_SQL = "\nUNION ALL\n".join(
    _key_findings("leads", "lead_id")
    + [
        "SELECT lead_id, 'form_submission_date', 'bad_date', form_submission_date FROM leads "
        f"WHERE coalesce(form_submission_date <> '', false) AND {sql_date('form_submission_date')} IS NULL"
    ]
    + [
        f"SELECT lead_id, '{c}', 'bad_timestamp', {c} FROM leads WHERE {c} IS NOT NULL AND {sql_timestamp(c)} IS NULL"
        for c in LEAD_TIMESTAMPS
    ]
    + [
        "SELECT lead_id, 'predicted_sales_with_owner', 'bad_number', predicted_sales_with_owner FROM leads "
        "WHERE predicted_sales_with_owner NOT IN ('nan', '', '0') "
        "AND try_cast(replace(predicted_sales_with_owner, ',', '.') AS DECIMAL(12,2)) IS NULL",
        "SELECT lead_id, 'connected_with_decision_maker', 'bad_flag', connected_with_decision_maker FROM leads "
        "WHERE upper(connected_with_decision_maker) NOT IN ('TRUE', 'FALSE')",
    ]
)

VALIDATE_RAW_OPPORTUNITIES_SQL = "\nUNION ALL\n".join(
    _key_findings("opportunities", "opportunity_id")
    + [
        f"SELECT opportunity_id, '{c}', 'bad_timestamp', {c} FROM opportunities "
        f"WHERE {c} IS NOT NULL AND {sql_timestamp(c)} IS NULL"
        for c in OPPORTUNITY_TIMESTAMPS
    ]
    + [
        f"SELECT opportunity_id, '{c}', 'bad_date', {c} FROM opportunities "
        f"WHERE coalesce({c} <> '', false) AND {sql_date(c)} IS NULL"
        for c in OPPORTUNITY_DATES
    ]
    + [
        "SELECT opportunity_id, 'stage_name', 'near_miss_stage', stage_name FROM opportunities "
        "WHERE stage_name NOT IN ('Closed Won', 'Closed Lost') "
        "AND lower(regexp_replace(stage_name, '[\\s\\-]+', '', 'g')) IN ('closedwon', 'closedlost')",
        "SELECT opportunity_id, 'how_did_you_hear_about_us_c', 'unmapped_attribution', how_did_you_hear_about_us_c "
        "FROM opportunities WHERE coalesce(how_did_you_hear_about_us_c <> '', false) AND how_did_you_hear_about_us_c "
        "NOT IN ('Facebook/IG', 'Media Outlet', 'Youtube', 'Word of mouth', 'Cold call')",
    ]
)


def _amount_findings(source: str, column: str) -> list[str]:
    base = f"SELECT '{source}' AS source, month, '{column}' AS column_name"
    return [
        f"{base}, 'missing_amount' AS problem FROM {source} WHERE NOT coalesce({column} <> '', false)",
        f"{base}, 'minus_sign' FROM {source} WHERE contains({column}, '-')",
        f"{base}, 'dot_in_amount' FROM {source} WHERE contains({column}, '.')",
        f"{base}, 'unexpected_prefix' FROM {source} WHERE coalesce({column} <> '', false) "
        f"AND NOT starts_with({column}, 'US$' || chr(9))",
    ]


VALIDATE_COST_EXPORTS_SQL = "\nUNION ALL\n".join(
    _amount_findings("advertising", "advertising")
    + _amount_findings("expenses_salary_and_commissions", "outbound_sales_team")
    + _amount_findings("expenses_salary_and_commissions", "inbound_sales_team")
    + [
        "SELECT DISTINCT 'advertising', month, 'month', 'month_only_in_advertising' FROM advertising "
        "WHERE month IS NOT NULL AND month NOT IN (SELECT month FROM expenses_salary_and_commissions "
        "WHERE month IS NOT NULL)",
        "SELECT DISTINCT 'expenses_salary_and_commissions', month, 'month', 'month_only_in_salaries' "
        "FROM expenses_salary_and_commissions WHERE month IS NOT NULL AND month NOT IN "
        "(SELECT month FROM advertising WHERE month IS NOT NULL)",
    ]
)


def _key_tests(relation: str, key: str) -> str:
    return (
        f"SELECT '{relation}' AS relation, '{key}' AS column_name, t.test, t.failures, "
        "CASE WHEN t.failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ("
        f"SELECT 'unique' AS test, (SELECT count(*) FROM (SELECT {key} FROM {relation} WHERE {key} IS NOT NULL "
        f"GROUP BY {key} HAVING count(*) > 1)) AS failures "
        f"UNION ALL SELECT 'not_null', (SELECT count(*) FROM {relation} WHERE {key} IS NULL)) t"
    )


RUN_DATA_TESTS_SQL = with_models(
    "\nUNION ALL\n".join(
        _key_tests(r, k)
        for r, k in [
            ("leads", "lead_id"), ("clean_leads", "lead_id"), ("lead_funnel", "lead_id"),
            ("opportunities", "opportunity_id"), ("clean_opportunities", "opportunity_id"),
            ("clean_ad_spend", "expense_month"), ("clean_team_costs", "expense_month"),
        ]
    )
)


def _removed(table: str, key: str) -> str:
    """Rows removed per key and reason."""
    return f"""
SELECT '{table}' AS table_name, {key} AS key_value, 'missing_key' AS reason, count(*) AS removed_rows
FROM {table} WHERE coalesce({key}, '') = '' GROUP BY {key}
UNION ALL
SELECT '{table}', {key}, unnest(['repeat', 'superseded']), unnest([count(*) - count(DISTINCT r), count(DISTINCT r) - 1])
FROM (SELECT {key}, {table} AS r FROM {table} WHERE {key} <> '') GROUP BY {key}
"""


REPAIR_EXPORT_KEYS_SQL = f"""
SELECT * FROM ({_removed('leads', 'lead_id')} UNION ALL {_removed('opportunities', 'opportunity_id')})
WHERE removed_rows > 0
"""
