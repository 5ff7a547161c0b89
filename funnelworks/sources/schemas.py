"""Declared schemas of the raw exports.

Raw exports are read with these schemas and never inferred: every CRM field
is text (dates, amounts and flags included) except the activity counts.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(cols: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, L = StringType(), LongType()

LEAD_COLUMNS: list[tuple[str, object]] = [
    ("lead_id", S),
    ("form_submission_date", S),
    ("sales_call_count", L),
    ("sales_text_count", L),
    ("sales_email_count", L),
    ("first_sales_call_date", S),
    ("first_text_sent_date", S),
    ("first_meeting_booked_date", S),
    ("last_sales_call_date", S),
    ("last_sales_activity_date", S),
    ("last_sales_email_date", S),
    ("predicted_sales_with_owner", S),
    ("marketplaces_used", S),
    ("online_ordering_used", S),
    ("cuisine_types", S),
    ("location_count", L),
    ("connected_with_decision_maker", S),
    ("status", S),
    ("converted_opportunity_id", S),
]

OPPORTUNITY_COLUMNS: list[tuple[str, object]] = [
    ("opportunity_id", S),
    ("stage_name", S),
    ("lost_reason_c", S),
    ("closed_lost_notes_c", S),
    ("business_issue_c", S),
    ("how_did_you_hear_about_us_c", S),
    ("created_date", S),
    ("demo_held", S),
    ("demo_set_date", S),
    ("demo_time", S),
    ("close_date", S),
    ("last_sales_call_date_time", S),
    ("account_id", S),
]

# Columns that every change-extract row carries besides its record.
CHANGE_COLUMNS: list[tuple[str, object]] = [
    ("batch_id", L),
    ("extracted_at", TimestampType()),
    ("modified_at", TimestampType()),
    ("is_deleted", BooleanType()),
]

LEADS = _struct(LEAD_COLUMNS)
OPPORTUNITIES = _struct(OPPORTUNITY_COLUMNS)
LEAD_UPDATES = _struct(LEAD_COLUMNS + CHANGE_COLUMNS)
OPPORTUNITY_UPDATES = _struct(OPPORTUNITY_COLUMNS + CHANGE_COLUMNS)
ADVERTISING = _struct([("month", S), ("advertising", S)])
TEAM_COSTS = _struct([("month", S), ("outbound_sales_team", S), ("inbound_sales_team", S)])
EXECUTIVE_COSTS = _struct([("month", S), ("account_executive_team", S)])
FORM_SUBMISSIONS = _struct([("lead_id", S), ("submitted_at", TimestampType())])
SUBSCRIPTIONS = _struct([("opportunity_id", S), ("started_on", DateType()), ("cancelled_on", DateType())])

RAW_SCHEMAS: dict[str, StructType] = {
    "leads": LEADS,
    "opportunities": OPPORTUNITIES,
    "lead_updates": LEAD_UPDATES,
    "opportunity_updates": OPPORTUNITY_UPDATES,
    "advertising": ADVERTISING,
    "expenses_salary_and_commissions": TEAM_COSTS,
    "account_executive_costs": EXECUTIVE_COSTS,
    "form_submissions": FORM_SUBMISSIONS,
    "subscriptions": SUBSCRIPTIONS,
}

LEAD_FIELDS = [name for name, _ in LEAD_COLUMNS]
OPPORTUNITY_FIELDS = [name for name, _ in OPPORTUNITY_COLUMNS]
