"""Parsing of dirty export text into typed columns.

All helpers return native Spark column expressions, so they stay inside
whole-stage code generation and are pruned and pushed like any other column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelworks.settings import DEFAULT_RULES, FunnelRules

# Amounts are exact decimals with two places; more than ten integer digits
# does not fit and reads as NULL.
MONEY_TYPE = "decimal(12,2)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """True when the text is neither NULL nor the empty string; never NULL."""
    c = col_of(c)
    return F.coalesce(c != F.lit(""), F.lit(False))


def repaired_date(c: Column | str) -> Column:
    """Calendar date of a year-month-day text, fixing a '00' year typo.

    '0024-03-05' reads as 2024-03-05.  Missing, empty or invalid text
    ('2024-02-30', '31/12/2024', 'n/a') gives NULL.
    """
    c = col_of(c)
    return F.try_to_date(F.regexp_replace(c, r"^00", "20"), "yyyy-M-d")


def wall_clock_timestamp(c: Column | str) -> Column:
    """ISO date-time text read as its wall-clock time; zone suffix ignored.

    No year repair; text that does not start with a whole ISO date, or has
    spaces around it, gives NULL.
    """
    c = col_of(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}(?:[T ].*\S)?$"), c.try_cast("timestamp_ntz"))


def month_label(c: Column | str, what: str = "month label") -> Column:
    """First day of the month a 'Mon-YY' label names ('Jan-24' -> 2024-01-01).

    A label that does not read this way fails the job instead of becoming
    NULL: costs of an unknown month must never be dropped silently.
    """
    c = col_of(c)
    parsed = F.try_to_date(F.concat(F.lit("01-"), c), "dd-MMM-yy")
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"unreadable {what}: "), F.coalesce(c, F.lit("NULL"))))
    ).cast("date")


def currency_amount(c: Column | str) -> Column:
    """Amount of a finance export text such as 'US$\\t9 876,50' (no-break space).

    Only digits and commas are kept and the comma is the decimal point, so
    currency marks, tabs, separators, minus signs and dots are dropped.  No
    digit, two commas or more than ten integer digits give NULL.
    """
    digits = F.regexp_replace(col_of(c), r"[^0-9,]", "")
    return F.translate(digits, ",", ".").try_cast(MONEY_TYPE)


def predicted_sales(c: Column | str, rules: FunnelRules = DEFAULT_RULES) -> Column:
    """Predicted monthly sales written with a decimal comma ('23786,19').

    Sentinel texts ('nan', '', '0') and NULL mean no prediction; otherwise
    unreadable or too large values also give NULL.  '0,0' is a real zero.
    """
    c = col_of(c)
    value = F.translate(c, ",", ".").try_cast(MONEY_TYPE)
    return F.when(~c.isin(*rules.prediction_sentinels), value)


def flag_true(c: Column | str) -> Column:
    """True only when the upper-cased text is 'TRUE'; NULL and others are false."""
    return F.coalesce(F.upper(col_of(c)) == F.lit("TRUE"), F.lit(False))


def day_diff(end: Column, start: Column) -> Column:
    """Calendar days from ``start`` to ``end`` (dates or timestamps), as bigint."""
    return F.datediff(end.cast("date"), start.cast("date")).cast("bigint")
