"""Data-quality audits: key tests and findings of values cleaning would lose.

Duplicate detection counts rows per key with a map-side combined aggregation
and joins the (usually tiny) duplicate set back with the skew-safe join, so
one key repeated on a third of the rows is still spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.parsing import (
    predicted_sales,
    present,
    repaired_date,
    wall_clock_timestamp,
)
from funnelworks.operators.cleaning import LEAD_TIMESTAMPS, OPPORTUNITY_DATES, OPPORTUNITY_TIMESTAMPS
from funnelworks.operators.joins import skew_safe_left_join
from funnelworks.settings import DEFAULT_RULES, FunnelRules
from funnelworks.sources.schemas import LEAD_FIELDS



def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_key_counts(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values on two or more rows, with their row count."""
    return (
        df.select(key)
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def audit_unique_keys(leads: DataFrame, opportunities: DataFrame) -> DataFrame:
    parts = [
        duplicate_key_counts(df, key).select(
            F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "occurrences"
        )
        for name, df, key in (("leads", leads, "lead_id"), ("opportunities", opportunities, "opportunity_id"))
    ]
    return _union_all(parts)


def audit_not_null_keys(leads: DataFrame) -> DataFrame:
    """Raw lead rows whose key is NULL, all raw columns unchanged."""
    return leads.where(F.col("lead_id").isNull()).select(*LEAD_FIELDS)


def _finding_struct(cond: Column, column: str, problem: str, value: Column | None) -> Column:
    bad = value if value is not None else F.lit(None).cast("string")
    return F.when(
        F.coalesce(cond, F.lit(False)),
        F.struct(F.lit(column).alias("column_name"), F.lit(problem).alias("problem"), bad.alias("bad_value")),
    )


def _row_findings(df: DataFrame, key: str, checks: list[Column]) -> DataFrame:
    """One scan: every row carries an array of its findings, exploded once."""
    found = F.array_compact(F.array(*checks))
    return df.select(F.col(key), F.explode(found).alias("_f")).select(
        key, "_f.column_name", "_f.problem", "_f.bad_value"
    )


def key_findings(df: DataFrame, key: str) -> DataFrame:
    """duplicate_key findings: every row of a non-NULL key on several rows."""
    dups = duplicate_key_counts(df, key).select(F.col(key).alias("_dup_key"), "occurrences")
    flagged = skew_safe_left_join(df.select(key), dups, key, "_dup_key")
    return flagged.where(F.col("occurrences").isNotNull()).select(
        F.col(key), F.lit(key).alias("column_name"), F.lit("duplicate_key").alias("problem"),
        F.col(key).alias("bad_value"),
    )


def _key_checks(key: str) -> list[Column]:
    k = F.col(key)
    return [
        _finding_struct(k.isNull(), key, "null_key", None),
        _finding_struct(k == F.lit(""), key, "empty_key", None),
    ]


def _unreadable(raw: Column, parsed: Column, must_be_present: bool) -> Column:
    given = present(raw) if must_be_present else raw.isNotNull()
    return given & parsed.isNull()


def validate_raw_leads(leads: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    c = F.col
    form = c("form_submission_date")
    pred = c("predicted_sales_with_owner")
    flag = c("connected_with_decision_maker")
    checks = _key_checks("lead_id") + [
        _finding_struct(_unreadable(form, repaired_date(form), True), "form_submission_date", "bad_date", form),
        *[
            _finding_struct(_unreadable(c(n), wall_clock_timestamp(n), False), n, "bad_timestamp", c(n))
            for n in LEAD_TIMESTAMPS
        ],
        _finding_struct(
            pred.isNotNull() & ~pred.isin(*rules.prediction_sentinels) & predicted_sales(pred, rules).isNull(),
            "predicted_sales_with_owner", "bad_number", pred,
        ),
        _finding_struct(flag.isNotNull() & ~F.upper(flag).isin("TRUE", "FALSE"),
                        "connected_with_decision_maker", "bad_flag", flag),
    ]
    return _row_findings(leads, "lead_id", checks).unionByName(key_findings(leads, "lead_id"))


def _squashed(text: Column) -> Column:
    """Lower-cased text without white space or hyphens, to spot near misses."""
    return F.lower(F.regexp_replace(text, r"(?U)[\s\-]+", ""))


def validate_raw_opportunities(opportunities: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    c = F.col
    stage = c("stage_name")
    closed = [rules.won_stage, rules.lost_stage]
    near = ~stage.isin(*closed) & _squashed(stage).isin(*[s.lower().replace(" ", "") for s in closed])
    source = c("how_did_you_hear_about_us_c")
    mapped = [*rules.inbound_labels, *rules.outbound_labels]
    checks = _key_checks("opportunity_id") + [
        *[
            _finding_struct(_unreadable(c(n), wall_clock_timestamp(n), False), n, "bad_timestamp", c(n))
            for n in OPPORTUNITY_TIMESTAMPS
        ],
        *[
            _finding_struct(_unreadable(c(n), repaired_date(n), True), n, "bad_date", c(n))
            for n in OPPORTUNITY_DATES
        ],
        _finding_struct(near, "stage_name", "near_miss_stage", stage),
        _finding_struct(present(source) & ~source.isin(*mapped), "how_did_you_hear_about_us_c",
                        "unmapped_attribution", source),
    ]
    return _row_findings(opportunities, "opportunity_id", checks).unionByName(
        key_findings(opportunities, "opportunity_id")
    )


def amount_findings(df: DataFrame, source: str, column: str) -> DataFrame:
    """Findings about one amount column of a cost export."""
    text = F.col(column)
    checks = [
        ("missing_amount", ~present(text)),
        ("minus_sign", F.coalesce(text.contains("-"), F.lit(False))),
        ("dot_in_amount", F.coalesce(text.contains("."), F.lit(False))),
        ("unexpected_prefix", present(text) & ~text.startswith("US$\t")),
    ]
    problems = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return df.select(
        F.lit(source).alias("source"), F.col("month"), F.lit(column).alias("column_name"),
        F.explode(F.array_compact(problems)).alias("problem"),
    )


def validate_cost_exports(advertising: DataFrame, team_costs: DataFrame) -> DataFrame:
    frames = [
        amount_findings(advertising, "advertising", "advertising"),
        amount_findings(team_costs, "expenses_salary_and_commissions", "outbound_sales_team"),
        amount_findings(team_costs, "expenses_salary_and_commissions", "inbound_sales_team"),
    ]
    ad_months = advertising.select("month").where(F.col("month").isNotNull()).distinct()
    team_months = team_costs.select("month").where(F.col("month").isNotNull()).distinct()
    # Month labels of monthly exports: a few rows per year, bounded by the calendar.
    frames.append(ad_months.join(team_months, "month", "left_anti").select(
        F.lit("advertising").alias("source"), "month", F.lit("month").alias("column_name"),
        F.lit("month_only_in_advertising").alias("problem")))
    frames.append(team_months.join(ad_months, "month", "left_anti").select(
        F.lit("expenses_salary_and_commissions").alias("source"), "month", F.lit("month").alias("column_name"),
        F.lit("month_only_in_salaries").alias("problem")))
    return _union_all(frames)


def key_test_failures(df: DataFrame, relation: str, key: str) -> DataFrame:
    """Two rows (unique, not_null) with the failure counts of one key column.

    One pass: rows are counted per key value (combined map-side), then the
    per-value counts are summarised.
    """
    per_value = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    summary = per_value.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).cast("bigint").alias("unique"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("not_null"),
    )
    tests = summary.select(F.expr("stack(2, 'unique', `unique`, 'not_null', `not_null`)").alias("test", "failures"))
    return tests.select(
        F.lit(relation).alias("relation"), F.lit(key).alias("column_name"), "test", "failures",
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def run_data_tests(relations: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Unique and not-null tests for each (relation name, frame, key column)."""
    return _union_all([key_test_failures(df, name, key) for name, df, key in relations])
