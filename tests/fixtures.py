"""Small hand-built raw tables with known answers.

Rows are made up for the tests; every raw value is text as in the exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelworks.sources.schemas import ADVERTISING, LEADS, OPPORTUNITIES, TEAM_COSTS
from funnelworks.sources.tables import RawTables

NBSP = "\u00a0"


def money(units: str) -> str:
    """'9876,50' written as the finance exports do: 'US$<tab>9<nbsp>876,50'."""
    whole, cents = units.split(",")
    groups = []
    while len(whole) > 3:
        groups.insert(0, whole[-3:])
        whole = whole[:-3]
    groups.insert(0, whole)
    return f"US$\t{NBSP.join(groups)},{cents}"


def lead(lead_id, form=None, calls=None, texts=None, emails=None, first_call=None, prediction=None, opp=None):
    return (
        lead_id, form, calls, texts, emails, first_call, None, None, None, None, None,
        prediction, None, None, None, None, None, None, opp,
    )


GOLDEN_LEADS = [
    lead("L1", "0024-01-08", 2, 1, None, "2024-01-09 08:00:00", "1000,50", "O1"),
    lead("L2", "n/a", 1, 0, 0, "2024-01-14 08:00:00", "nan", "O2"),
    lead("L3", "2024-01-30", 4, 0, 1, "2024-01-29 08:00:00", "0", "O3"),
    lead("L4", "", 3, 3, 0, None, "0,0", "O4"),
    lead("L5", "2024-03-01", 1, 1, 0, None, "2000", "O5"),
    lead("L6", None, None, None, None, None, "1 234,50", "O6"),
    lead("L7", None, 5, 0, 0, None, "5000", "O7"),
    lead("L8", None, 2, 0, 0, None, "2500", "O7"),
    lead("L9", "2024-02-02", 0, 0, 2, None, "", "O99"),
    lead("L10", None, 1, 0, 0, None, None, ""),
]


def opp(opp_id, stage, reason, source, created, held, demo_set, demo_time, close):
    return (opp_id, stage, reason, None, None, source, created, held, demo_set, demo_time, close, None, None)


GOLDEN_OPPORTUNITIES = [
    opp("O1", "Closed Won", None, "Youtube", "2024-01-10 23:30:00", "TRUE", "0024-01-10", "2024-01-11 00:30:00", "0024-01-20"),
    opp("O2", "Closed Won", None, "", "2024-01-15 10:00:00", "true", "2024-01-15", "2024-01-18 10:00:00", "2024-02-04"),
    opp("O3", "Closed Lost", "Price", "Cold call", "2024-02-01 09:00:00", "TRUE", "2024-02-01", "2024-02-03 09:00:00", "2024-02-07"),
    opp("O4", "Closed Lost", "No Demo Held", "YouTube", "2024-02-05 09:00:00", "FALSE", "2024-02-05", None, "2024-02-09"),
    opp("O5", "Demo Set", None, None, "2024-03-02 09:00:00", None, "2024-03-02", None, ""),
    opp("O6", None, None, None, "bad", "FALSE", "", None, None),
    opp("O7", "Closed Won", None, "Cold call", "2024-02-10 09:00:00", "TRUE", None, "2024-02-14 09:00:00", "2024-02-21"),
    opp("O8", "Closed Won", None, "Cold call", "2024-01-05 09:00:00", "TRUE", "2024-01-05", None, "2024-01-06"),
]

GOLDEN_ADVERTISING = [("Jan-24", money("1000,00")), ("Feb-24", money("2000,50"))]
GOLDEN_TEAM_COSTS = [
    ("Jan-24", money("600,00"), money("500,00")),
    ("Feb-24", money("900,00"), money("999,50")),
    ("Mar-24", money("300,00"), money("700,00")),
]


def golden_raw(spark: SparkSession) -> RawTables:
    return RawTables(
        leads=spark.createDataFrame(GOLDEN_LEADS, LEADS),
        opportunities=spark.createDataFrame(GOLDEN_OPPORTUNITIES, OPPORTUNITIES),
        advertising=spark.createDataFrame(GOLDEN_ADVERTISING, ADVERTISING),
        team_costs=spark.createDataFrame(GOLDEN_TEAM_COSTS, TEAM_COSTS),
    )


def rows_by(df: DataFrame, *keys: str) -> dict:
    out = {}
    for row in df.collect():
        d = row.asDict()
        out[tuple(d[k] for k in keys) if len(keys) > 1 else d[keys[0]]] = d
    return out
