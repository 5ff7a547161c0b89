"""Records of one export without their counterpart in another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.parsing import present


def rows_per_key(tables: dict[str, tuple[DataFrame, str]], flag_of: str, flag: Column) -> DataFrame:
    """(record_id, one row count per table, flag): every present key of the tables.

    ``flag`` is a test over the rows of the table ``flag_of``, true if any
    row of the key passes.  All tables are counted in one aggregation, which
    keeps a few numbers per key and never sorts or joins.
    """
    marked = [
        rows.where(present(key)).select(
            F.col(key).alias("record_id"), F.lit(name).alias("table"),
            (F.coalesce(flag, F.lit(False)) if name == flag_of else F.lit(False)).alias("flag"),
        )
        for name, (rows, key) in tables.items()
    ]
    counts = [F.count_if(F.col("table") == name).alias(name) for name in tables]
    return reduce(DataFrame.unionByName, marked).groupBy("record_id").agg(*counts, F.bool_or("flag").alias("flag"))


def problems(keys: DataFrame, found: dict[str, tuple[Column, str]]) -> DataFrame:
    """(problem, record_id, source_rows) for each problem whose test a key passes, with the rows of the table it names."""
    each = [
        F.when(test, F.struct(F.lit(problem).alias("problem"), F.col(table).alias("source_rows")))
        for problem, (test, table) in found.items()
    ]
    return keys.select("record_id", F.explode(F.array_compact(F.array(*each))).alias("p")).select(
        "p.problem", "record_id", "p.source_rows"
    )


def reconcile_exports(leads: DataFrame, opportunities: DataFrame, forms: DataFrame, subscriptions: DataFrame,
                      won_stage: str = "Closed Won") -> DataFrame:
    """Leads, deals, forms and subscriptions that another export should hold as well but does not.

    Keys are exact texts; NULL and the empty text are none.
    """
    deals = rows_per_key({
        "leads": (leads, "converted_opportunity_id"), "opportunities": (opportunities, "opportunity_id"),
        "subscriptions": (subscriptions, "opportunity_id"),
    }, "opportunities", F.col("stage_name") == won_stage)
    people = rows_per_key({"leads": (leads, "lead_id"), "forms": (forms, "lead_id")}, "leads", present("form_submission_date"))
    linked, known, billed, sent = (F.col(c) > 0 for c in ("leads", "opportunities", "subscriptions", "forms"))
    flag = F.col("flag")
    return problems(deals, {
        "unknown_deal": (linked & ~known, "leads"),
        "deal_without_lead": (known & ~linked, "opportunities"),
        "won_not_billed": (flag & ~billed, "opportunities"),
        "billed_not_won": (billed & known & ~flag, "subscriptions"),
        "billed_unknown_deal": (billed & ~known, "subscriptions"),
    }).unionByName(problems(people, {
        "lead_without_form": (flag & ~sent, "leads"),
        "form_without_lead": (sent & ~linked, "forms"),
    }))
