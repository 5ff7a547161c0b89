"""Repair of the exports' keys: one current row per key, every other row accounted for.

Rows without a key go, of rows equal in every column one stays, and of the
different rows left under a key the most current one.  Rows move once, dealt
by their key: repeats are counted and the rows of a key ranked where they are.
Rows without a key are dealt by all their values, so they spread as well.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.parsing import present, repaired_date, wall_clock_timestamp
from funnelworks.operators.cleaning import LEAD_COUNTS, stage_flags


def lead_currency() -> list[Column]:
    """The lead row with the latest activity, then with the most touches, is current."""
    touches = sum((F.coalesce(F.col(c), F.lit(0)) for c in LEAD_COUNTS), F.lit(0))
    return [wall_clock_timestamp("last_sales_activity_date"), touches]


def opportunity_currency() -> list[Column]:
    """A closed deal row comes before any other, then the one closed last."""
    closed = ~stage_flags(F.col("stage_name"))["is_open"]
    return [F.coalesce(closed, F.lit(False)), repaired_date("close_date")]


def count_rows(raw: DataFrame, key: str | None = None) -> DataFrame:
    """Distinct rows with their number ``_n`` and, given a ``key``, dealt by it as ``_group``."""
    if key is None:
        return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    group = F.when(present(key), F.xxhash64(key)).otherwise(F.xxhash64(*raw.columns))
    dealt = raw.withColumn("_group", group).repartition("_group")
    return dealt.groupBy("_group", *raw.columns).agg(F.count(F.lit(1)).alias("_n"))


@dataclass(frozen=True)
class KeyRepair:
    """Decides for the counted rows of an export which one stays of each key.

    ``counted`` comes from :func:`count_rows`; ``currency`` orders the
    different rows of a key, greatest last.  The ranked rows are read several
    times, so ``store`` may keep them and return what it kept.
    """

    counted: DataFrame
    key: str
    currency: list[Column]
    store: Callable[[DataFrame], DataFrame] = lambda rows: rows

    @property
    def columns(self) -> list[str]:
        return [c for c in self.counted.columns if c not in ("_n", "_group")]

    @cached_property
    def ranked(self) -> DataFrame:
        """The counted rows with ``_current``, true for the greatest row of each key."""
        others = [F.col(c) for c in self.columns if c != self.key]
        group = [c for c in self.counted.columns if c == "_group"]
        rank = F.row_number().over(
            Window.partitionBy(*group, self.key).orderBy(*[c.desc() for c in (*self.currency, *others)])
        )
        return self.store(self.counted.withColumn("_current", present(self.key) & (rank == 1)).drop(*group))

    @property
    def repaired(self) -> DataFrame:
        """One row per key, raw columns unchanged."""
        return self.ranked.where("_current").select(*self.columns)

    @property
    def removed(self) -> DataFrame:
        """Every removed row with its ``reason`` and how often it was removed for it."""
        loss = lambda reason, rows: F.struct(F.lit(reason).alias("reason"), rows.cast("bigint").alias("removed_rows"))
        keyed = F.array(loss("repeat", F.col("_n") - 1), loss("superseded", (~F.col("_current")).cast("int")))
        losses = F.when(present(self.key), keyed).otherwise(F.array(loss("missing_key", F.col("_n"))))
        return self.ranked.select(*self.columns, F.inline(losses)).where("removed_rows > 0")


def removal_counts(removed: DataFrame, table_name: str, key: str) -> DataFrame:
    """(table_name, key_value, reason, removed_rows)."""
    return removed.groupBy(F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"), "reason").agg(
        F.sum("removed_rows").alias("removed_rows")
    )
