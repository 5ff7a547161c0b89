"""Change-data jobs over the daily CRM extracts.

The current version of a record is the update row with the latest
``modified_at``, then the highest ``batch_id``, then the latest
``extracted_at``.  That choice is a maximum, so it does not depend on the
order in which batches arrive or are grouped: merging batches one at a time
or all at once gives the same table, re-applying a batch changes nothing, and
a late row (older ``modified_at`` in a later batch) never wins.  The maximum
is computed with ``groupBy(key).agg(max(struct(...)))``, a map-side combined
aggregation, so a record with many versions never needs all of them in one
task before it is reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.parsing import present
from funnelworks.operators.cleaning import clean_leads

VERSION_ORDER = ["modified_at", "batch_id", "extracted_at"]
STATE_EXTRA = ["last_batch_id", "last_modified_at"]
# Internal columns kept in the stored state: the tie-break of the winning
# version and deletions (tombstones), which must keep blocking late rows.
TIE_COLUMN = "_extracted_at"
DELETED_COLUMN = "_is_deleted"


def latest_versions(updates: DataFrame, key: str, record_cols: list[str]) -> DataFrame:
    """The winning update row of every key (exact repeats count once)."""
    others = [c for c in record_cols if c != key]
    version = F.struct(*[F.col(c) for c in VERSION_ORDER], F.col("is_deleted"), *[F.col(c) for c in others])
    return (
        updates.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(version).alias("_v"))
        .select(key, "_v.*")
    )


def initial_state(base: DataFrame, key: str, record_cols: list[str]) -> DataFrame:
    """State before any batch: the distinct base rows, never updated."""
    return (
        base.where(F.col(key).isNotNull())
        .select(*record_cols)
        .distinct()
        .select(
            *record_cols,
            F.lit(0).cast("bigint").alias("last_batch_id"),
            F.lit(None).cast("timestamp").alias("last_modified_at"),
            F.lit(None).cast("timestamp").alias(TIE_COLUMN),
            F.lit(False).alias(DELETED_COLUMN),
        )
    )


def merge_changes(state: DataFrame, updates: DataFrame, key: str, record_cols: list[str]) -> DataFrame:
    """Apply change rows to a state table (with tombstones) and return the new state.

    Keys without changes keep their rows; for a changed key, its earlier
    winning version (if any) competes with the new rows, and base rows that
    were never updated are replaced.  ``state`` is read twice, so callers
    that chain merges should pass a stored or checkpointed state.
    """
    touched = updates.where(F.col(key).isNotNull()).select(key).distinct()
    untouched = state.join(touched, key, "left_anti")
    earlier = state.where(F.col("last_batch_id") > 0).join(touched, key, "left_semi").select(
        *record_cols,
        F.col("last_batch_id").alias("batch_id"),
        F.col(TIE_COLUMN).alias("extracted_at"),
        F.col("last_modified_at").alias("modified_at"),
        F.col(DELETED_COLUMN).alias("is_deleted"),
    )
    candidates = earlier.unionByName(updates.select(*record_cols, *VERSION_ORDER, "is_deleted"))
    return untouched.unionByName(winning_state(candidates, key, record_cols))


def winning_state(updates: DataFrame, key: str, record_cols: list[str]) -> DataFrame:
    """The winning update row of every key as a row of the state."""
    return latest_versions(updates, key, record_cols).select(
        *record_cols,
        F.col("batch_id").alias("last_batch_id"),
        F.col("modified_at").alias("last_modified_at"),
        F.col("extracted_at").alias(TIE_COLUMN),
        F.col("is_deleted").alias(DELETED_COLUMN),
    )


def first_state(base: DataFrame, updates: DataFrame, key: str, record_cols: list[str]) -> DataFrame:
    """State after merging change rows into a base table that has none yet.

    Equals ``merge_changes`` on the initial state.  Base rows move once, by
    key: they meet a hash table of the changed keys, so they are not sorted,
    and repeats are removed where they lie then.
    """
    touched = updates.where(F.col(key).isNotNull()).select(key).distinct().hint("shuffle_hash")
    untouched = base.where(F.col(key).isNotNull()).join(touched, key, "left_anti")
    return initial_state(untouched, key, record_cols).unionByName(winning_state(updates, key, record_cols))


def visible(state: DataFrame, record_cols: list[str]) -> DataFrame:
    """The published table: deleted records removed, internal columns dropped."""
    return state.where(~F.col(DELETED_COLUMN)).select(*record_cols, *STATE_EXTRA)


def upsert(base: DataFrame, updates: DataFrame, key: str, record_cols: list[str]) -> DataFrame:
    """Current table after merging every change row into ``base`` (in memory plan)."""
    return visible(merge_changes(initial_state(base, key, record_cols), updates, key, record_cols), record_cols)


def _null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def opportunity_stage_history(updates: DataFrame) -> DataFrame:
    """Periods each opportunity spent in a stage, from the change extracts.

    Versions of one opportunity are ordered by modified_at, batch_id,
    extracted_at; consecutive live versions with the same stage form a
    period, a deleted version closes the open one.  The window is partitioned
    by opportunity: one partition holds the versions of one deal, which the
    daily extract cadence bounds.
    """
    rows = updates.where(F.col("opportunity_id").isNotNull()).distinct()
    # Versions that tie on every stamp are ordered by deletion, then stage
    # (NULL first), so the history is the same on every run.
    w = Window.partitionBy("opportunity_id").orderBy(*VERSION_ORDER, "is_deleted", F.asc_nulls_first("stage_name"))
    stepped = (
        rows.withColumn("_prev_stage", F.lag("stage_name").over(w))
        .withColumn("_prev_deleted", F.lag("is_deleted").over(w))
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("_next_modified", F.lead("modified_at").over(w))
    )
    starts = ~F.col("is_deleted") & (
        (F.col("_rn") == 1)
        | F.col("_prev_deleted")
        | _null_safe_differs(F.col("stage_name"), F.col("_prev_stage"))
    )
    numbered = stepped.withColumn(
        "_period",
        F.sum(F.when(starts, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    ).where(~F.col("is_deleted"))
    periods = numbered.groupBy("opportunity_id", "_period").agg(
        F.min_by("stage_name", "_rn").alias("stage_name"),
        F.min_by("modified_at", "_rn").alias("valid_from"),
        F.max_by("_next_modified", "_rn").alias("valid_to"),
        F.count(F.lit(1)).alias("versions"),
    )
    return periods.select(
        "opportunity_id", "stage_name", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"), "versions",
    )


def lead_conversion_events(leads: DataFrame, updates: DataFrame) -> DataFrame:
    """Leads first converted in the change extracts, with when and into what."""
    first = (
        updates.where(~F.col("is_deleted") & present("converted_opportunity_id") & F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(F.min(F.struct("modified_at", "batch_id", "converted_opportunity_id")).alias("_f"))
    )
    base = leads.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        F.bool_or(present("converted_opportunity_id")).alias("_had")
    )
    return (
        first.join(base, "lead_id", "left")
        .where(~F.coalesce(F.col("_had"), F.lit(False)))
        .select(
            "lead_id",
            F.col("_f.converted_opportunity_id").alias("converted_opportunity_id"),
            F.col("_f.batch_id").alias("batch_id"),
            F.col("_f.modified_at").alias("converted_at"),
            F.col("_had").isNull().alias("is_new_lead"),
        )
    )


def stage_transitions_by_batch(opportunities: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct opportunities per batch moving from one stage to another."""
    base_stage = (
        opportunities.where(F.col("opportunity_id").isNotNull())
        .groupBy("opportunity_id")
        .agg(
            F.count_distinct("stage_name").alias("_n"),
            F.count_if(F.col("stage_name").isNull()).alias("_nulls"),
            F.first("stage_name", ignorenulls=True).alias("_stage"),
        )
        .select(
            "opportunity_id",
            # The base stage counts only when every base row agrees.
            F.when(F.col("_n") + F.when(F.col("_nulls") > 0, 1).otherwise(0) == 1, F.col("_stage")).alias(
                "_base_stage"
            ),
        )
    )
    live = updates.where(~F.col("is_deleted") & F.col("opportunity_id").isNotNull()).distinct()
    w = Window.partitionBy("opportunity_id").orderBy("modified_at", "batch_id", F.asc_nulls_first("stage_name"))
    with_prior = live.join(base_stage, "opportunity_id", "left").withColumn(
        "from_stage",
        F.when(F.row_number().over(w) == 1, F.col("_base_stage")).otherwise(F.lag("stage_name").over(w)),
    )
    moves = with_prior.where(_null_safe_differs(F.col("stage_name"), F.col("from_stage")))
    return moves.groupBy("batch_id", "from_stage", F.col("stage_name").alias("to_stage")).agg(
        F.count_distinct("opportunity_id").alias("opportunities")
    )


def stage_dwell_times(history: DataFrame) -> DataFrame:
    """How long deals stay in each stage, from closed stage periods.

    One row per stage_name (exact text, NULL its own group): closed_periods
    counts periods with an end; mean_hours and median_hours (nearest rank)
    measure valid_to - valid_from; open_periods counts current periods.
    """
    seconds = F.col("valid_to").cast("long") - F.col("valid_from").cast("long")
    return (
        history.withColumn("_seconds", F.when(F.col("valid_to").isNotNull(), seconds))
        .withColumn("_hours", F.col("_seconds") / F.lit(3600.0))
        .groupBy("stage_name")
        .agg(
            F.count("_hours").alias("closed_periods"),
            F.count_if(F.col("is_current")).alias("open_periods"),
            # Whole seconds sum exactly, so the mean does not depend on order.
            (F.sum("_seconds").cast("double") / F.count("_seconds") / F.lit(3600.0)).alias("mean_hours"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _hours)").alias("median_hours"),
        )
    )


LEAD_STATE = ["total_touches", "predicted_sales_with_owner", "connected_with_decision_maker"]


def lead_states(leads: DataFrame, updates: DataFrame) -> DataFrame:
    """Each lead's versions with the deal they name and how long they hold: NULL ``since`` and ``until`` are open ends.

    The base export holds until the first update; several of its rows that
    name one deal count as one, with the greatest of each value.
    """
    keyed = F.col("lead_id").isNotNull() & (F.col("lead_id") != "")
    changed = updates.where(keyed)
    first = changed.groupBy("lead_id").agg(F.min("modified_at").alias("until"))
    base = (
        clean_leads(leads.where(keyed & present("converted_opportunity_id")))
        .groupBy("lead_id", F.col("converted_opportunity_id").alias("opportunity_id"))
        .agg(*[F.max(c).alias(c) for c in LEAD_STATE])
        .join(first, "lead_id", "left")
        .withColumn("since", F.lit(None).cast("timestamp"))
    )
    # Values are read as in the lead table; the version's own stamps ride along in the lead id.
    stamped = clean_leads(changed.withColumn("lead_id", F.struct("lead_id", "is_deleted", *VERSION_ORDER))).select(
        "lead_id.*", "converted_opportunity_id", *LEAD_STATE
    )
    version = F.struct("batch_id", "extracted_at", "is_deleted", "converted_opportunity_id", *LEAD_STATE)
    latest = stamped.groupBy("lead_id", "modified_at").agg(F.max(version).alias("v"))
    by_time = Window.partitionBy("lead_id").orderBy("modified_at")
    versions = latest.withColumn("until", F.lead("modified_at").over(by_time)).where("NOT v.is_deleted").select(
        "lead_id", F.col("v.converted_opportunity_id").alias("opportunity_id"), *[f"v.{c}" for c in LEAD_STATE],
        "until", F.col("modified_at").alias("since"),
    )
    return base.unionByName(versions.where(F.col("opportunity_id").isNotNull()))


def lead_state_at_stage_moves(leads: DataFrame, updates: DataFrame, history: DataFrame) -> DataFrame:
    """Every stage move of a deal with its leads as they were at that moment.

    An as-of join: a lead's version holds from its change to the next one,
    and meets the moves of the deal it names that fall in between.  Later
    changes of a lead never reach an earlier move.
    """
    moves = history.where(~F.col("valid_to").eqNullSafe(F.col("valid_from"))).select("opportunity_id", "valid_from", "stage_name")
    held = (F.col("since").isNull() | (F.col("since") <= F.col("valid_from"))) & (
        F.col("until").isNull() | (F.col("until") > F.col("valid_from"))
    )
    return moves.join(lead_states(leads, updates), "opportunity_id").where(held).select(
        "opportunity_id", "valid_from", "stage_name", "lead_id", F.col("since").alias("version_from"), *LEAD_STATE
    )
