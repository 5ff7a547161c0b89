"""Change-extract merges checked against a plain-Python rendering of the rules.

All rows are made up for the test.
"""

from datetime import datetime, timedelta

from pyspark.sql import Row

from funnelworks.operators import changes
from funnelworks.sources.schemas import OPPORTUNITIES, OPPORTUNITY_FIELDS, OPPORTUNITY_UPDATES

T0 = datetime(2025, 1, 1, 12, 0)


def opp(oid, stage):
    return (oid, stage) + (None,) * 11


def upd(oid, stage, batch, minutes, deleted=False, extracted=None):
    return opp(oid, stage) + (batch, extracted or T0 + timedelta(days=batch), T0 + timedelta(minutes=minutes), deleted)


BASE = [opp("A", "Open"), opp("A", "Open"), opp("B", "Open"), opp("B", "Demo Set"), opp("C", "Open"), opp(None, "x")]
UPDATES = [
    upd("A", "Closed Won", 1, 10),
    upd("A", "Closed Won", 1, 10),  # exact repeat
    upd("A", "Open", 3, 5),  # late row: older modified_at in a later batch
    upd("B", "Closed Lost", 2, 20, deleted=True),
    upd("B", "Demo Set", 4, 15),  # late row after a deletion: must not resurrect
    upd("D", "Open", 2, 1),
    upd("D", "Closed Won", 5, 30),
    upd("E", "Open", 1, 1, deleted=True),
    upd(None, "Open", 1, 1),
]


def brute_force_upsert(base, updates):
    key = 0
    out = {}
    winners = {}
    for u in set(updates):
        if u[key] is None:
            continue
        rank = (u[15], u[13], u[14], u[16])
        if u[key] not in winners or rank > winners[u[key]][0]:
            winners[u[key]] = (rank, u)
    for k, (_, u) in winners.items():
        if not u[16]:
            out.setdefault(k, set()).add(u[:13] + (u[13], u[15]))
    for b in set(base):
        if b[key] is not None and b[key] not in winners:
            out.setdefault(b[key], set()).add(b + (0, None))
    return sorted(r for rows in out.values() for r in rows)


def test_upsert_matches_rules(spark):
    base = spark.createDataFrame(BASE, OPPORTUNITIES)
    updates = spark.createDataFrame(UPDATES, OPPORTUNITY_UPDATES)
    got = sorted(tuple(r) for r in changes.upsert(base, updates, "opportunity_id", OPPORTUNITY_FIELDS).collect())
    assert got == brute_force_upsert(BASE, UPDATES)
    stages = {r[0]: r[1] for r in got}
    assert stages["A"] == "Closed Won" and "B" not in stages and stages["D"] == "Closed Won"


def test_upsert_batch_by_batch_equals_all_at_once(spark):
    base = spark.createDataFrame(BASE, OPPORTUNITIES)
    updates = spark.createDataFrame(UPDATES, OPPORTUNITY_UPDATES)
    state = changes.initial_state(base, "opportunity_id", OPPORTUNITY_FIELDS)
    for batch in range(1, 6):
        state = changes.merge_changes(
            state, updates.where(f"batch_id = {batch}"), "opportunity_id", OPPORTUNITY_FIELDS
        ).checkpoint()
        # Re-applying the same batch changes nothing.
        state = changes.merge_changes(
            state, updates.where(f"batch_id = {batch}"), "opportunity_id", OPPORTUNITY_FIELDS
        ).checkpoint()
    one_by_one = sorted(tuple(r) for r in changes.visible(state, OPPORTUNITY_FIELDS).collect())
    at_once = sorted(tuple(r) for r in changes.upsert(base, updates, "opportunity_id", OPPORTUNITY_FIELDS).collect())
    assert one_by_one == at_once


def test_stage_history(spark):
    rows = [
        upd("A", "Open", 1, 1),
        upd("A", "Open", 2, 2),
        upd("A", "Demo Set", 3, 3),
        upd("A", "Demo Set", 4, 4, deleted=True),
        upd("A", "Demo Set", 5, 5),
        upd("A", "Open", 6, 1, extracted=T0),  # exact repeat of the first version
        upd("B", None, 1, 1),
        upd("B", None, 2, 2),
    ]
    rows[5] = rows[0]
    updates = spark.createDataFrame(rows, OPPORTUNITY_UPDATES)
    got = sorted(
        (r.opportunity_id, r.stage_name, r.valid_from, r.valid_to, r.is_current, r.versions)
        for r in changes.opportunity_stage_history(updates).collect()
    )
    def m(x):
        return T0 + timedelta(minutes=x)

    assert got == [
        ("A", "Demo Set", m(3), m(4), False, 1),
        ("A", "Demo Set", m(5), None, True, 1),
        ("A", "Open", m(1), m(3), False, 2),
        ("B", None, m(1), None, True, 2),
    ]


def test_stage_transitions(spark):
    base = spark.createDataFrame([opp("A", "Open"), opp("B", "Open"), opp("B", "Demo Set")], OPPORTUNITIES)
    updates = spark.createDataFrame(
        [upd("A", "Open", 1, 1), upd("A", "Closed Won", 2, 2), upd("B", "Demo Set", 1, 1), upd("N", "Open", 3, 3)],
        OPPORTUNITY_UPDATES,
    )
    got = sorted(tuple(r) for r in changes.stage_transitions_by_batch(base, updates).collect())
    assert got == sorted([(2, "Open", "Closed Won", 1), (1, None, "Demo Set", 1), (3, None, "Open", 1)])


def test_stage_dwell_times(spark):
    rows = [upd("A", "Open", 1, 0), upd("A", "Demo Set", 2, 120), upd("A", "Closed Won", 3, 180),
            upd("B", "Open", 1, 0), upd("B", "Closed Lost", 2, 600)]
    history = changes.opportunity_stage_history(spark.createDataFrame(rows, OPPORTUNITY_UPDATES))
    got = {r.stage_name: (r.closed_periods, r.open_periods, r.mean_hours, r.median_hours)
           for r in changes.stage_dwell_times(history).collect()}
    assert got["Open"] == (2, 0, (2 + 10) / 2, 2.0)
    assert got["Demo Set"] == (1, 0, 1.0, 1.0)
    assert got["Closed Won"] == (0, 1, None, None)


def test_stored_merge_follows_new_extracts_and_a_new_base(spark, tmp_path):
    from funnelworks.plans.changes import upsert_opportunities
    from funnelworks.sources.schemas import RAW_SCHEMAS

    def write(table, rows, part):
        schema = RAW_SCHEMAS[table]
        full = [tuple(r.get(f.name) for f in schema) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append" if part else "overwrite").parquet(
            str(tmp_path / f"{table}.parquet")
        )

    def change(oid, stage, batch):
        at = datetime(2025, 1, batch)
        return {"opportunity_id": oid, "stage_name": stage, "batch_id": batch, "extracted_at": at, "modified_at": at,
                "is_deleted": False}

    def stages():
        return {r.opportunity_id: r.stage_name for r in upsert_opportunities(spark, str(tmp_path)).collect()}

    write("opportunities", [{"opportunity_id": x, "stage_name": "New"} for x in "AB"], 0)
    write("opportunity_updates", [change("A", "Won", 1)], 0)
    assert stages() == {"A": "Won", "B": "New"}
    write("opportunity_updates", [change("B", "Lost", 2)], 1)
    assert stages() == {"A": "Won", "B": "Lost"}
    write("opportunities", [{"opportunity_id": "A", "stage_name": "New"}], 0)
    assert stages() == {"A": "Won", "B": "Lost"}
    write("opportunities", [{"opportunity_id": x, "stage_name": "New"} for x in "AC"], 0)
    assert stages() == {"A": "Won", "B": "Lost", "C": "New"}


def test_first_merge_equals_a_merge_into_the_initial_state_without_sorting_base_rows(spark, capsys):
    base, updates = spark.createDataFrame(BASE, OPPORTUNITIES), spark.createDataFrame(UPDATES, OPPORTUNITY_UPDATES)
    args = updates, "opportunity_id", OPPORTUNITY_FIELDS
    first = changes.first_state(base, *args)
    chained = changes.merge_changes(changes.initial_state(base, *args[1:]), *args)
    assert first.exceptAll(chained).isEmpty() and chained.exceptAll(first).isEmpty()
    capsys.readouterr()
    first.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_restatement_finds_hot_links_on_the_export_alone(spark, sf001, monkeypatch):
    """Joins get the hot links handed in: measuring them on rows without repeats would move whole rows."""
    from funnelworks.operators import joins
    from funnelworks.plans.changes import unit_economics_restatement

    measured = []
    monkeypatch.setattr(joins, "find_hot_keys", lambda df, *args: measured.append(df) or [])
    assert unit_economics_restatement(spark, sf001).count() > 0
    assert measured == []
