"""Streaming merges survive stops and equal the batch merge.

The rows of the late-row and changed-record tests are made up for them.
"""

import os
import tempfile

import pytest
from datetime import date, datetime

from pyspark.sql import functions as F

from funnelworks.operators import changes
from funnelworks.plans.build import GtmModels
from funnelworks.sources.schemas import LEAD_FIELDS, LEAD_UPDATES, OPPORTUNITY_FIELDS, OPPORTUNITY_UPDATES
from funnelworks.sources.tables import RawTables, read_raw
from funnelworks.streaming.demos import run_daily_demo_outcomes
from funnelworks.streaming.economics import run_unit_economics_stream
from funnelworks.streaming.intake import run_intake
from funnelworks.streaming.upserts import merge_stream, read_changes
from tests.fixtures import GOLDEN_LEADS, GOLDEN_OPPORTUNITIES, golden_raw


def stamp(folder, batch):
    """Give a batch's files a modification time that orders them by batch."""
    for name in os.listdir(folder):
        t = 1_700_000_000 + batch
        os.utime(os.path.join(folder, name), (t, t))


def land(updates, folder, batches):
    """Write the given batch ids as separate files into a landing folder."""
    for b in batches:
        target = os.path.join(folder, f"batch_{b:03d}")
        updates.where(F.col("batch_id") == b).coalesce(1).write.mode("overwrite").parquet(target)
        stamp(target, b)


def test_stream_upserts_restart(spark, sf001):
    base = read_raw(spark, sf001, "opportunities")
    updates = read_raw(spark, sf001, "opportunity_updates")
    batches = sorted(r[0] for r in updates.select("batch_id").distinct().collect())
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    first, rest = batches[: len(batches) // 2], batches[len(batches) // 2:]

    def run():
        stream = (
            spark.readStream.schema(OPPORTUNITY_UPDATES)
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", 1)
            .parquet(landing)
        )
        return merge_stream(spark, base, stream, "opportunity_id", OPPORTUNITY_FIELDS,
                            os.path.join(work, "state"), os.path.join(work, "ckpt"))

    land(updates, landing, first)
    run()
    # The job stops here; later extracts arrive and it is started again.
    land(updates, landing, rest)
    streamed = sorted(tuple(r) for r in run().collect())
    # A third start with nothing new changes nothing.
    again = sorted(tuple(r) for r in run().collect())
    expected = sorted(tuple(r) for r in changes.upsert(base, updates, "opportunity_id", OPPORTUNITY_FIELDS).collect())
    assert streamed == expected
    assert again == expected
    # More than 16 batches ran, so the delta store has compacted at least once.
    if len(batches) >= 16:
        assert any(name.startswith("v=") for name in os.listdir(os.path.join(work, "state", "snapshots")))


def test_monthly_report_follows_changes(spark, data_root):
    """After each stop the streamed report equals one made from the merged tables.

    The odd tables hold repeated keys and rows, which are counted once.
    """
    data = "odd"
    raw = RawTables.load(spark, os.path.join(data_root, data))
    updates = {name: read_raw(spark, os.path.join(data_root, data), f"{one}_updates")
               for name, one in (("leads", "lead"), ("opportunities", "opportunity"))}
    schemas = {"leads": LEAD_UPDATES, "opportunities": OPPORTUNITY_UPDATES}
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    roots = {name: f"{work}/{name}" for name in ("leads", "opportunities", "checkpoint", "totals", "report")}
    last = max(r[0] for df in updates.values() for r in df.agg(F.max("batch_id")).collect())
    bounds = [0, last // 3, last // 2, last]
    for step, (low, high) in enumerate(zip(bounds, bounds[1:])):
        for name, df in updates.items():
            target = f"{work}/landing_{name}/part_{step}"
            df.where(F.col("batch_id").between(low + 1, high)).coalesce(1).write.parquet(target)
            stamp(target, step)
        streams = [
            spark.readStream.schema(schemas[name]).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", 1).parquet(f"{work}/landing_{name}") for name in updates
        ]
        got = run_unit_economics_stream(spark, raw, *streams, roots).collect()
        leads, deals = (
            changes.upsert(base, updates[name].where(F.col("batch_id") <= high), key, fields).select(*fields)
            for name, base, key, fields in [("leads", raw.leads, "lead_id", LEAD_FIELDS),
                                            ("opportunities", raw.opportunities, "opportunity_id", OPPORTUNITY_FIELDS)]
        )
        expected = GtmModels(RawTables(leads, deals, raw.advertising, raw.team_costs)).unit_economics
        assert got == expected.collect()


def test_monthly_report_stores_changed_records_only(spark):
    """The base exports stay where they are: merged states hold the changed records and nothing else."""
    raw, work = golden_raw(spark), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = datetime(2024, 4, 1)
    moved = [(*GOLDEN_LEADS[8][:-1], "O8", 1, at, at, False), (*GOLDEN_LEADS[0], 1, at, at, True)]
    lost = [("O7", "Closed Lost", *GOLDEN_OPPORTUNITIES[6][2:], 1, at, at, False)]
    updates = spark.createDataFrame(moved, LEAD_UPDATES), spark.createDataFrame(lost, OPPORTUNITY_UPDATES)
    streams = []
    for name, df in zip(("leads", "opportunities"), updates):
        df.coalesce(1).write.parquet(f"{work}/landing_{name}")
        streams.append(read_changes(spark, f"{work}/landing_{name}", df.schema))
    roots = {name: f"{work}/{name}" for name in ("leads", "opportunities", "checkpoint", "report")}
    got = run_unit_economics_stream(spark, raw, *streams, roots).collect()
    leads, deals = (
        changes.upsert(base, df, key, fields).select(*fields)
        for base, df, key, fields in [(raw.leads, updates[0], "lead_id", LEAD_FIELDS),
                                      (raw.opportunities, updates[1], "opportunity_id", OPPORTUNITY_FIELDS)]
    )
    assert got == GtmModels(RawTables(leads, deals, raw.advertising, raw.team_costs)).unit_economics.collect()
    stored = spark.read.parquet(f"{work}/leads/snapshots/v=1")
    assert {r.lead_id for r in stored.collect()} == {"L1", "L9"}


def test_read_changes_declares_schema(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = read_changes(spark, work, OPPORTUNITY_UPDATES)
    assert stream.isStreaming and stream.schema == OPPORTUNITY_UPDATES


@pytest.mark.parametrize("files", [1, 3])
def test_demo_outcomes_drop_late_rows(spark, files):
    """A row older than the watermark of earlier runs is dropped, in however many files its run arrives."""
    def row(oid, held, demo, batch, modified):
        return (oid, "Demo Set", None, None, None, None, None, held, None, demo, None, None, None,
                batch, modified, modified, False)

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    rows = {
        1: [row("A", "TRUE", "2025-01-10 10:00:00", 1, datetime(2025, 1, 10))],
        2: [row("B", "FALSE", "2025-01-11 10:00:00", 2, datetime(2025, 1, 5)),  # late: below Jan 8
            row("D", "true", "2025-01-12 09:00:00", 2, datetime(2025, 1, 20)),
            row("C", "true", "2025-01-11 09:00:00", 2, datetime(2025, 1, 9))],
    }
    for b, batch_rows in rows.items():
        for part in range(files):
            target = os.path.join(landing, f"batch_{b:03d}_{part}")
            own = batch_rows[part::files]
            if own:
                spark.createDataFrame(own, OPPORTUNITY_UPDATES).coalesce(1).write.parquet(target)
                stamp(target, 10 * b + part)
    stream = (
        spark.readStream.schema(OPPORTUNITY_UPDATES)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", 1)
        .parquet(landing)
    )
    got = sorted(tuple(r) for r in run_daily_demo_outcomes(
        spark, stream, os.path.join(work, "state"), os.path.join(work, "ckpt")).collect())
    from datetime import date
    assert got == [(date(2025, 1, 10), 1, 0, 1), (date(2025, 1, 11), 1, 0, 1), (date(2025, 1, 12), 1, 0, 1)]


def test_intake_stores_only_what_a_batch_brings(spark, sf001):
    leads, updates = (read_raw(spark, sf001, t).where("lead_id IS NOT NULL") for t in ("leads", "lead_updates"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(updates, f"{work}/landing", [1, 2])
    stream = (
        spark.readStream.schema(LEAD_UPDATES).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1)
        .parquet(f"{work}/landing")
    )
    counts = run_intake(spark, leads, stream, f"{work}/state", f"{work}/ckpt").collect()
    second = spark.read.parquet(f"{work}/state/v=2")
    assert second.join(updates.where("batch_id = 2"), "lead_id", "left_anti").isEmpty()
    new = updates.where("batch_id <= 2").join(leads, "lead_id", "left_anti").select("lead_id").distinct().count()
    assert sum(r.new_leads for r in counts) == new > 0
