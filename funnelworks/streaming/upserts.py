"""Streaming merge of change extracts into the lead or opportunity table.

The winning version of a key is a maximum, so merging is associative: a
micro-batch only has to store its own per-key winners (a delta, written as
version ``E + 1`` of the batch ``E``), and the current table is the newest
snapshot merged with the deltas after it.  The first batch and every
``COMPACT_EVERY``-th after it also write the merged table as a new snapshot,
so later reads need not remove repeated base rows again.  Other work per micro-batch is
proportional to the batch, not to the table; a replayed batch rewrites the
same delta from the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampType

from funnelworks.operators import changes
from funnelworks.sources.sinks import committed_versions
from funnelworks.streaming import state

COMPACT_EVERY = 16


def read_changes(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Change extract files as a stream, oldest file first, declared schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def _delta_columns(record_cols: list[str]) -> list[str]:
    return [*record_cols, *changes.VERSION_ORDER, "is_deleted"]


def _delta_schema(base: DataFrame, record_cols: list[str]) -> StructType:
    """Declared schema of stored deltas: record columns, version stamps, deletion flag."""
    fields = {f.name: f for f in base.schema.fields}
    stamps = {"modified_at": TimestampType(), "batch_id": LongType(), "extracted_at": TimestampType()}
    return StructType(
        [fields[c] for c in record_cols]
        + [StructField(c, stamps[c], True) for c in changes.VERSION_ORDER]
        + [StructField("is_deleted", BooleanType(), True)]
    )


def write_delta(batch: DataFrame, key: str, record_cols: list[str], root: str, epoch_id: int) -> None:
    """Store the batch's winning version of every key it touches."""
    winners = changes.latest_versions(batch, key, record_cols).select(*_delta_columns(record_cols))
    state.commit(winners, f"{root}/deltas", epoch_id)


def current_state(spark: SparkSession, base: DataFrame, key: str, record_cols: list[str], root: str,
                  delta_upto: int | None = None, snapshot_upto: int | None = None) -> DataFrame:
    """Merged state (with tombstones): newest snapshot plus the deltas after it."""
    schema = changes.initial_state(base, key, record_cols).schema
    snaps = [v for v in committed_versions(spark, f"{root}/snapshots")
             if snapshot_upto is None or v <= snapshot_upto]
    if snaps:
        merged = spark.read.schema(schema).parquet(state.version_path(f"{root}/snapshots", snaps[-1]))
        after = snaps[-1]
    else:
        merged = changes.initial_state(base, key, record_cols)
        after = 0
    deltas = [v for v in committed_versions(spark, f"{root}/deltas")
              if v > after and (delta_upto is None or v <= delta_upto)]
    if deltas:
        delta_schema = _delta_schema(base, record_cols)
        rows = spark.read.schema(delta_schema).parquet(
            *[state.version_path(f"{root}/deltas", v) for v in deltas]
        )
        merged = changes.merge_changes(merged, rows, key, record_cols)
    return merged


def merge_batch(spark: SparkSession, base: DataFrame, batch: DataFrame, key: str, record_cols: list[str],
                root: str, epoch_id: int) -> None:
    """Merge one micro-batch: store its delta, and compact now and then."""
    write_delta(batch, key, record_cols, root, epoch_id)
    version = epoch_id + 1
    if version % COMPACT_EVERY == 1:
        snapshot = current_state(spark, base, key, record_cols, root, delta_upto=version, snapshot_upto=epoch_id)
        state.commit(snapshot, f"{root}/snapshots", epoch_id)


def merge_stream(
    spark: SparkSession,
    base: DataFrame,
    stream: DataFrame,
    key: str,
    record_cols: list[str],
    state_root: str,
    checkpoint: str,
    after_batch: Callable[[int], None] | None = None,
) -> DataFrame:
    """Run the stream to the end of its input, merging every micro-batch.

    Returns the published table after the last batch: deleted records
    removed, internal columns dropped.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(spark, base, batch, key, record_cols, state_root, epoch_id)
        if after_batch is not None:
            after_batch(epoch_id)

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return changes.visible(current_state(spark, base, key, record_cols, state_root), record_cols)
