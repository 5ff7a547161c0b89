"""Versioned tables maintained by streaming micro-batches.

Micro-batch ``E`` reads the newest committed version written by an earlier
batch and commits version ``E + 1``.  Structured Streaming replays a batch
with the same id after a failure, so the replay overwrites that same
version from the same inputs: the table ends up as if every batch ran once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelworks.sources.sinks import committed_versions


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version}"


def _read(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    # A known schema spares the footer scan of schema inference per batch.
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_before(spark: SparkSession, root: str, epoch_id: int, schema: StructType | None = None) -> DataFrame | None:
    """Newest committed version written by a batch before ``epoch_id``."""
    earlier = [v for v in committed_versions(spark, root) if v <= epoch_id]
    return _read(spark, version_path(root, earlier[-1]), schema) if earlier else None


def read_latest(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    versions = committed_versions(spark, root)
    return _read(spark, version_path(root, versions[-1]), schema) if versions else None


def read_all(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The rows of every committed version, for tables whose versions hold one batch each."""
    versions = committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[version_path(root, v) for v in versions])


def commit(df: DataFrame, root: str, epoch_id: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, epoch_id + 1))
