"""Spark settings the funnel jobs are designed around.

The jobs rely on adaptive query execution: partitions are coalesced after
each shuffle, sort-merge joins become broadcast joins when a side turns out
small, and skewed join partitions are split.  ``recommended_conf`` lists the
settings; ``apply_recommended`` sets the runtime ones on an existing session
without touching what a deployment already chose.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(target_partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    size = str(target_partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": size,
        # Sessions read wall-clock timestamps as written; the zone only
        # matters for the change extracts' UTC instants.
        "spark.sql.session.timeZone": "UTC",
    }


def apply_recommended(spark: SparkSession, **kwargs) -> SparkSession:
    """Set each recommended runtime setting the session has not set itself."""
    for key, value in recommended_conf(**kwargs).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
