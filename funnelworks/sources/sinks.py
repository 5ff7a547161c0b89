"""Where results go: named views for SQL and whole stored tables.

Stored tables live under the shared folder the cluster names in
``spark.checkpoint.dir`` (or ``funnelworks.table.dir`` when a deployment
wants another place), so that every executor can read what another wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_DIR_CONF = "funnelworks.table.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables."""
    value = _conf(spark, CHECKPOINT_CONF)
    if value is None:
        value = spark.sparkContext.getCheckpointDir()
    if value is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def table_location(spark: SparkSession, name: str) -> str:
    """Location of the stored table ``name``."""
    root = _conf(spark, TABLE_DIR_CONF) or f"{work_dir(spark)}/funnelworks_tables"
    return f"{root.rstrip('/')}/{name}"


def publish(df: DataFrame, name: str) -> DataFrame:
    """Expose a relation by name for SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df


def write_table(df: DataFrame, spark: SparkSession, name: str, order_by: list[str] | None = None,
                *, small: bool = False) -> DataFrame:
    """Store ``df`` as a whole table, replacing any previous version.

    Returns the stored table read back, sorted by ``order_by`` when given.
    ``small`` marks a report whose size is bounded (months x channels): it
    is stored as one sorted file and read back in order without a shuffle.
    """
    path = table_location(spark, name)
    if small:
        sorted_df = df.coalesce(1).sortWithinPartitions(*(order_by or []))
        sorted_df.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        return stored.coalesce(1).sortWithinPartitions(*order_by) if order_by else stored
    df.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    return stored.orderBy(*order_by) if order_by else stored


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path, jvm


def committed_versions(spark: SparkSession, root: str, prefix: str = "v=") -> list[int]:
    """Numbers of the version folders under ``root`` whose write committed.

    A version counts only once Spark's job commit wrote its ``_SUCCESS``
    marker, so a write stopped half-way is never read.
    """
    fs, path, jvm = _fs_and_path(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[len(prefix):]))
    return sorted(found)


def file_versions(spark: SparkSession, path: str) -> list[str]:
    """Name, size and modification time of each data file of a table."""
    fs, root, _ = _fs_and_path(spark, path)
    return sorted(
        f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}"
        for f in fs.listStatus(root)
        if not f.getPath().getName().startswith(("_", "."))
    )
