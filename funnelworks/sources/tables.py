"""Readers of the raw exports stored as Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from funnelworks.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw export with its declared schema (never inferred)."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The four raw exports the funnel models are built from."""

    leads: DataFrame
    opportunities: DataFrame
    advertising: DataFrame
    team_costs: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        return cls(
            leads=read_raw(spark, data_dir, "leads"),
            opportunities=read_raw(spark, data_dir, "opportunities"),
            advertising=read_raw(spark, data_dir, "advertising"),
            team_costs=read_raw(spark, data_dir, "expenses_salary_and_commissions"),
        )
