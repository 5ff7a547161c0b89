"""Loader of finance cost exports delivered as CSV files.

The files carry a header, an unnamed leading index column and quoted amounts
that hold a tab, a no-break space and a comma (``"US$\\t9 876,50"``).  They
are read with a declared schema and every amount is kept exactly as written;
parsing into numbers is the job of the cleaning step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Amount columns of each export, as named in the file header.
FINANCE_EXPORTS: dict[str, list[str]] = {
    "advertising": ["ADVERTISING"],
    "expenses_salary_and_commissions": ["OUTBOUND_SALES_TEAM", "INBOUND_SALES_TEAM"],
}


def finance_csv_schema(amount_columns: list[str]) -> StructType:
    return StructType(
        [StructField("_row", LongType(), True), StructField("MONTH", StringType(), True)]
        + [StructField(c, StringType(), True) for c in amount_columns]
    )


def read_finance_csv(spark: SparkSession, path: str, amount_columns: list[str]) -> DataFrame:
    """Rows of one export file; the index column is dropped."""
    df = (
        spark.read.schema(finance_csv_schema(amount_columns))
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.drop("_row")


def amounts_long(df: DataFrame, source: str, amount_columns: list[str]) -> DataFrame:
    """(source, month, item, amount): one row per line and amount column."""
    pairs = ", ".join(f"'{c.lower()}', `{c}`" for c in amount_columns)
    return df.select(
        F.lit(source).alias("source"),
        F.col("MONTH").alias("month"),
        F.expr(f"stack({len(amount_columns)}, {pairs})").alias("item", "amount"),
    )


def load_finance_csv(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Raw cost rows of every export named in ``paths`` (export name -> file)."""
    parts = [
        amounts_long(read_finance_csv(spark, path, FINANCE_EXPORTS[name]), name, FINANCE_EXPORTS[name])
        for name, path in paths.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
