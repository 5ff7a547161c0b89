"""Word counts over free-text closed-lost notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.parsing import present

# Words are maximal runs of letters and digits.
NON_WORD = r"[^\p{L}\p{Nd}]+"


def lost_note_keywords(opportunities: DataFrame, top_n: int = 20, min_length: int = 3) -> DataFrame:
    """Top words per lost reason by the number of deals whose notes hold them."""
    lost = opportunities.where(
        F.col("is_closed_lost") & present("lost_reason") & F.col("closed_lost_notes").isNotNull()
    )
    words = lost.select(
        "lost_reason", "opportunity_id",
        F.explode(F.split(F.lower(F.col("closed_lost_notes")), NON_WORD)).alias("word"),
    ).where(F.length("word") >= min_length)
    counts = words.groupBy("lost_reason", "word").agg(F.count_distinct("opportunity_id").alias("opportunities"))
    rank = Window.partitionBy("lost_reason").orderBy(F.desc("opportunities"), F.asc("word"))
    return (
        counts.withColumn("word_rank", F.row_number().over(rank))
        .where(F.col("word_rank") <= top_n)
        .select("lost_reason", "word", "opportunities", F.col("word_rank").cast("int"))
    )
