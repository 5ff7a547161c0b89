"""Prepares ``documents`` for training: clean, deduplicated, decontaminated and mixed.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)``
and works on what the step before kept; all but the last return the columns
of ``docs``.  Decisions hold for a row's id together with its text: rows that
share an id, or have none, are judged each by its own text.  Rows repeated
whole count as copies, of which one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.llm.decontamination import find_contamination, word_count
from funnelworks.llm.exact_dedup import exact_duplicates
from funnelworks.llm.frames import stored
from funnelworks.llm.jobs import MIX_COPIES, MIX_SHARE, MIX_WEIGHTS, read
from funnelworks.llm.language_id import UNDETERMINED, identify_languages, learn_profiles
from funnelworks.llm.mixing import mixed_documents
from funnelworks.llm.simhash import group_survivors, near_duplicates


def text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def text_sha256() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def by_row(docs: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` is made of the id and a hash of the text."""
    return docs.withColumn("doc_id", F.struct(F.col("doc_id").alias("id"), text_hash().alias("digest")))


def matched(docs: DataFrame, rows: DataFrame, digest: Column, how: str) -> DataFrame:
    """Documents with (``left_semi``) or without (``left_anti``) a partner in ``rows`` (id, digest)."""
    other = rows.select(F.col("id").alias("other_id"), F.col("digest").alias("other_digest"))
    return docs.join(other, docs["doc_id"].eqNullSafe(other["other_id"]) & (digest == other["other_digest"]), how)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents that are not among the dropped ones, which carry ids of :func:`by_row`."""
    return matched(docs, dropped.select("doc_id.*"), text_hash(), "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be identified; name the language of those without a label.

    Languages are learned from the documents' own labels.  Where none can be
    learned, only texts without a letter are dropped.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    found = identify_languages(by_row(docs), profiles).groupBy("doc_id").agg(F.first("lang_pred").alias("found_lang"))
    known = found.where(F.col("found_lang") != UNDETERMINED).select(
        F.col("doc_id.id").alias("other_id"), F.col("doc_id.digest").alias("other_digest"), "found_lang"
    )
    named = docs.join(known, docs["doc_id"].eqNullSafe(known["other_id"]) & (text_hash() == known["other_digest"]))
    return named.select(*(F.coalesce(docs[c], "found_lang").alias(c) if c == "lang" else docs[c] for c in docs.columns))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    copies = stored(exact_duplicates(docs).where("group_size > 1").select(
        F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest"), "kept"
    ))
    # Rows that share the id that stays were all kept so far; they become one.
    repeated = copies.where("kept").groupBy("id", "digest").count().where("count > 1").select("id", "digest")
    gone = copies.where("not kept").select("id", "digest").unionByName(repeated)
    once = matched(docs, repeated, text_sha256(), "left_semi").dropDuplicates(["doc_id", "text"])
    return matched(docs, gone, text_sha256(), "left_anti").unionByName(once)


def distinct_content(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    groups = near_duplicates(by_row(docs), shingle_words=3, max_bits=2)
    return without(docs, group_survivors(groups).where("not kept"))


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of ten words from the benchmark.

    Shorter items, such as one-word answers, occur in any text and are no
    ground to drop it.
    """
    items = read(spark, data_dir, "benchmark").where(word_count(F.col("text")) >= 10)
    found = find_contamination(by_row(docs), items, window=10)
    return without(docs, found.where("n_hit > 0"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that sources meet their target weights; ``copies`` says how often."""
    return mixed_documents(docs, MIX_WEIGHTS, MIX_SHARE, MIX_COPIES)


STAGES = [
    ("language ID", known_language),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_content),
    ("decontamination", decontaminated),
    ("mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read again."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
