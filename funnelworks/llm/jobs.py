"""Corpus jobs over the stored tables of a data folder, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.llm.credentials import find_secrets
from funnelworks.llm.decontamination import find_contamination
from funnelworks.llm.exact_dedup import exact_duplicates
from funnelworks.llm.frames import stored
from funnelworks.llm.html_text import extract_text
from funnelworks.llm.language_id import identify_languages, learn_profiles
from funnelworks.llm.licences import scan_licences
from funnelworks.llm.manifest import proof_digest, row_digest, verify_rows
from funnelworks.llm.mixing import mix_sources
from funnelworks.llm.personal_data import KINDS, find_personal_data
from funnelworks.llm.quality import learn_rules, score_quality, text_statistics
from funnelworks.llm.repeats import remove_repeats
from funnelworks.llm.simhash import near_duplicates
from funnelworks.llm.spelling import count_words, spelling_variants
from funnelworks.sources.tables import table_path

#: Source weights of the training mix, taken in turn by the sources in order of name.
MIX_WEIGHTS = (5, 2, 1)
#: Words in the mix per word of the corpus, and how often a document may occur in it.
MIX_SHARE, MIX_COPIES = 1.5, 2


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document by the CRC of its id, so that held-out rows stay the same everywhere."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes each document loses when passages of 200 bytes that occur twice are removed."""
    found = remove_repeats(read(spark, data_dir, "documents"), length=200)
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("begins").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences that each document carries."""
    found = scan_licences(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.array_join("licences", ",").alias("licences"), "whole_text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in passages of ten words from the benchmark."""
    found = find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts and the document that stays of each."""
    return exact_duplicates(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of each document, with those that only their context gives away."""
    found = find_personal_data(read(spark, data_dir, "documents"))
    strong = F.col("strong")
    of_kind = lambda kind: F.array_sort(F.filter(F.concat("strong", "linked"), lambda s: s["kind"] == kind))
    both = F.concat(*[of_kind(k) for k in KINDS])
    return found.select(
        "doc_id", *[span_count(strong, k) for k in KINDS],
        F.sha2(span_list(strong), 256).alias("base_sha256"), span_list(both).alias("spans"),
        F.size("linked").cast("long").alias("n_linked"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document, with the parts linked to them."""
    found = find_secrets(read(spark, data_dir, "documents"))
    strong = F.col("strong")
    # A stable order by start: strong kinds come before linked ones at the same place.
    rank = lambda s: F.array_position(F.array(*[F.lit(k) for k in ("assign", "access", "hex", "user", "word", "endpoint")]), s["kind"])
    keyed = F.transform(
        F.concat("strong", "linked"),
        lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")),
    )
    return found.select(
        "doc_id", *[span_count(strong, kind) for kind in ("assign", "access", "hex")],
        F.sha2(span_list(strong), 256).alias("base_sha256"), span_list(F.array_sort(keyed)).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash over three-word shingles differs in two bits or fewer."""
    found = near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix with the sources at their target weights."""
    mixed = mix_sources(read(spark, data_dir, "documents"), MIX_WEIGHTS, MIX_SHARE, MIX_COPIES)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_manifest(docs: DataFrame) -> DataFrame:
    """Check copies of documents against the digest tree of all documents.

    ``docs`` has the columns of ``documents`` and ``copy``, a struct of the
    same columns as they arrived.  Three neighbours share a parent; sources
    have trees of their own.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    rows = docs.select(
        "doc_id", "source", row_digest(*[F.col(c) for c in columns]).alias("digest"),
        row_digest(*[F.col(f"copy.{c}") for c in columns]).alias("received"),
    )
    as_text = lambda c: F.lower(F.hex(c))
    return verify_rows(rows, "source", ["doc_id"], fanout=3).select(
        "doc_id", as_text("digest").alias("leaf"), as_text("subroot").alias("subroot"), as_text("root").alias("root"),
        proof_digest(F.col("proof")).alias("proof_sha256"), as_text("folded_root").alias("folded_root"), "verified",
    )


def document_spelling(docs: DataFrame) -> DataFrame:
    """Spelling variants among words of six letters or more that occur five times or more."""
    words = count_words(docs, r"[a-z\u00C0-\u00FF]{6,}").where("n >= 5")
    return spelling_variants(words, lead=5).select("word", "form", "root", "n", "n_near", "form_n")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    statistics, ensemble, held_out = quality_model(spark, data_dir)
    return score_quality(statistics, ensemble).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_model(spark: SparkSession, data_dir: str):
    """(statistics of all documents, rules learned outside the held-out fold, held-out test)."""
    statistics = stored(text_statistics(read(spark, data_dir, "documents")))
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").cast("double").alias("label"))
    return statistics, learn_rules(statistics.join(labels, "doc_id").where(~held_out)), held_out


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    profiles = learn_profiles(docs.where(~held_out))
    found = identify_languages(docs, profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
