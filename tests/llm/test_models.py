"""Learned classifiers on held-out rows, and the source mix against its targets."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from funnelworks.llm import jobs
from funnelworks.llm.language_id import identify_languages, learn_profiles
from funnelworks.llm.mixing import mix_sources, mixed_documents
from funnelworks.llm.quality import STATISTICS, learn_rules, score_quality, text_statistics


def test_language_held_out(spark, sf01):
    found = jobs.document_languages(spark, sf01).where("held_out").join(jobs.read(spark, sf01, "documents"), "doc_id")
    known = found.where("lang is not null and lang_pred != 'und'")
    assert known.where("lang = lang_pred").count() >= 0.95 * known.count() > 0


def test_language_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 -- !", None),
         (5, "the dog", None), (6, "", None)], "doc_id int, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, learn_profiles(docs)).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "en", 6: "und"}
    unlearned = identify_languages(docs, learn_profiles(docs.where("false")))
    assert {r.lang_pred for r in unlearned.collect()} == {"und"}


def test_quality_held_out(spark, sf01):
    found = jobs.document_quality(spark, sf01).where("held_out").join(jobs.read(spark, sf01, "labels"), "doc_id")
    assert found.where("quality = predicted").count() >= 0.95 * found.where("quality is not null").count() > 0


def test_quality_without_two_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 30_000)], "doc_id int, text string")
    statistics = text_statistics(docs)
    assert statistics.columns == ["doc_id", *STATISTICS]
    for labels, expected in ((None, 0.5), (1.0, 0.99)):
        ensemble = learn_rules(statistics.withColumn("label", F.lit(labels).cast("double")))
        assert {round(r.score, 6) for r in score_quality(statistics, ensemble).collect()} == {expected}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "a", "b", "c", None]), "x") for i in range(3000)]
    return spark.createDataFrame(rows + [(None, "w w", "b", "x"), (7, None, None, "x")], "doc_id int, text string, source string, copies string")


def test_mix_meets_targets(spark, docs):
    rows = mix_sources(docs).collect()
    total, taken, target = Counter(), Counter(), {}
    for r in rows:
        total[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    share = 1.5 * sum(total.values())
    assert sum(target.values()) == pytest.approx(share)
    assert all(t <= 2 * total[s] + 1e-6 for s, t in target.items())
    assert all(abs(taken[s] - target[s]) <= 60 for s in total)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs).collect()))


def test_inclusion_follows_the_documents_own_odds(spark):
    sizes = [1, 3, 6, 12, 25, 50] * 400
    docs = spark.createDataFrame([(i, "w " * n, "a") for i, n in enumerate(sizes)], "doc_id int, text string, source string")
    taken, seeds = dict.fromkeys(sizes, 0), range(4)
    for seed in seeds:
        rows = mix_sources(docs, (1,), share=1.6, max_copies=2, seed=seed).collect()
        assert abs(sum(r.size * r.copies for r in rows) - rows[0].target) < max(sizes) and max(r.copies for r in rows) <= 2
        for r in rows:
            taken[r.size] += r.copies
    # Expected copies are proportional to the binary digits of the words plus one, and full at two.
    steps = {n: (n + 1).bit_length() for n in taken}
    low, high = 0.0, 9.0
    for _ in range(60):
        factor = (low + high) / 2
        words = sum(400 * n * min(2, factor * steps[n]) for n in taken)
        low, high = (factor, high) if words < 1.6 * sum(sizes) else (low, factor)
    for n, copies in taken.items():
        assert abs(copies / 400 / len(seeds) - min(2, factor * steps[n])) < 0.06


def test_mixed_documents_keep_their_columns(spark, docs):
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    rows = lambda df: sorted((str(r.source), str(r.doc_id), r.copies) for r in df.collect() if r.copies)
    assert rows(mixed) == rows(mix_sources(docs))
    assert mix_sources(docs.where("false")).count() == 0
