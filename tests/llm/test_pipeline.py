"""The corpus pipeline on small made-up rows, repeated and without ids."""

import random

import corpus_pipeline


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n))


SCHEMA = "doc_id long, text string, lang string, source string, copies string, other_id string, digest int"


def test_stages_judge_rows_by_id_and_text(spark, tmp_path):
    base = prose(1, 400)
    passage = prose(2, 12)
    rows = [
        (1, base), (2, base), (2, base), (2, prose(3)),  # id 2: a repeated row and a text of its own
        (3, base + " end"), (3, prose(4)),  # a near copy, and another text under its id
        (None, prose(5)), (None, prose(5)), (None, prose(6)), (None, "12 --"), (None, None),
        (4, "??"), (4, prose(7)), (5, prose(8) + " " + passage), (5, prose(9)),
    ]
    docs = spark.createDataFrame([(i, t, "en", "a", "x", "y", 0) for i, t in rows], SCHEMA)
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = corpus_pipeline.stored(kept)
    got = sorted((r.doc_id or 0, r.text) for r in docs.collect())
    assert got == sorted([
        (2, base), (2, prose(3)), (3, prose(4)), (0, prose(5)), (0, prose(6)), (4, prose(7)), (5, prose(9))
    ])


def test_corpus_without_language_labels_is_kept(spark, tmp_path):
    texts = [prose(1), "один два", "12 --", "", None]
    docs = spark.createDataFrame([(i, t, None, "a", "x", "y", 0) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_missing_language_labels_are_filled_in(spark, tmp_path):
    texts = {"en": "the ship and the crew of the island", "de": "das Schiff und die Leute auf der Insel"}
    rows = [(i, f"{texts[lang]} {i}", lang) for i, lang in enumerate(["en", "de"] * 5)]
    rows += [(20, texts["de"], None), (20, texts["de"], None), (21, texts["en"], None), (22, texts["en"], "xx"), (23, "12 --", "en")]
    docs = spark.createDataFrame([(i, t, lang, "a", "x", "y", 0) for i, t, lang in rows], SCHEMA)
    kept = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert sorted((r.doc_id, r.lang) for r in kept.collect() if r.doc_id >= 20) == [(20, "de"), (20, "de"), (21, "en"), (22, "xx")]


def test_short_test_items_drop_nothing(spark, tmp_path):
    passage = prose(2, 12)
    items = [("one", "Paris"), ("five", "the ship and the crew"), ("nine", " ".join(passage.split()[:9])), ("twelve", passage)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["We saw the ship and the crew in Paris.", passage.rsplit(" ", 3)[0] + " x", passage.upper(), None]
    docs = spark.createDataFrame([(i, t, "en", "a", "x", "y", 0) for i, t in enumerate(texts)], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.decontaminated(spark, docs, str(tmp_path)).collect()) == [0, 1, 3]


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
