"""Words one edit apart against a comparison of all pairs, on made-up words."""

import random

import pytest

from funnelworks.llm.spelling import count_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts, lead):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= lead * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, counts[w], len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w in counts}


def made_up_words():
    rng = random.Random(3)
    words = {"".join(rng.choices("abß", k=rng.randint(1, 7))): rng.choice([1, 1, 2, 5, 30, 200]) for _ in range(300)}
    stem = "x" * 40
    words |= {stem + "".join(rng.choices("yz", k=4)): rng.randint(1, 40) for _ in range(12)}
    return words | {stem * 50: 9, stem * 50 + "y": 1, "é": 4, "": 2}


@pytest.mark.parametrize("state_words", [5, 20_000])
def test_variants_equal_a_comparison_of_all_pairs(spark, state_words):
    counts = {w: n for w, n in made_up_words().items() if len(w) > 1}
    table = spark.createDataFrame([(w, n, 1, "x") for w, n in counts.items()], "word string, n long, short int, root string")
    found = {tuple(r) for r in spelling_variants(table, lead=5, state_words=state_words).collect()}
    assert found == plain_variants(counts, 5)


def test_count_words(spark):
    texts = ["Été ÉTÉ été x", None, "", "Word word WORD wörd"]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id int, text string, word string")
    counted = {r.word: r.n for r in count_words(docs, "[a-zÀ-ÿ]{3,}").collect()}
    assert counted == {"Été": 1, "ÉtÉ": 1, "été": 1, "word": 3, "wörd": 1}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
