"""Quality classifier made of sparse rules.

Shallow boosted trees over simple text statistics propose rules: every path
from a root is a conjunction of thresholds.  A logistic regression with an L1
penalty then weighs the rules and leaves most at zero.  What remains is
compiled into one Spark column expression, so scoring needs no model object
and no Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.frames import slices, stored, texts_of

STATISTICS = (
    "n_chars", "n_words", "n_lines", "letter_share", "upper_share", "digit_share", "symbol_share",
    "stop_share", "end_mark_share", "word_length", "distinct_share", "repeated_line_share",
)
#: Frequent words of running text in English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    "the of and to in a is that for it on with as are be this was by at from or an not "
    "der die und das den von zu mit ist im für auf ein eine nicht des dem sich auch "
    "le la les et des un une est que dans pour qui sur pas au par du en "
    "el los las una por con para se del lo como más su al y de".split()
)
#: Labelled documents that rules are learned from; all documents are scored.
MAX_TRAINING_ROWS = 20_000

_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58),
    "mark": b".,;:'\"()?-", "space": b" \t\n\r\x0b\x0c",
}


def statistics_of(text: str) -> list[float]:
    """Values of :data:`STATISTICS` for one text; shares of nothing are 0."""
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    n = {name: int(raw[list(codes)].sum()) for name, codes in _CLASSES.items()}
    # Lead bytes of characters beyond ASCII, nearly all of them letters.
    beyond = int(raw[0xC0:].sum())
    letters = n["upper"] + n["lower"] + beyond
    symbols = len(text) - letters - n["digit"] - n["mark"] - n["space"]
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    share = lambda part, whole: part / whole if whole else 0.0
    return [
        float(len(text)), float(len(words)), float(len(lines)),
        share(letters, len(text)), share(n["upper"], letters), share(n["digit"], len(text)), share(symbols, len(text)),
        share(sum(w.lower() in FUNCTION_WORDS for w in words), len(words)),
        share(sum(x.rstrip()[-1] in ".!?" for x in lines), len(lines)),
        share(len(text) - n["space"], len(words)),
        share(len(set(words)), len(words)),
        share(len(lines) - len(set(lines)), len(lines)),
    ]


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, statistics...) of every whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values = np.array([statistics_of(t) for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c) for c in values.T)], ["doc_id", *STATISTICS]
            )

    texts = texts_of(docs, id_column, text_column)
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(measure, ", ".join([f"doc_id {doc_id}", *(f"{s} double" for s in STATISTICS)]))


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions (statistic, operator, threshold)."""

    conditions: tuple[tuple[str, str, float], ...]

    def column(self) -> Column:
        tests = [F.col(s) <= v if op == "<=" else F.col(s) > v for s, op, v in self.conditions]
        return reduce(and_, tests).cast("double")


def tree_rules(debug_string: str) -> list[Rule]:
    """Every path of the printed trees, from a root to any node below it, as a rule."""
    rules, path = {}, []
    for line in debug_string.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (STATISTICS[int(found[2])], found[3], float(found[4])))]
            rules[Rule(tuple(sorted({c for _, c in path})))] = None
        elif "Tree" in line:
            path = []
    return list(rules)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of their sum."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        total = reduce(lambda a, b: a + b, [r.column() * w for r, w in self.weights], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def learn_rules(examples: DataFrame, max_rows: int = MAX_TRAINING_ROWS, trees: int = 8, depth: int = 3,
                penalty: float = 0.002, seed: int = 7) -> RuleEnsemble:
    """Fit an ensemble to rows (doc_id, label 0/1, statistics...).

    Of more than ``max_rows`` rows a sample of about that size is used, chosen
    by a hash of the id.  Without examples of both labels every score is the
    share of label 1, or one half without any example.
    """
    examples = examples.where(F.col("label").isNotNull())
    n = examples.count()
    if n > max_rows:
        examples = examples.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < int(1_000_000 * max_rows / n))
    examples = stored(examples.coalesce(4))
    positive = examples.agg(F.avg("label")).first()[0]
    if positive in (None, 0.0, 1.0):
        level = 0.5 if positive is None else min(max(positive, 0.01), 0.99)
        return RuleEnsemble(float(np.log(level / (1 - level))), ())
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(examples)
    forest = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed).fit(rows.select("features", "label"))
    rules = tree_rules(forest.toDebugString)
    fired = examples.select("label", *(r.column().alias(f"rule_{i}") for i, r in enumerate(rules)))
    rows = VectorAssembler(inputCols=fired.columns[1:], outputCol="features").transform(fired).select("features", "label")
    fit = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50, standardization=False).fit(rows)
    weights = fit.coefficients.toArray()
    return RuleEnsemble(float(fit.intercept), tuple((r, float(w)) for r, w in zip(rules, weights) if w))


def score_quality(statistics: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """(doc_id, score) with score between 0 and 1, higher for better texts."""
    return statistics.select("doc_id", ensemble.score().alias("score"))
