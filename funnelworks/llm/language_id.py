"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams (one to three
letters, word ends included) in order of frequency.  A document's own list is
compared with each profile: every n-gram costs the difference between its
two ranks, or the profile's length where the profile lacks it.  The language
with the smallest sum, the out-of-place distance, is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.llm.frames import merge_counts, slices, texts_of

UNDETERMINED = "und"
PROFILE_LENGTH = 300
#: Distinct n-grams a task counts before it hands them on.
BUFFERED_GRAMS = 1 << 20
MAX_LANGUAGES = 1000


def letter_grams(text: str) -> np.ndarray:
    """All n-grams of a text as integers, 21 bits a letter; a word's ends count as one letter 0."""
    text = text.lower()
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    # Each character that occurs is classified once.
    others = np.array([ord(c) for c in set(text) if not c.isalpha()], np.int64)
    letters = np.r_[0, np.where(np.isin(letters, others, kind="table"), 0, letters), 0]
    letters = letters[np.r_[True, (letters[1:] != 0) | (letters[:-1] != 0)]]
    if len(letters) < 3:
        return np.empty(0, np.int64)
    one, two = letters[1:-1], letters[:-1] << 21 | letters[1:]
    three = letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:]
    return np.concatenate([one[one != 0], two, three[one != 0]])


def ranked_grams(text: str, length: int) -> np.ndarray:
    """A text's most frequent n-grams, most frequent first, ties by value."""
    grams, counts = np.unique(letter_grams(text), return_counts=True)
    return grams[np.lexsort((grams, -counts))[:length]]


@dataclass(frozen=True)
class Profiles:
    """Rank of every known n-gram in every language; ``length`` where a language lacks it."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    length: int

    def nearest(self, text: str) -> tuple[str, float]:
        """(language, 1 - distance / largest possible distance)."""
        own = ranked_grams(text, self.length)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        place = np.arange(len(own))
        found = self.grams[at] == own
        cost = np.where(found & (self.ranks[:, at] < self.length), np.abs(self.ranks[:, at] - place), self.length)
        distance = cost.sum(axis=1) / (len(own) * self.length)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best])


def learn_profiles(docs: DataFrame, length: int = PROFILE_LENGTH) -> Profiles:
    """Profiles from all rows (text, lang) with a language.

    What reaches the driver is ``length`` n-grams per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([k for k, (g, _) in seen.items() for _ in range(len(g))], pa.string()),
                    pa.array(np.concatenate([g for g, _ in seen.values()])),
                    pa.array(np.concatenate([n for _, n in seen.values()])),
                ],
                ["lang", "gram", "n"],
            )

        for part in slices(batches):
            by_language: dict[str, list[str]] = {}
            for text, language in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                by_language.setdefault(language, []).append(text)
            for language, texts in by_language.items():
                new = np.unique(letter_grams(" ".join(texts)), return_counts=True)
                old = seen.get(language, (np.empty(0, np.int64), np.empty(0, np.int64)))
                seen[language] = merge_counts(*(np.concatenate(x) for x in zip(old, new)))
            if sum(len(g) for g, _ in seen.values()) > BUFFERED_GRAMS:
                yield rows()
                seen.clear()
        if seen:
            yield rows()

    labelled = docs.where(F.col("lang").isNotNull()).select(F.coalesce("text", F.lit("")).alias("text"), "lang")
    counts = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank - 1).where(F.col("rank") < length)
    table = top.limit(MAX_LANGUAGES * length + 1).toPandas()
    if len(table) > MAX_LANGUAGES * length:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    languages = sorted(table["lang"].unique())
    grams = np.unique(table["gram"].to_numpy(np.int64))
    ranks = np.full((len(languages), len(grams)), length, np.int64)
    ranks[np.searchsorted(languages, table["lang"]), np.searchsorted(grams, table["gram"])] = table["rank"]
    return Profiles(languages, grams, ranks, length)


def identify_languages(docs: DataFrame, profiles: Profiles, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Predicted language of each document: (doc_id, lang_pred, score).

    ``score`` is 1 for a document whose n-grams rank as in the profile and 0
    for one that shares none.  Texts without a letter are ``und`` with score
    0, and so are all texts if no profile was learned; of equally near
    languages the first by name is taken.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [profiles.nearest(t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    texts = texts_of(docs, id_column, text_column)
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(predict, f"doc_id {doc_id}, lang_pred string, score double")
