"""Personal data in texts: patterns with checks, and contexts learned from what they find.

E-mail addresses, IP addresses, payment cards and international phone numbers
are found by pattern and check.  They are the seeds of a bootstrap: the two
words before a seed are a lexical pattern ("call me on ..."), and other
numbers in the same place are likely of the same kind, though no format gives
them away.  Patterns and the instances they introduce form a graph.  In turn,
patterns are scored by the share of their instances that is known, and
instances by the patterns that introduce them; what passes is known in the
next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.frames import same_id, small_side, stored, texts_of
from funnelworks.llm.spans import matches

OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Kinds found by pattern.  A name or number is tried from its first character
#: or from the match before, which keeps long runs of them linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": PHONE,
}
KINDS = tuple(PATTERNS)

#: Numbers that may identify a person: five digits or more, after up to four letters.
CANDIDATE = (
    PHONE + r"|(?<![A-Za-z0-9@._/=&+-])(?:[A-Za-z]{1,4}+|\(?+)[0-9](?:[\x20./()-]{0,2}+[0-9]){4,}+[A-Za-z0-9@]*+"
)
#: Characters before a match in which its two words are looked for.
CONTEXT_CHARACTERS = 64

SPAN = "struct<kind:string,start:bigint,end:bigint>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def valid(kind: str, match: Column) -> Column:
    """Whether a match of a kind's pattern passes the kind's check."""
    if kind == "ip":
        return F.regexp_like(match, F.lit(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
    if kind == "card":
        return F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _unclaimed(match: Column) -> Column:
    """Whether a candidate is a plausible number that none of the seeds' patterns accepts."""
    return (
        F.length(_digits(match)).between(5, 24)
        & F.regexp_like(match, F.lit(r"^[^@]*[0-9][A-Za-z]{0,2}$"))
        & ~(match.startswith("+") & valid("phone", match))
        & ~valid("card", match) & ~valid("ip", match)
    )


def _context(gap: Column) -> Column:
    """The two words at the end of ``gap``, in lower case; empty if there are none."""
    two_words = r"(\p{L}++[^\p{L}\p{N}]{1,3}+\p{L}++)[^\p{L}\p{N}]{0,4}+$"
    found = F.regexp_extract(F.right(gap, F.lit(CONTEXT_CHARACTERS)), two_words, 1)
    return F.lower(F.regexp_replace(found, r"[^\p{L}]+", " "))


def _found(text: Column, pattern: str, kind: str | None, check) -> Column:
    """Matches that pass ``check``, as (kind, start, end, instance, context)."""
    return F.transform(
        F.filter(matches(text, pattern), lambda m: check(m["match"])),
        lambda m: F.struct(
            F.lit(kind).cast("string").alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
            F.lower(m["match"]).alias("instance"), _context(m["gap"]).alias("context"),
        ),
    )


def score_patterns(edges: DataFrame, least_known: int) -> DataFrame:
    """(context, kind, score) of each context with ``least_known`` known instances of a kind.

    ``edges`` has distinct (context, instance) with what is known of the
    instance: ``kind`` and ``belief``.  The score is the known share of the
    context's instances, with one unknown instance added for doubt.
    """
    known = [F.sum(F.when(F.col("kind") == k, F.col("belief")).otherwise(0.0)).alias(k) for k in KINDS]
    best = F.array_max(F.array(*[F.struct(F.col(k).alias("known"), F.lit(k).alias("kind")) for k in KINDS]))
    return edges.groupBy("context").agg(F.count("*").alias("instances"), *known).select(
        "context", "instances", best.alias("best")
    ).where(F.col("best.known") >= least_known).select(
        "context", F.col("best.kind").alias("kind"), (F.col("best.known") / (F.col("instances") + 1)).alias("score")
    )


def score_instances(candidates: DataFrame, patterns: DataFrame) -> DataFrame:
    """(instance, kind, belief): how likely the contexts of a candidate make it an identifier of a kind."""
    doubt = F.exp(F.sum(F.log(1 - F.col("score"))))
    by_kind = candidates.join(patterns, "context").groupBy("instance", "kind").agg((1 - doubt).alias("belief"))
    return by_kind.groupBy("instance").agg(F.max(F.struct("belief", "kind")).alias("best")).select(
        "instance", "best.kind", "best.belief"
    )


def discover(edges: DataFrame, rounds: int, least_known: int, confidence: float) -> DataFrame:
    """Bootstrap over ``edges`` (context, instance, kind; NULL kind: candidate); return (instance, kind, belief)."""
    seeds = edges.where("kind IS NOT NULL").withColumn("belief", F.lit(1.0))
    candidates = edges.where("kind IS NULL").select("context", "instance")
    known = None
    for _ in range(rounds):
        believed = (
            candidates.select("*", F.lit(None).cast("string").alias("kind"), F.lit(0.0).alias("belief"))
            if known is None else candidates.join(small_side(known), "instance", "left")
        )
        patterns = score_patterns(seeds.unionByName(believed), least_known).where(F.col("score") >= confidence)
        known = stored(score_instances(candidates, small_side(stored(patterns))))
    return known


def find_personal_data(docs: DataFrame, rounds: int = 3, least_known: int = 3, confidence: float = 0.6,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of each document: (doc_id, strong, linked).

    Both columns are arrays of (kind, start, end) in code points, end
    exclusive, ordered by kind as in ``KINDS`` and then by start.  ``strong``
    holds what patterns and checks find, ``linked`` the numbers that learned
    contexts make an identifier of that kind, wherever they stand.  Contexts
    need ``least_known`` different known instances of one kind and a known
    share of ``confidence``.  NULL and empty texts have empty arrays; equal
    texts weigh once, since instances are counted, not documents.
    """
    text = F.col("text")
    seeds = F.concat(*[_found(text, p, k, lambda m, k=k: valid(k, m)) for k, p in PATTERNS.items()])
    scanned = stored(texts_of(docs, id_column, text_column).select(
        "doc_id", F.xxhash64("text").alias("text_key"), seeds.alias("seeds"),
        _found(text, CANDIDATE, None, _unclaimed).alias("candidates"),
    ))
    edges = stored(
        scanned.select(F.explode(F.concat("seeds", "candidates")).alias("m")).select("m.context", "m.instance", "m.kind")
        .where("context != ''").distinct()
    )
    known = discover(edges, rounds, least_known, confidence)
    places = scanned.where(F.size("candidates") > 0).select("doc_id", "text_key", F.explode("candidates").alias("m"))
    span = F.struct("kind", F.col("m.start").alias("start"), F.col("m.end").alias("end"))
    linked = (
        places.join(small_side(known), F.col("m.instance") == F.col("instance"))
        .groupBy(F.col("doc_id").alias("linked_id"), F.col("text_key").alias("linked_key"))
        .agg(F.collect_set(span).alias("linked"))
    )

    def in_order(spans: Column) -> Column:
        of_kind = lambda k: F.transform(
            F.filter(spans, lambda s: s["kind"] == k),
            lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
        )
        return F.concat(*[F.array_sort(of_kind(k)) for k in KINDS])

    return scanned.join(
        linked, (F.col("text_key") == F.col("linked_key")) & same_id(F.col("doc_id"), F.col("linked_id")), "left"
    ).select(
        "doc_id", in_order(F.col("seeds")).alias("strong"),
        in_order(F.coalesce("linked", F.array().cast(f"array<{SPAN}>"))).alias("linked"),
    )
