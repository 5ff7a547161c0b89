"""Secret scan with multipart credential linking.

Unmistakable secrets are found by pattern alone.  A credential often comes in
parts, though: an access identifier, a secret and the endpoint both are for.
Taken alone, a user name, a random-looking word or an address is no finding.
Such weak candidates are reported only where complementary parts stand in the
same scope, which an interval join of the parts' positions finds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.frames import same_id, stored, texts_of
from funnelworks.llm.spans import matches

#: Code points between the starts of two parts of one credential, at most.
SCOPE = 400


@dataclass(frozen=True)
class Kind:
    """A pattern and the part of a credential it stands for; ``value`` is the group that needs ``least`` characters."""

    name: str
    part: str
    pattern: str
    value: int = 0
    least: int = 1


#: Reported wherever they occur.  A run too short to match as a whole cannot match in part.
STRONG = (
    Kind("assign", "secret", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""", 1, 6),
    Kind("access", "identifier", r"AKIA[A-Z0-9]{16,}+"),
    Kind("hex", "secret", r"[0-9a-f]{24,}+"),
)
#: Reported only next to their complements.
WEAK = (
    Kind("user", "identifier", r"""(?i:\b(?:user(?:_?name|_?id)?|login|client_?id|account_?id))["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9@+_.-]++)""", 1, 3),
    Kind("word", "secret", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]{0,60}[0-9])(?=[a-z0-9+/_-]{0,60}[A-Z])(?=[A-Z0-9+/_-]{0,60}[a-z])[A-Za-z0-9+/_-]{32,}+={0,2}"),
    Kind("endpoint", "endpoint", r"""(?i:https?|wss?|jdbc:[a-z0-9]+|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|redis|amqps?)://[^\s"'<>]++"""),
)
#: Parts that must both stand in the scope of a weak candidate.
COMPLEMENTS = {"identifier": ("secret",), "secret": ("identifier",), "endpoint": ("identifier", "secret")}

SPAN = "struct<start:bigint,kind:int,end:bigint>"


def _spans(text: Column, kind: Kind, number: int) -> Column:
    """Matches of a kind whose value is long enough, as (start, kind number, end)."""
    found = F.filter(matches(text, kind.pattern, kind.value), lambda m: F.length(m["value"]) >= kind.least)
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end")))


def linked_parts(parts: DataFrame, scope: int) -> DataFrame:
    """Weak candidates with complementary parts in scope.

    ``parts`` has (document columns ``doc_id`` and ``text_key``, span, part,
    weak).  The interval join meets parts in cells one scope long: each
    weak candidate looks into its own cell and both neighbours, and starts
    must lie within the scope.
    """
    cell = F.floor(F.col("span.start") / scope)
    weak = parts.where("weak").select(
        "doc_id", "text_key", "span", "part", F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell")
    )
    # One row per cell, part and edge is enough to know what stands in reach.
    other = parts.select(
        F.col("doc_id").alias("other_id"), F.col("text_key").alias("text_key"), F.col("part").alias("other_part"),
        F.col("span").alias("other"), cell.alias("cell"),
    )
    met = weak.join(other, ["text_key", "cell"]).where(
        same_id(F.col("doc_id"), F.col("other_id"))
        & (F.abs(F.col("span.start") - F.col("other.start")) <= scope)
        & (F.col("part") != F.col("other_part"))
    )
    reached = met.groupBy("doc_id", "text_key", "span", "part").agg(F.collect_set("other_part").alias("reached"))
    needed = F.create_map(*[
        x for part, needs in COMPLEMENTS.items() for x in (F.lit(part), F.array(*[F.lit(n) for n in needs]))
    ])
    return reached.where(F.size(F.array_except(needed[F.col("part")], F.col("reached"))) == 0)


def find_secrets(docs: DataFrame, scope: int = SCOPE, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of each document: (doc_id, strong, linked).

    Both columns are arrays of (kind, start, end) in code points, end
    exclusive, ordered by start and then by kind: ``strong`` holds the
    findings by pattern alone, ``linked`` the weak candidates whose
    complementary parts stand within ``scope``.  Texts without a finding have
    empty arrays.
    """
    kinds = STRONG + WEAK
    names = F.array(*[F.lit(k.name) for k in kinds])
    text = F.col("text")
    strong = F.array_sort(F.concat(*[_spans(text, k, i) for i, k in enumerate(STRONG)]))
    weak = F.concat(*[_spans(text, k, len(STRONG) + i) for i, k in enumerate(WEAK)])
    # An identifier is part of every link, so texts without any need no look for weak parts.
    identifier = F.lit("|".join(k.pattern for k in kinds if k.part == "identifier"))
    scanned = stored(texts_of(docs, id_column, text_column).select(
        "doc_id", F.xxhash64("text").alias("text_key"), strong.alias("strong"),
        F.when(F.regexp_like(text, identifier), weak).otherwise(F.array().cast(f"array<{SPAN}>")).alias("weak"),
    ))
    of_part = F.array(*[F.lit(k.part) for k in kinds])
    parts = scanned.where(F.size("weak") > 0).select(
        "doc_id", "text_key", F.explode(F.concat("strong", "weak")).alias("span")
    ).distinct().select(
        "doc_id", "text_key", "span", of_part[F.col("span.kind")].alias("part"),
        (F.col("span.kind") >= len(STRONG)).alias("weak"),
    )
    linked = linked_parts(parts, scope).groupBy(F.col("doc_id").alias("linked_id"), F.col("text_key").alias("linked_key")).agg(
        F.array_sort(F.collect_list("span")).alias("linked")
    )
    named = lambda spans: F.transform(
        spans, lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    return scanned.join(
        linked, (F.col("text_key") == F.col("linked_key")) & same_id(F.col("doc_id"), F.col("linked_id")), "left"
    ).select(
        "doc_id", named(F.col("strong")).alias("strong"),
        named(F.coalesce("linked", F.array().cast(f"array<{SPAN}>"))).alias("linked"),
    )
