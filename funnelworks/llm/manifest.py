"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

The rows of a group are the leaves of a tree; runs of ``fanout`` neighbours
become the digest of their digests until one is left, and the groups' digests
form a tree in the same way.  A row is checked against the root with its own
digest and the digests of its siblings on the way up, without other rows.

Every level joins nodes to the siblings at computed slots of their run, and
the nodes at slot zero emit the parents.  Ranks come from sorted partitions,
so neither a large group nor the whole table passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.llm.frames import stored

#: The digests left and right of a node in its run, for every level from the row to the root.
PROOF = "array<struct<left:binary,right:binary>>"
DIGEST_BYTES = 32
#: monotonically_increasing_id() has the partition above these bits and the row in it below.
ROW_BITS = 33


def digest(parts: Column) -> Column:
    return F.unhex(F.sha2(parts, 256))


def run_digest(run: Column) -> Column:
    """Digest of concatenated digests, each taken as lower-case hexadecimal text."""
    return digest(F.lower(F.hex(run)))


def row_digest(*columns: Column) -> Column:
    """Digest of a row: every value as its length in bytes, a colon and its text; NULL as a hyphen."""
    def entry(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(F.concat(*[entry(c) for c in columns]))


def fold(leaf: Column, proof: Column) -> Column:
    """Root that follows from a row's digest and the digests beside its way up."""
    return F.aggregate(proof, leaf, lambda node, beside: run_digest(F.concat(beside["left"], node, beside["right"])))


def proof_digest(proof: Column) -> Column:
    """Hexadecimal digest of all digests in a proof, from the row to the root."""
    everything = F.aggregate(
        proof, F.lit(b""), lambda done, beside: F.concat(done, beside["left"], beside["right"])
    )
    return F.sha2(F.lower(F.hex(everything)), 256)


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``tree``, a number of the row's group, ``at``, its rank in the group, and ``n``, the group's size.

    ``tree`` is the overall rank of the group's first row, so it orders groups
    by value, NULL first.  Rows are sorted across partitions; what lies before
    a partition, and before a group's part of it, is added from counts.
    """
    placed = stored(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("place", ROW_BITS))
    )
    # One row for each group in each partition: no more than groups and partitions together.
    pieces = stored(placed.groupBy("part", group).agg(F.min("place").alias("begin"), F.count("*").alias("rows")))
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = pieces.groupBy("part").agg(F.sum("rows").alias("rows")).select(
        "part", (F.coalesce(before, F.lit(0)) - F.shiftleft("part", ROW_BITS)).alias("shift")
    )
    whole = Window.partitionBy(group)
    pieces = pieces.join(parts, "part").select(
        F.col("part").alias("of_part"), F.col(group).alias("of_group"), "shift",
        F.min(F.col("begin") + F.col("shift")).over(whole).alias("tree"), F.sum("rows").over(whole).alias("n"),
    )
    return placed.join(
        pieces, (F.col("part") == F.col("of_part")) & F.col(group).eqNullSafe(F.col("of_group"))
    ).select(*rows.columns, "tree", (F.col("place") + F.col("shift") - F.col("tree")).alias("at"), "n")


def tree_levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """Nodes of all trees by level, leaves first: (tree, at, n, digest, run).

    ``n`` counts the tree's nodes on the level, ``run`` holds the digests that
    a node was made of.  A tree ends at the level on which it has one node.
    """
    levels = [leaves]
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        nodes = levels[-1].where("n > 1").select("tree", "at", "n", "digest")
        slot = F.col("at") % fanout
        heads = nodes.where(slot == 0)
        for s in range(1, fanout):
            sibling = nodes.where(slot == s).select("tree", (F.col("at") - s).alias("at"), F.col("digest").alias(f"slot_{s}"))
            heads = heads.join(sibling, ["tree", "at"], "left")
        run = F.concat("digest", *[F.coalesce(f"slot_{s}", F.lit(b"")) for s in range(1, fanout)])
        levels.append(stored(heads.select(
            "tree", F.floor(F.col("at") / fanout).alias("at"), F.ceil(F.col("n") / fanout).alias("n"), run.alias("run")
        ).withColumn("digest", run_digest(F.col("run")))))
        most = -(-most // fanout)
    return levels


def with_proofs(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The leaves with ``proof`` and ``top``.

    ``tops`` says for the top node of each tree (tree, height) how it goes on:
    ``proof`` from there and ``top``, both passed down.
    """
    above = None
    for height in reversed(range(len(levels))):
        parents = tops.where(F.col("height") == height).select(
            "tree", F.lit(0).cast("long").alias("at"), F.lit(None).cast("binary").alias("run"), "proof", "top"
        )
        if above is not None:
            parents = parents.unionByName(above.select("tree", "at", "run", "proof", "top"))
        parents = parents.select(
            F.col("tree").alias("up_tree"), F.col("at").alias("up_at"), F.col("run").alias("siblings"), F.col("proof").alias("up"), "top"
        )
        slot = F.col("at") % fanout * DIGEST_BYTES
        beside = F.struct(
            F.substring("siblings", F.lit(1), slot).alias("left"),
            F.substring("siblings", slot + DIGEST_BYTES + 1, F.lit(fanout * DIGEST_BYTES)).alias("right"),
        )
        above = levels[height].join(
            parents, (F.col("tree") == F.col("up_tree")) & (F.floor(F.col("at") / fanout) == F.col("up_at"))
        ).select(
            *levels[height].columns, "top",
            F.when(F.col("siblings").isNull(), F.col("up")).otherwise(F.concat(F.array(beside), "up")).alias("proof"),
        )
    return above


def build_manifest(rows: DataFrame, group: str, order: list[str], fanout: int = 3) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``.

    ``rows`` has a binary column ``digest`` and, besides ``group`` and
    ``order``, any other columns but those added here or by :func:`ranked`.
    Groups are joined in order of value, NULL first; rows in ``order``, ties
    by digest.  An empty table gives no rows.
    """
    levels = tree_levels(stored(ranked(rows, group, [*order, "digest"])), fanout)
    roots = None
    for height, level in enumerate(levels):
        found = level.where("n = 1").select(F.col("tree").alias("of_tree"), F.lit(height).alias("height"), "digest")
        roots = found if roots is None else roots.unionByName(found)
    roots = stored(ranked(roots.withColumn("every", F.lit(0)), "every", ["of_tree"]))
    upper = tree_levels(roots, fanout)
    end = upper[-1].select(
        "tree", F.lit(len(upper) - 1).alias("height"), F.array().cast(PROOF).alias("proof"), F.col("digest").alias("top")
    )
    tops = stored(with_proofs(upper, end, fanout).select(
        F.col("of_tree").alias("tree"), "height", "proof", F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top")
    ))
    return with_proofs(levels, tops, fanout).select(*rows.columns, "top.subroot", "top.root", "proof")


def verify_rows(rows: DataFrame, group: str, order: list[str], fanout: int = 3) -> DataFrame:
    """:func:`build_manifest` with ``folded_root`` and ``verified`` for copies of the rows.

    ``received`` in ``rows`` is the digest of the copy to be checked.  A copy
    is verified if its digest and the row's proof lead to the root.
    """
    checked = build_manifest(rows, group, order, fanout).withColumn("folded_root", fold(F.col("received"), F.col("proof")))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
