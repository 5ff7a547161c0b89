"""Digest trees against a plain-Python version, on small made-up tables."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from funnelworks.llm.jobs import document_manifest
from funnelworks.llm.manifest import build_manifest, fold, row_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes, fanout=3):
    """(root, siblings of each node from its level to the top)."""
    beside, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for i in members[k]:
                    beside[i].append(([nodes[j] for j in run if j < k], [nodes[j] for j in run if j > k]))
        nodes, members = [sha(*(nodes[k] for k in run)) for run in runs], [[i for k in run for i in members[k]] for run in runs]
    return nodes[0], beside


def plain_manifest(docs):
    """Counter of (doc_id, leaf, subroot, root, proof digest)."""
    sources = sorted({d[1] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        rows = sorted(((d[0], leaf(d)) for d in docs if d[1] == source), key=lambda r: (r[0] is not None, r))
        trees.append((rows, *plain_tree([r[1] for r in rows])))
    root, above = plain_tree([t[1] for t in trees])
    return Counter(
        (doc_id, digest, subroot, root, sha(*(d for pair in own + over for side in pair for d in side)))
        for (rows, subroot, beside), over in zip(trees, above) for (doc_id, digest), own in zip(rows, beside)
    )


DOCS = (
    [(i, "big", None if i % 3 else "en", i, f"text {i} é\n") for i in range(29)]
    + [(i, f"s{i % 4}", "de", None, None) for i in range(40, 47)]
    + [(3, None, None, None, ""), (5, "", "", 5, "😀"), (3, "big", None, 3, "other"), (3, "big", None, 3, "other")]
)
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def test_manifest(spark):
    docs = spark.createDataFrame(DOCS, SCHEMA).repartition(5).withColumn("tree", F.lit("a column of the caller"))
    lost = F.when(F.col("doc_id") == 7, F.lit("changed")).otherwise(F.col("text"))
    copies = docs.withColumn("copy", F.struct("doc_id", "source", "lang", "n_chars", lost.alias("text")))
    found = document_manifest(copies).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == plain_manifest(DOCS)
    assert all(r.verified == (r.folded_root == r.root) == (r.doc_id != 7) for r in found)


@pytest.mark.parametrize("fanout", [2, 4])
def test_other_fanouts_lead_to_the_root(spark, fanout):
    rows = spark.createDataFrame(DOCS, SCHEMA).select("source", "doc_id", row_digest(F.col("text")).alias("digest"))
    built = build_manifest(rows, "source", ["doc_id"], fanout).withColumn("folded", fold(F.col("digest"), F.col("proof")))
    assert {r.folded for r in built.collect()} == {r.root for r in built.collect()} and built.count() == len(DOCS)


@pytest.mark.parametrize("docs", [[], [(1, "a", None, None, None)], [(1, "a", None, None, "x"), (2, "b", None, None, "x")]])
def test_small_tables(spark, docs):
    copies = spark.createDataFrame(docs, SCHEMA).withColumn("copy", F.struct("doc_id", "source", "lang", "n_chars", "text"))
    found = document_manifest(copies).collect()
    want = plain_manifest(docs) if docs else Counter()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == want
