"""Exact and near duplicates and repeated passages against plain-Python versions."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from funnelworks.llm.exact_dedup import exact_duplicates, quotient_filters, repeated_fingerprints
from funnelworks.llm.repeats import remove_repeats
from funnelworks.llm.simhash import near_duplicates

# Made-up texts; extra columns carry names that the results also use.
SCHEMA = "doc_id long, text string, keep_id string, fingerprint string, kept int"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgé ñ", k=rng.randint(2, 9))).strip() or "x" for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "a", None, 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = words(1, 300)
    near = [base + " " + w for w in ("one", "two", "three")]
    passage = words(2, 60)
    rows = [base, base, *near, None, "", " \t\n", "short", "short", passage + words(3, 40), words(4, 50) + passage,
            words(5, 10) + passage[17:] + "end", "-" * 900, "ab" * 150, words(6, 20_000)]
    return list(enumerate(rows)) + [(None, base), (None, None)]


def test_exact_duplicates(spark, texts):
    got = {(r.doc_id, r.text_sha256): r for r in exact_duplicates(table(spark, texts)).collect()}
    plain = [(i, t or "") for i, t in texts]
    for i, t in plain:
        same = [j for j, u in plain if u == t]
        keep = max((j for j in same if j is not None), default=None)
        r = got[i, hashlib.sha256(t.encode()).hexdigest()]
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(same), i == keep)


@pytest.mark.parametrize("bits", [0, 3])
def test_quotient_filters_merge_without_loss(spark, bits):
    values = [5, 5, -7, 2**62, -(2**63), 0, 0, 0, -1]
    numbers = spark.createDataFrame([(v,) for v in values], "f long").repartition(4)
    got = {tuple(r) for r in repeated_fingerprints(quotient_filters(numbers, bits), bits).collect()}
    assert got == {(5, 2), (0, 3)}


def simhash(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    parts = re.findall("[^\x20\x09-\x0d]+", lower)
    shingles = [" ".join(parts[i : i + 3]) for i in range(len(parts) - 2)] if len(parts) > 2 else [" ".join(parts)] * bool(parts)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, texts):
    ids = [(i, t) for i, t in texts if i is not None]
    codes = {i: simhash(t or "") for i, t in ids}
    group = {i: i for i in codes}
    for _ in codes:  # spread the smallest id until nothing changes
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= 2:
                    group[a] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(table(spark, ids)).collect()}
    assert got == {i: (codes[i], group[i]) for i in codes}


def test_long_chains_of_fingerprints_form_one_group(spark):
    from funnelworks.llm.simhash import near_links
    from funnelworks.operators.graph import connected_components

    chain = [0]
    for bit in range(0, 60, 2):
        chain.append(chain[-1] | 3 << bit)  # two more bits each
    codes = spark.createDataFrame([(c,) for c in chain], "fingerprint long")
    labels = connected_components(near_links(codes, 2)).collect()
    assert {r.node for r in labels} == set(chain) and {r.label for r in labels} == {0}


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_near_links_equal_a_comparison_of_all_pairs(spark, max_bits):
    from funnelworks.llm.simhash import near_links, signed

    rng = random.Random(max_bits)
    codes = {0, 2**64 - 1}
    for _ in range(25):  # codes in tight groups, with their bits anywhere
        centre = rng.getrandbits(64)
        codes |= {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 3))}) for _ in range(8)}
    want = {(signed(a), signed(b)) for a in codes for b in codes if a != b and (a ^ b).bit_count() <= max_bits}
    table = spark.createDataFrame([(signed(c),) for c in codes], "fingerprint long")
    found = [tuple(r) for r in near_links(table, max_bits).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_looked_up_fingerprints_are_never_broadcast(spark, capsys):
    from funnelworks.llm.simhash import near_links

    near_links(spark.createDataFrame([(1,), (3,)], "fingerprint long"), 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_are_never_broadcast_to_the_documents(spark, texts, capsys):
    near_duplicates(table(spark, texts[:4])).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_remove_repeats(spark, texts):
    length = 200
    raw = [(i, (t or "").encode()) for i, t in texts if i is not None]
    seen = {}
    for i, b in raw:
        for p in range(len(b) - length + 1):
            seen[b[p : p + length]] = seen.get(b[p : p + length], 0) + 1
    for r in remove_repeats(table(spark, [x for x in texts if x[0] is not None]), length).collect():
        b = dict(raw)[r.doc_id]
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - length + 1):
            if seen[b[p : p + length]] > 1:
                gone[p : p + length] = True
        assert r.n_bytes == len(b)
        assert bytes(r.kept) == np.frombuffer(b, np.uint8)[~gone].tobytes()
        assert [x for s, e in zip(r.begins, r.ends) for x in range(s, e)] == list(np.flatnonzero(gone))


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, remove_repeats])
def test_empty_table(spark, operator):
    assert operator(table(spark, [])).count() == 0
