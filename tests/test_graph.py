"""Lead groups through shared deals and accounts against a union-find.

The ids of the first test are made up for it.
"""

from funnelworks.operators.graph import lead_account_components
from funnelworks.sources.schemas import LEADS, OPPORTUNITIES


def lead(lid, opp):
    return (lid,) + (None,) * 17 + (opp,)


def opp(oid, account):
    return (oid,) + (None,) * 11 + (account,)


def union_find(lead_rows, opp_rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    for lid, o in lead_rows:
        if lid:
            find(("0", lid))
            if o:
                union(("0", lid), ("1", o))
    for o, a in opp_rows:
        if o and a:
            union(("1", o), ("2", a))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        leads = sorted(n[1] for n in members if n[0] == "0")
        for lid in leads:
            out[lid] = (leads[0], len(leads), sum(n[0] == "1" for n in members), sum(n[0] == "2" for n in members))
    return out


def test_components(spark):
    lead_rows = [("L1", "O1"), ("L2", "O1"), ("L3", "O2"), ("L4", "O3"), ("L5", ""), ("L5", None), ("", "O9"),
                 (None, "O1"), ("L6", "O4"), ("L7", "O5"), ("L3", "O2")]
    opp_rows = [("O1", "A1"), ("O2", "A1"), ("O3", "A2"), ("O4", ""), ("O5", "A3"), ("O6", "A3"), ("O7", "A2")]
    leads = spark.createDataFrame([lead(*r) for r in lead_rows], LEADS)
    opps = spark.createDataFrame([opp(*r) for r in opp_rows], OPPORTUNITIES)
    got = {r.lead_id: (r.component_id, r.component_leads, r.component_opportunities, r.component_accounts)
           for r in lead_account_components(leads, opps).collect()}
    assert got == union_find(lead_rows, opp_rows)
    assert got["L2"] == ("L1", 3, 2, 1)


def test_components_on_real_tables(spark, data_root):
    import os

    from funnelworks.sources.tables import read_raw

    for scale in ("sf0.001", "odd"):
        leads = read_raw(spark, os.path.join(data_root, scale), "leads")
        opps = read_raw(spark, os.path.join(data_root, scale), "opportunities")
        lead_rows = [(r[0], r[1]) for r in leads.select("lead_id", "converted_opportunity_id").collect()]
        opp_rows = [(r[0], r[1]) for r in opps.select("opportunity_id", "account_id").collect()]
        got = {r.lead_id: (r.component_id, r.component_leads, r.component_opportunities, r.component_accounts)
               for r in lead_account_components(leads, opps).collect()}
        assert got == union_find(lead_rows, opp_rows), scale
