"""List-as-text parsing: well-formed lists, escapes, None and malformed text.

The list texts of the first test are made up for it.
"""

from pyspark.sql import functions as F

from funnelworks.functions import lists
from funnelworks.operators.lists import lead_list_values


def test_list_elements(spark):
    rows = [
        ("L1", "['Toast', 'Clover']", "[]", '["Pizza" , \'Wings\']'),
        ("L2", "[None]", "[ 'a\\'b' ]", "not a list"),
        ("L3", "['x', None, ' Pad ']", None, "['unclosed'"),
        ("L1", "['Toast']", "['Bar\"s']", "[,]"),
    ]
    df = spark.createDataFrame(
        rows, "lead_id string, marketplaces_used string, online_ordering_used string, cuisine_types string"
    )
    got = sorted(
        (r.lead_id, r.list_name, r.position, r.value)
        for r in lead_list_values(df).collect()
    )
    assert got == sorted([
        ("L1", "marketplaces_used", 1, "Toast"),
        ("L1", "marketplaces_used", 2, "Clover"),
        ("L1", "cuisine_types", 1, "Pizza"),
        ("L1", "cuisine_types", 2, "Wings"),
        ("L2", "marketplaces_used", 1, None),
        ("L2", "online_ordering_used", 1, "a'b"),
        ("L3", "marketplaces_used", 1, "x"),
        ("L3", "marketplaces_used", 2, None),
        ("L3", "marketplaces_used", 3, " Pad "),
        ("L1", "marketplaces_used", 1, "Toast"),
        ("L1", "online_ordering_used", 1, 'Bar"s'),
    ])


def parse_list(text):
    """The list grammar in plain Python: [ elements ] with quoted strings or None."""
    if text is None:
        return None
    i, n = 0, len(text)

    def ws(i):
        while i < n and text[i] in " \t\n\r\f\v":
            i += 1
        return i

    i = ws(i)
    if i >= n or text[i] != "[":
        return None
    i = ws(i + 1)
    out = []
    if i < n and text[i] == "]":
        return out if ws(i + 1) == n else None
    while True:
        if text.startswith("None", i):
            out.append(None)
            i += 4
        elif i < n and text[i] in "'\"":
            q, j, buf = text[i], i + 1, []
            while j < n and text[j] != q:
                if text[j] == "\\" and j + 1 < n:
                    j += 1
                buf.append(text[j])
                j += 1
            if j >= n:
                return None
            out.append("".join(buf))
            i = j + 1
        else:
            return None
        i = ws(i)
        if i < n and text[i] == ",":
            i = ws(i + 1)
            continue
        if i < n and text[i] == "]":
            return out if ws(i + 1) == n else None
        return None


def test_list_values_on_real_tables(spark, data_root):
    import os

    from funnelworks.operators.cleaning import clean_leads
    from funnelworks.operators.lists import LIST_COLUMNS
    from funnelworks.sources.tables import read_raw

    for scale in ("sf0.001", "odd"):
        leads = clean_leads(read_raw(spark, os.path.join(data_root, scale), "leads"))
        expected = []
        for row in leads.select("lead_id", *LIST_COLUMNS).collect():
            for column in LIST_COLUMNS:
                for pos, value in enumerate(parse_list(row[column]) or [], start=1):
                    expected.append((row.lead_id, column, pos, value))
        got = [tuple(r) for r in lead_list_values(leads).collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr), scale


def test_very_long_lists_and_values(spark):
    many = "[" + ", ".join(["'x'"] * 20_000) + "]"
    long_value = "['" + "a\\'" * 100_000 + "']"
    df = spark.createDataFrame([(many,), (long_value,), (many[:-1],)], "t string")
    tokens = [r[0] for r in df.select(lists.list_tokens(df.t)).collect()]
    assert [None if t is None else (len(t), len(t[0])) for t in tokens] == [(20_000, 3), (1, 300_002), None]
