"""Match positions, personal data and secrets against plain regular expressions, on made-up texts."""

import re

import pytest
from pyspark.sql import functions as F

from funnelworks.llm.credentials import find_secrets
from funnelworks.llm.personal_data import find_personal_data
from funnelworks.llm.spans import matches

SCHEMA = "doc_id long, text string, linked int, kind string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, None) for i, t in enumerate(texts)], SCHEMA)


def test_matches(spark):
    texts = ["é ab12 x😀9 77", "", "nothing", None, "5", "12", "k 5 " * 20_000]
    for row in table(spark, texts).select("text", matches(F.col("text"), "[0-9]+").alias("found")).collect():
        want = [(m.start(), m.end(), m.group()) for m in re.finditer("[0-9]+", row.text or "")]
        assert [(m.start, m.end, m.match) for m in row.found] == want


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


#: Plain patterns and checks; the library's own are written to stay linear on long runs.
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}
SECRETS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: True),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m) >= 24),
}


def plain(rules, text, flags=0):
    return [
        (kind, m.start(), m.end()) for kind, (pattern, check) in rules.items()
        for m in re.finditer(pattern, text or "", flags if kind == "assign" else 0)
        if check(m.group()) and (kind != "assign" or len(m.group(2)) >= 6)
    ]


def spans(found):
    return [(s.kind, s.start, s.end) for s in found]


def test_personal_data_equals_plain_patterns(spark):
    # All addresses and numbers are made up for the test.
    texts = [
        "é a@b.c_d@e.fg, x@y@z.com a@b.c._q@d.e .@a.b a@b", "1.2.3.4.5.6.7.8 999999.1.2.3.4 0001.002.3.255 256.1.1.1 1.2.3",
        "4111 1111 1111 1111 and 4111-1111-1111-1112, 41111111111111110 5", "+1 (555) 010-2345. +123 +1-----2 ++44 20 7946 0958)",
        None, "", "a" * 50_000, "1" * 50_000, "+1 " + "(" * 50_000, "a@b.cd " * 5000 + "4111111111111111",
    ]
    for row, found in zip(texts, find_personal_data(table(spark, texts)).orderBy("doc_id").collect()):
        assert spans(found.strong) == plain(PERSONAL, row)


def test_contexts_find_numbers_without_a_format(spark):
    # Made-up numbers; "call me" introduces phone numbers, "order number" does not.
    known = [f"Please call me: +1 555 010 10{i}0" for i in range(6)]
    texts = known + known[:1] * 9 + [
        "Call me at noon or call  me 555-0199 today", "we saw 555-0199 in the list", "Order number 12345678",
        "order number 87654321", "order number 4111 1111 1111 1111",
    ]
    found = find_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    linked = {texts[r.doc_id][s.start:s.end] for r in found for s in r.linked if s.kind == "phone"}
    assert linked == {"555-0199"} and [len(r.linked) for r in found[-5:]] == [1, 1, 0, 0, 0]


def test_secrets_equal_plain_patterns(spark):
    # All credentials are made up for the test.
    texts = [
        "Token: abcdefg, api_key='1234567' apikey=12 secret=token: abcdefgh PASSWORD = \"x.y/z=+\"",
        "AKIA" + "A" * 15 + " AKIA" + "B" * 16 + "cAKIAAKIA" + "9" * 20, "0f" * 11 + " " + "0f" * 30 + "G" + "ab" * 12,
        None, "", "token=abcdef " * 80_000,
    ]
    for row, found in zip(texts, find_secrets(table(spark, texts)).orderBy("doc_id").collect()):
        assert sorted(spans(found.strong)) == sorted(plain(SECRETS, row, re.IGNORECASE | re.ASCII))


@pytest.mark.parametrize("operator", [find_personal_data, find_secrets])
def test_nothing_to_scan(spark, operator):
    assert operator(table(spark, [])).count() == 0
