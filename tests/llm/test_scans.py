"""Licences, test passages, secrets and page texts on small made-up rows."""

import html
import random
import re
import textwrap

import pytest

from funnelworks.llm.credentials import find_secrets
from funnelworks.llm.decontamination import find_contamination
from funnelworks.llm.html_text import extract_text, main_text
from funnelworks.llm.licences import LICENCES, known_licences, scan_licences

SCHEMA = "doc_id long, text string, licences int, items string, spans string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, None, None) for i, t in enumerate(texts)], SCHEMA)


def test_licences(spark):
    mit = next(t for name, t in LICENCES if name == "MIT" and len(t) > 200)
    changed = "Copyright (c) 2001 Some Body\n\n" + mit.upper().replace('"', "").replace("\n", "  \n ")
    texts = [changed, "Some text.\nReleased under the MIT Licence!\nMore.", "a mit license", None, "", "word " * 50_000]
    got = [(r.licences, r.whole_text) for r in scan_licences(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == [(["MIT"], True), (["MIT"], False), ([], False), ([], False), ([], False), ([], False)]


def test_licences_with_other_line_breaks(spark):
    known = [(name, text) for name, text in LICENCES if len(text) > 200]
    wraps = [lambda t: " ".join(t.split()), lambda t: "\n".join(t.split()), lambda t: textwrap.fill(" ".join(t.split()), 72)]
    texts = ["Copyright (c) 2001-2004 J. Body, Inc. and others\nAll rights reserved.\n\n" + wrap(t) for _, t in known for wrap in wraps]
    got = [(r.licences, r.whole_text) for r in scan_licences(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == [([name], True) for name, _ in known for _ in wraps]


def test_copyright_statements_end_before_notices(spark):
    notice = "Released under the MIT License."
    texts = [f"Copyright 2024 Jane. {notice}", f"(c) 2024 Jane Doe, Inc. {notice}", f"© 2024 J. Doe {notice}", f"Copyright holders: {notice}"]
    assert [r.licences for r in scan_licences(table(spark, texts)).orderBy("doc_id").collect()] == [["MIT"]] * 3 + [[]]


def test_licences_of_several_paragraphs(spark):
    text = {name: t for name, t in LICENCES if len(t) > 200}
    mit = "Copyright (c) 2024 Jane Doe\n\n" + text["MIT"]
    bsd = text["BSD-3-Clause"].replace("the copyright holder nor", "Example Ltd. nor").replace("1. ", "* ")
    gpl = next(r.text for r in known_licences(table(spark, [])).where("licence = 'GPL-3.0-only'").collect() if "How to Apply" in r.text)
    texts = [
        "MIT License\n\n" + mit, "The MIT License (MIT) " + " ".join(mit.split()),
        f"About this tool.\n\n{mit}\n\nThird parties\n\n{text['ISC']}\nThe end.", "BSD 3-Clause License\n\n" + bsd,
        gpl, "Some program\n" + gpl[: gpl.index("How to Apply")].replace("\n\n", "\n"), mit.replace("sell copies", "sell no copies"),
    ]
    got = [(r.licences, r.whole_text) for r in scan_licences(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == [(["MIT"], True), (["MIT"], True), (["ISC", "MIT"], False), (["BSD-3-Clause"], True),
                   (["GPL-3.0-only"], True), (["GPL-3.0-only"], False), ([], False)]


def test_licences_equal_a_plain_scan(spark):
    """Texts built from known licences and filler, compared with a search of levelled words."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("bcdfgkmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 4)))
    sentence = lambda size: " ".join(word() for _ in range(size))
    known = [(f"L{i}", f"{sentence(rng.choice([5, 12]))}.\n\n{sentence(30)}") for i in range(6)] + [(f"N{i}", sentence(4)) for i in range(4)]
    level = lambda text: " ".join(re.findall("[a-z]+", text.lower()))

    def written(text):
        """The same words with other letter case, punctuation and line breaks."""
        return "".join(rng.choice([w, w.upper(), w.title()]) + rng.choice([" ", "  ", ", ", "\n", " -- "]) for w in level(text).split())

    texts = []
    for _ in range(60):
        parts = [rng.choice([sentence(8), written(rng.choice(known[:6])[1]), rng.choice(known)[1], rng.choice(known)[1][:-3]]) for _ in range(3)]
        texts.append(rng.choice(["\n", "\n\n", "\r\n \r\n"]).join(parts[: rng.randrange(1, 4)]))

    def plain(text):
        lines = {level(line) for line in text.splitlines()} | {level(text)}
        return sorted(name for name, licence in known if level(licence) in lines or (
            len(level(licence)) >= 100 and f" {level(licence)} " in f" {level(text)} "))

    found = scan_licences(table(spark, texts), spark.createDataFrame(known, "licence string, text string")).orderBy("doc_id").collect()
    assert [r.licences for r in found] == [plain(t) for t in texts]
    assert [r.whole_text for r in found] == [level(t) in {level(k) for _, k in known} for t in texts]


def test_contamination(spark):
    passage = "One two three, four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(1, passage), (2, "Short phrase"), (3, None), (None, "!!")], "item_id int, text string")
    texts = [
        "before " + passage.upper().replace(",", " -- ") + " after",
        "one two three four five six seven eight nine",
        "a short phrase and a short, phrase",
        "one two three four and five six seven eight nine ten",
        None, "", "ten " * 30_000 + passage,
    ]
    found = find_contamination(table(spark, texts), items, window=10).orderBy("doc_id").collect()
    assert [r.n_hit for r in found] == [11, 0, 4, 0, 0, 0, 11]
    assert [r["items"] for r in found] == [["1"], [], ["2"], [], [], [], ["1"]]
    assert (found[0].begins, found[0].ends) == ([1], [12])
    assert found[3].near_items == ["1"]  # one word more in between


def test_near_match_at_the_start_of_a_document(spark):
    items = spark.createDataFrame([("a", "red green blue")], "item_id string, text string")
    docs = table(spark, ["nothing", "red blue green red green"]).coalesce(1)  # the rarest word stands too far left
    found = find_contamination(docs, items).orderBy("doc_id").collect()
    assert [r.near_items for r in found] == [[], ["a"]]


def test_items_in_several_passes_add_up(spark):
    items = spark.createDataFrame([("a", "red green blue"), ("b", "green blue sky"), ("c", "no match here")], "item_id string, text string")
    docs = table(spark, ["the red green blue sky", "nothing"])
    once = find_contamination(docs, items).orderBy("doc_id").collect()
    assert find_contamination(docs, items, block_bytes=1).orderBy("doc_id").collect() == once
    assert (once[0].n_hit, once[0]["items"]) == (4, ["a", "b"])


def plain_contamination(text, items, window, tolerance):
    """(n_words, n_hit, items, near_items) by comparing every phrase with every place of a text."""
    words_in = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, exact, near = words_in(text), set(), set(), set()
    for name, item in items:
        own = words_in(item)
        for start in range(max(1, len(own) - window + 1) if own else 0):
            phrase = own[start : start + window]
            for begin in range(-tolerance, len(words) + tolerance):
                if words[max(begin, 0) : begin + len(phrase)] == phrase and begin >= 0:
                    hit.update(range(begin, begin + len(phrase)))
                    exact.add(str(name or ""))
                around = lambda i: words[max(0, begin + i - tolerance) : max(0, begin + i + tolerance + 1)]
                if all(word in around(i) for i, word in enumerate(phrase)):
                    near.add(str(name or ""))
    return len(words), len(hit), sorted(exact), sorted(near)


@pytest.mark.parametrize("window, tolerance, block_bytes", [(4, 1, 1 << 20), (3, 2, 60), (5, 0, 1 << 20)])
def test_contamination_equals_plain_search(spark, window, tolerance, block_bytes):
    rng = random.Random(window)
    text = lambda size: "".join(rng.choice(["a", "B", "b", "c", "é", "d9", "e"]) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(size))
    items = [(rng.choice([None, *range(1, 12)]), rng.choice([None, "", "!", text(2), text(5), text(9)])) for _ in range(40)]
    texts = [None, "", " ?", *(text(rng.randrange(40)) for _ in range(80)), text(2000)]
    found = find_contamination(
        table(spark, texts), spark.createDataFrame(items, "item_id int, text string"), window, tolerance, block_bytes=block_bytes
    ).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"], r.near_items) for r in found] == [plain_contamination(t, items, window, tolerance) for t in texts]
    assert all(sum(r.ends) - sum(r.begins) == r.n_hit for r in found)


def test_contamination_without_items_or_documents(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    found = find_contamination(table(spark, ["some words", None]), none).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"], r.near_items) for r in found] == [(2, 0, [], []), (0, 0, [], [])]
    assert find_contamination(table(spark, []), none).count() == 0


def spans(found):
    return [(s.kind, s.start, s.end) for s in found]


def test_secrets(spark):
    # All credentials are made up for the test.
    key, word = "AKIA" + "Q7" * 8, "wJalrXUtnFEMI/K7MDENG/bPxRfiCYzzEXAMPLE9"
    far = " filler" * 200
    texts = [
        f"é {key} then {word} at https://storage.example.com/x",
        f"{word} at https://storage.example.com/x",  # no identifier in scope
        f"{key}{far} {word}",
        "PassWord: 'hunter22' token=abc secret=token: abcdefgh",
        "f" * 24 + " " + "e" * 23, None, "", "api_key=abcdef " * 3000,
    ]
    found = find_secrets(table(spark, texts)).orderBy("doc_id").collect()
    end = 2 + len(key)
    at = end + len(" then ")
    url = at + len(word) + len(" at ")
    assert spans(found[0].strong) == [("access", 2, end)]
    assert spans(found[0].linked) == [("word", at, at + len(word)), ("endpoint", url, len(texts[0]))]
    assert found[1].strong == found[1].linked == [] and found[2].linked == []
    assert spans(found[3].strong) == [("assign", 0, 19)]
    assert spans(found[4].strong) == [("hex", 0, 24)]
    assert found[5].strong == found[6].strong == []
    assert len(found[7].strong) == 3000


ARTICLE = "The crew of the ship was on its way to the island, and nobody had told them that it was gone."
PAGE = f"""<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies &amp; more.</div><h1>The  ship</h1><p>{ARTICLE}<br>Next&nbsp;line<p>Short &lt;end&gt;.
<script>var t = "</p>";</script><form><p>{ARTICLE}</form><div id=comments><p>{ARTICLE}</div>
<footer>&copy; example</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == f"The ship\n\n{ARTICLE} Next line\n\nShort <end>."
    assert main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("plain a < b text") == "plain a < b text"


@pytest.mark.parametrize("page", [
    "<table><tr><td class=nav>Home<td>{}</table>", "<table><tr class=nav><th>Home<tr><td>{}</table>",
    "<ul><li class=ad>Buy<li>{}</ul>", "<ul><li class=ad>Buy</ul>{}", "<dl><dt class=ad>Buy<dd>{}</dl>",
    "<ul><li class=ad>Buy<ul><li>more</ul>this</ul>{}", "<select><option class=ad>Buy</select>{}",
])
def test_side_parts_without_end_tag_end_where_html_says(page):
    assert main_text(page.format(ARTICLE)) == ARTICLE


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar"><article>{}</article></div>', '<article class="post category-social">{}</article>',
    '<div class="elementor-widget elementor-widget-theme-post-content">{}</div>',
    '<form class="page-sidebar"><nav>Home</nav><main class="social">{}</main></form>',
    '<article>{0}</article><div id="comments"><article class="comment-body">{0} {0}</article></div>',
    '<div class="cookie-notice">{0}</div><div id="sidebar-1">{0}</div><p>{0}',
])
def test_side_words_do_not_drop_the_article(page):
    assert main_text(page.format(ARTICLE)) == ARTICLE


@pytest.mark.parametrize("body, kept", [
    (f'<main><h1>The ship</h1><p>By <a>Jane Doe of the Island Post</a></p><p>{ARTICLE}</main>',
     f"The ship\n\nBy Jane Doe of the Island Post\n\n{ARTICLE}"),
    (f"<article><h1>The ship</h1><p><a>{ARTICLE}</a></p></article>", f"The ship\n\n{ARTICLE}"),
    (f"<article><p>{ARTICLE}</p><h2>Sources</h2><ul><li><a>Island Post</a><li><a>Harbour log</a></ul></article>",
     f"{ARTICLE}\n\nSources\n\nIsland Post\n\nHarbour log"),
    (f"<article><p><a>Home</a><p><a>News</a><h1>The ship</h1><p>{ARTICLE}</p><h2>Related news</h2><p><a>A</a><p><a>B</a></article>",
     f"The ship\n\n{ARTICLE}"),
    (f'<div class="alert">We and our partners use cookies to make the site work, and to show you adverts that you like.</div><p>{ARTICLE}',
     ARTICLE),
    (f'<div class="left-col">{ARTICLE} Sign up for our letter.</div><article>{ARTICLE}</article>', ARTICLE),
    (f'<div class="left-col">{ARTICLE}</div>', ARTICLE),
    (f"<p><a>Some link</a><h2>The ship</h2><ul><li><a>Other</a></ul><p>{ARTICLE}", f"The ship\n\n{ARTICLE}"),
])
def test_links_and_notices(body, kept):
    assert main_text(body) == kept


def test_pages_give_back_the_article_they_were_built_from():
    rng = random.Random(3)
    side = ["<nav><a href='/'>Home</a> <a href='/n'>News</a></nav>", "<aside><p>{}</p></aside>", "<script>if (a < b) {{ }}</script>",
            "<div class='ad'><p>{}</p></div>", "<!-- <p>{}</p> -->", "<form><input><p>{}</p></form>", "<style>p > a {{ }}</style>"]
    for _ in range(200):
        blocks, body = [], []
        for _ in range(rng.randrange(1, 8)):
            text = " ".join(rng.sample(ARTICLE.split(), 15)) + rng.choice([" & so on.", " < 5 or > 7.", " “é”.", "."])
            blocks.append(text)
            marked = re.sub(" ", lambda _: rng.choice([" ", "\n  ", "&nbsp;", "<br>", " <b></b>"]), html.escape(text))
            body += [f"<p>{marked}" + rng.choice(["", "</p>"]), *(s.format(ARTICLE) for s in rng.sample(side, rng.randrange(3)))]
        page = f"<html><body><header>Site</header><article>{''.join(body)}</article><footer>{ARTICLE}</footer></body></html>"
        assert main_text(page) == "\n\n".join(blocks)


def test_extract_text_keeps_every_page(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (1, "u", None, "x"), (None, None, "<p" + "a" * 100_000, None)],
                                  "page_id int, url string, html string, text string")
    got = extract_text(pages)
    assert got.columns == ["page_id", "url", "text"] and sorted(len(r.text) for r in got.collect()) == [0, 0, len(main_text(PAGE))]


@pytest.mark.parametrize("operator", [scan_licences, find_secrets])
def test_empty_table(spark, operator):
    assert operator(table(spark, [])).count() == 0
