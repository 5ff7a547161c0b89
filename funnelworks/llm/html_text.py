"""Main text of web pages by two-pass block rules.

A page is cut into blocks at its block-level tags.  Parts marked as
navigation, notice, advert, form or comments are left out.  The first pass
decides the clear blocks: one that is mostly links is boilerplate, one with
enough words and enough function words among them is text.  The second pass
gives every undecided block, mostly short ones such as headings, the label of
its nearest decided neighbour.  Inside the page's article links are part of
the text, but for lists of links before or after it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.frames import slices
from funnelworks.llm.quality import FUNCTION_WORDS

#: Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search "
    "section select summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements whose content is never running text of the page.
SIDE_TAGS = frozenset("aside button dialog fieldset footer form head header menu nav search select".split())
#: Class, id or role words of parts that are not the article.
SIDE_WORDS = frozenset(
    "ad ads advert alert advertisement advertising banner breadcrumb breadcrumbs byline comment comments consent cookie "
    "cookies copyright disqus footer form header login masthead menu modal nav navbar navigation newsletter notice "
    "pagination pager popup promo promoted promotion related replies respond share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: Names of a column at the side, on pages that have their article elsewhere.
SIDE_COLUMNS = (frozenset("left right".split()), frozenset("col column rail".split()))
#: Words after which a side word tells something about the page or its topic, not about the part.
TOPIC_WORDS = frozenset("has no with category tag".split())
COMMENT_WORDS = frozenset("comment comments reply replies".split())
ARTICLE_TAGS = frozenset({"article", "main"})
#: An article inside one of these is not the page's own.
ASIDE_TAGS = ("aside", "dialog", "footer", "menu", "search")
#: Elements without content, which cannot hold a part of the page.
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Comments, elements with raw content, other tags, and a tag cut off at the end of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:script|style|noscript|template|textarea|iframe|svg|object)\b[^>]*+(?<!/)>.*?(?:</(?:script|style|noscript|template|textarea|iframe|svg|object)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[!?/a-zA-Z][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
LISTS, CELLS, ROW_GROUPS = ("ul", "ol", "menu", "dir"), ("td", "th"), ("tbody", "thead", "tfoot")
#: Elements that an end tag or an implied end inside them does not reach beyond.
SCOPES = ("table", "caption", "button", *CELLS)
#: Elements whose end tag may be left out: what the start of each ends, and within which element.
SIBLINGS = {
    "li": (("li",), (*LISTS, *SCOPES)),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl", *SCOPES))),
    **dict.fromkeys(("option", "optgroup"), (("option",), ("select", "datalist"))),
    **dict.fromkeys(CELLS, (CELLS, ("table",))),
    "tr": (("tr", "caption", *CELLS), ("table",)),
    **dict.fromkeys(ROW_GROUPS, (("tr", "caption", *CELLS, *ROW_GROUPS), ("table",))),
}
LETTERS = re.compile(r"[^\W\d_]+")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

MAX_LINK_SHARE = 0.33
#: Blocks of links at an article's border that make a list of links.
LINK_LIST = 2
MIN_WORDS = 12
MIN_FUNCTION_SHARE = 0.1


@dataclass
class Block:
    side: bool
    article: bool
    heading: bool = False
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.pieces).split())

    @property
    def linked(self) -> bool:
        return self.link_chars > MAX_LINK_SHARE * len(self.text)


def _labels(attributes: str) -> list[list[str]]:
    """The words of each class, id and role name; numbers are left out."""
    names = " ".join("".join(m) for m in LABELS.findall(attributes)).lower().split()
    return [[w for w in re.split(r"[_-]+", name) if w and not w.isdigit()] for name in names]


def _side_part(tag: str, attributes: str, has_article: bool) -> bool:
    if tag in SIDE_TAGS:
        return True
    if not attributes or tag in VOID_TAGS or tag in ("html", "body"):
        return False
    for words in _labels(attributes):
        # Page builders call every part, the article too, some kind of widget.
        if words and words[-1] in SIDE_WORDS and (len(words) == 1 or words[-1] != "widget"):
            if TOPIC_WORDS.isdisjoint(words[:-1]):
                return True
        if has_article and all(side.intersection(words) for side in SIDE_COLUMNS):
            return True
    return False


def _outline(marks: list[re.Match], length: int) -> tuple[list[int], set[int]]:
    """Where each element ends, and which elements are or hold the page's article.

    Elements are named by the place of their start tag in ``marks``; they end
    at their end tag, or where HTML implies it: at the next sibling, or at the
    end of the parent.
    """
    ends = [len(marks)] * len(marks)
    stack: list[tuple[str, int]] = []
    opened: dict[str, list[int]] = defaultdict(list)  # depths in the stack at which a tag is open
    articles: list[int] = []

    def nearest(tags: tuple[str, ...], within: tuple[str, ...]) -> int | None:
        border = max((opened[t][-1] for t in within if opened[t]), default=-1)
        return min((opened[t][-1] for t in tags if opened[t] and opened[t][-1] > border), default=None)

    def end(depth: int | None, at: int) -> None:
        while depth is not None and len(stack) > depth:
            tag, start = stack.pop()
            ends[start] = min(ends[start], at)
            if opened[tag] and opened[tag][-1] == len(stack):
                opened[tag].pop()

    for k, m in enumerate(marks):
        tag = (m["tag"] or "").lower()
        if not tag or tag == "html" or tag in VOID_TAGS and tag != "hr":
            continue
        if tag == "body":
            end(0, k)
        elif m["close"]:
            if tag not in BLOCK_TAGS or tag == "form":
                # These may end across the borders of other elements, which stay open.
                if opened[tag]:
                    ends[stack[opened[tag].pop()][1]] = k
            elif tag in SIBLINGS:
                end(nearest((tag,), SIBLINGS[tag][1]), k)
            else:
                end(nearest((tag,), () if tag == "table" else ("table",) if tag == "caption" else SCOPES), k)
        else:
            if tag in BLOCK_TAGS:
                end(nearest(("p",), SCOPES), k)
            if tag in SIBLINGS:
                end(nearest(*SIBLINGS[tag]), k)
            if tag in ARTICLE_TAGS and not any(opened[t] for t in ASIDE_TAGS):
                if not any(COMMENT_WORDS.intersection(words) for words in _labels(m["attributes"])):
                    articles.append(k)
            if tag != "hr":
                opened[tag].append(len(stack))
                stack.append((tag, k))

    size = lambda k: (marks[ends[k]].start() if ends[k] < len(marks) else length) - marks[k].start()
    own = [max(found, key=size) for t in ARTICLE_TAGS if (found := [k for k in articles if marks[k]["tag"].lower() == t])]
    return ends, {k for a in own for k in range(a + 1) if ends[k] > a}


def blocks_of(html: str) -> list[Block]:
    """The non-empty blocks of a page, in order."""
    blocks, at, links = [Block(False, False)], 0, 0
    marks = list(MARKUP.finditer(html))
    ends, holders = _outline(marks, len(html))
    side_tag, side_end, articles = "", 0, 0

    def add(piece: str) -> None:
        piece = unescape(piece)
        blocks[-1].pieces.append(piece)
        if links:
            blocks[-1].link_chars += len(piece.strip())

    for k, m in enumerate(marks):
        if m.start() > at:
            add(html[at : m.start()])
        at = m.end()
        if m["tag"] is None:
            continue
        tag, closes = m["tag"].lower(), bool(m["close"])
        if tag in ARTICLE_TAGS:
            # An article that begins inside an unclosed side part ends that part, unless it is a comment.
            articles = max(0, articles + (-1 if closes else 1))
            if not closes and side_tag in ("head", "header", "nav"):
                side_end = 0
        if k >= side_end:
            side_tag, side_end = "", 0
        if not closes and not side_end and _side_part(tag, m["attributes"], bool(holders)):
            if not (tag == "header" and articles) and (k not in holders or tag in ("head", "header", "nav")):
                side_tag, side_end = tag, ends[k]
        if tag == "a":
            links = 0 if closes else 1
        elif tag == "br":
            add("\n")
        if tag in BLOCK_TAGS or bool(side_end) != blocks[-1].side:
            blocks.append(Block(bool(side_end), bool(articles), tag in HEADINGS and not closes))
            links = links if tag == "a" else 0
    if at < len(html):
        add(html[at:])
    return [b for b in blocks if b.text]


def link_lists(blocks: list[Block]) -> set[int]:
    """Blocks of the article that belong to a list of links before or after it.

    A heading keeps the list after it, such as one of sources, unless it names
    a side part itself.
    """
    inside = [i for i, b in enumerate(blocks) if b.article]
    found: set[int] = set()
    for order in (inside, inside[::-1]):
        run = list(takewhile(lambda i: blocks[i].linked and not blocks[i].heading, order))
        before = order[len(run)] if order is not inside and len(run) < len(order) else None
        named = before is not None and blocks[before].heading
        aside = named and not SIDE_WORDS.isdisjoint(w.lower() for w in LETTERS.findall(blocks[before].text))
        if len(run) >= LINK_LIST and (aside or not named):
            found.update(run, [before] if aside else [])
    return found


def first_labels(blocks: list[Block]) -> list[bool | None]:
    """True for text, False for boilerplate, None where the block alone does not tell."""
    lists = link_lists(blocks)

    def label(i: int, block: Block) -> bool | None:
        if block.linked:
            return block.article and i not in lists
        if i in lists:
            return False
        words = LETTERS.findall(block.text)
        if len(words) < MIN_WORDS:
            return None
        if block.article or sum(w.lower() in FUNCTION_WORDS for w in words) >= MIN_FUNCTION_SHARE * len(words):
            return True
        return None

    return [label(i, b) for i, b in enumerate(blocks)]


def second_labels(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Undecided blocks take the label of the nearest decided one; the following one if both are as near.

    Neighbours on the same side of an article's border are preferred, and
    headings pass over boilerplate made of links.  A page without any decided
    block keeps all it has.
    """
    n = range(len(blocks))

    def nearest(order: range, inside: bool, heading: bool) -> list[tuple[int, bool] | None]:
        found, last = [None] * len(blocks), None
        for i in order:
            if labels[i] is not None and blocks[i].article == inside and not (heading and blocks[i].linked and not labels[i]):
                last = (i, labels[i])
            found[i] = last
        return found

    near = {(s, h): (nearest(n, s, h), nearest(n[::-1], s, h)) for s in (False, True) for h in (False, True)}
    result = []
    for i, block in enumerate(blocks):
        label = labels[i]
        for side in (block.article, not block.article):
            if label is None:
                before, after = (found[i] for found in near[side, block.heading])
                closest = [x for x in (after, before) if x]
                label = min(closest, key=lambda x: abs(x[0] - i))[1] if closest else None
            if label is None and block.article:
                label = True
        result.append(label is not False)
    return result


def main_text(html: str) -> str:
    """The article's blocks, white space collapsed, joined by an empty line."""
    blocks = [b for b in blocks_of(html) if not b.side]
    keep = second_labels(blocks, first_labels(blocks))
    return "\n\n".join(b.text for b, kept in zip(blocks, keep) if kept)


def extract_text(pages: DataFrame, html_column: str = "html", id_columns: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Main text of each page: the id columns and ``text``, empty where a page has none.

    A NULL page counts as an empty one.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = pa.array([main_text(h) for h in part.column("html").to_pylist()], pa.string())
            ids = [part.column(f"id_{i}") for i in range(len(id_columns))]
            yield pa.RecordBatch.from_arrays([*ids, texts], [*(f"id_{i}" for i in range(len(ids))), "text"])

    source = pages.select(
        *(pages[c].alias(f"id_{i}") for i, c in enumerate(id_columns)),
        F.coalesce(pages[html_column], F.lit("")).alias("html"),
    )
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    return source.mapInArrow(extract, f"{schema}, text string").toDF(*id_columns, "text")
