"""Positions of pattern matches in texts, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _sums(values: Column, last: Callable[[Column], Column]) -> Column:
    """[0, first, first + second, ...]; one item more than ``values``."""
    return F.aggregate(
        values, F.array(F.lit(0).cast("long")),
        lambda done, x: F.array_append(done, F.element_at(done, -1) + last(x)),
    )


def running_sums(values: Column) -> Column:
    """Sum of an array's items up to each item.

    An array that grows item by item is copied at every step, so the items
    are summed in blocks of about the square root of their number.
    """
    def in_blocks(items: Column) -> Column:
        block = F.greatest(F.ceil(F.sqrt(F.size(items))), F.lit(1)).cast("int")
        starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), block)
        blocks = F.transform(starts, lambda s: _sums(F.slice(items, s, block), lambda x: x))
        return with_value(blocks, lambda sums: F.flatten(F.zip_with(
            sums, F.slice(_sums(sums, lambda b: F.element_at(b, -1)), F.lit(1), F.size(sums)),
            lambda inside, before: F.transform(F.slice(inside, F.lit(2), F.size(inside)), lambda x: x + before),
        )))

    return with_value(values, in_blocks)


def matches(text: Column, pattern: str, value_group: int = 0) -> Column:
    """Leftmost non-overlapping matches: an array of (start, end, gap, match, value).

    Positions count code points, ``end`` is exclusive.  ``gap`` is the text
    between the match before and this one, ``value`` the text of a group.
    Texts without a match, and NULL, give an empty array.
    """
    regex = F.lit(pattern)
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, regex, 0).alias("match"),
        F.regexp_extract_all(text, regex, value_group).alias("value"),
    )
    # The text after the last match comes as a gap without a match.
    ended = F.filter(found, lambda m: m["match"].isNotNull())

    def placed(items: Column) -> Column:
        ends = running_sums(F.transform(items, lambda m: (F.length(m["gap"]) + F.length(m["match"])).cast("long")))
        return F.zip_with(items, ends, lambda m, end: F.struct(
            (end - F.length(m["match"])).alias("start"), end.alias("end"),
            m["gap"].alias("gap"), m["match"].alias("match"), m["value"].alias("value"),
        ))

    none = F.array().cast("array<struct<start:bigint,end:bigint,gap:string,match:string,value:string>>")
    return F.when(F.regexp_like(text, regex), with_value(ended, placed)).otherwise(none)
