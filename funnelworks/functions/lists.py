"""Reading list-as-text columns such as "['Toast', 'Clover']".

A text reads as a list when it is '[' then zero or more comma-separated
elements then ']', white space allowed around them.  An element is a single-
or double-quoted string, in which a backslash escapes the next character, or
the bare word None.  Parsing is done with Java regular expressions inside the
JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One list element: a quoted string with backslash escapes, or None.  The
# possessive quantifiers never step back, so texts of any length are read
# without deep recursion.
ELEMENT = r"""'(?:[^'\\]++|\\[\s\S])*+'|"(?:[^"\\]++|\\[\s\S])*+"|None"""
# A whole list: brackets around zero or more comma-separated elements.
LIST = rf"""^\s*\[\s*(?:(?:{ELEMENT})(?:\s*,\s*(?:{ELEMENT}))*+)?\s*\]\s*$"""


def reads_as_list(text: Column) -> Column:
    """True when the text is a well-formed list literal; NULL text gives false."""
    return F.coalesce(text.rlike(LIST), F.lit(False))


def list_tokens(text: Column) -> Column:
    """Array of raw element tokens (quotes included), or NULL when not a list."""
    return F.when(reads_as_list(text), F.regexp_extract_all(text, F.lit(f"({ELEMENT})"), 1))


def token_value(token: Column) -> Column:
    """Text of one element token: quotes removed, escapes resolved; None -> NULL."""
    body = token.substr(F.lit(2), F.length(token) - F.lit(2))
    unescaped = F.regexp_replace(body, r"\\([\s\S])", "$1")
    return F.when(token != F.lit("None"), unescaped)


def normalized(value: Column) -> Column:
    """Value trimmed of Unicode white space and lower-cased."""
    return F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))
