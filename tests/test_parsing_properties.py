"""Property checks of the parsing rules on generated export text."""

import calendar
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from funnelworks.functions.parsing import currency_amount, month_label

MONTHS = list(calendar.month_abbr)[1:]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 99)), min_size=1, max_size=60))
def test_month_labels_round_trip(spark, months):
    labels = [(f"{MONTHS[m]}-{y:02d}",) for m, y in months]
    got = [r[0] for r in spark.createDataFrame(labels, "v string").select(month_label(F.col("v"))).collect()]
    assert got == [date(2000 + y, m + 1, 1) for m, y in months]


def expected_amount(text):
    """The amount rule in plain Python: digits and commas kept, comma is the point."""
    if text is None:
        return None
    kept = "".join(ch for ch in text if ch in "0123456789,")
    if not any(ch.isdigit() for ch in kept) or kept.count(",") > 1:
        return None
    whole, _, frac = kept.partition(",")
    value = Decimal(f"{whole or '0'}.{frac or '0'}").quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return None if value >= Decimal(10) ** 10 else value


# Made-up amount texts: currency marks, tabs, no-break spaces, signs, dots.
AMOUNT_TEXT = st.one_of(
    st.none(),
    st.text(alphabet="0123456789,.- \t US$D", max_size=20),
    st.builds(lambda w, c, p: f"{p}{w:,}".replace(",", " ") + f",{c:02d}",
              st.integers(0, 10**12), st.integers(0, 99), st.sampled_from(["US$\t", "USD ", "", "-"])),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(AMOUNT_TEXT, min_size=1, max_size=200))
def test_currency_amounts_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(currency_amount(F.col("v"))).collect()]
    assert got == [expected_amount(t) for t in texts]
