"""The skew-safe join returns the rows of the plain join."""

from collections import Counter

import pytest

from funnelworks.operators import joins


@pytest.mark.parametrize("broadcast_rows", [10_000, 0])
def test_equals_plain_join(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    keys = ["hot"] * 60 + ["lonely"] * 30 + [None] * 20 + ["", "a", "a", "b", "c"]
    left = spark.createDataFrame(list(enumerate(keys)), "id long, link string")
    right = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), ("b", 4), ("b", 4), (None, 5), ("z", 6)], "deal string, n long"
    )
    got = joins.skew_safe_left_join(left, right, "link", "deal", hot_share=0.1, min_hot_rows=10)
    plain = left.join(right, left["link"] == right["deal"], "left")
    assert got.columns == plain.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, plain.collect()))


def test_no_hot_keys(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id long, link string")
    right = spark.createDataFrame([("a", 1)], "deal string, n long")
    got = joins.skew_safe_left_join(left, right, "link", "deal")
    assert sorted(map(tuple, got.collect())) == [(1, "a", "a", 1), (2, None, None, None), (3, "b", None, None)]
