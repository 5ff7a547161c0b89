"""Matched demos against a search of all candidates, on made-up scores."""

import random

import pytest

from funnelworks.operators.matching import follow_up_effect, match_follow_ups, nearest_matches
from funnelworks.plans import insights


def test_nearest_match_equals_a_search_of_all_candidates(spark):
    rng = random.Random(4)
    rows = [("a", f"d{i:03}", rng.random() < 0.5, rng.random() < 0.7, rng.choice([0.25, 0.5, rng.random(), rng.random() / 50])) for i in range(300)]
    rows += [("b", "x", True, True, 0.5), ("c", "y", True, True, 0.9), ("c", "z", False, False, 0.0)]
    df = spark.createDataFrame(rows, "resolved_channel string, opportunity_id string, held boolean, followed_up boolean, score double")
    held, want = {(r[0], r[1]): r[2] for r in rows}, set()
    for channel, deal, _, followed_up, score in rows:
        candidates = [(abs(r[4] - score), r[1]) for r in rows if r[0] == channel and not r[3]]
        match = min(candidates)[1] if followed_up and candidates else None
        want.add((channel, deal, match, held.get((channel, match))))
    found = match_follow_ups(df).collect()
    assert {(r.resolved_channel, r.opportunity_id, r.match_id, r.match_held) for r in found} == want and len(found) == len(rows)


def test_a_crowded_score_range_is_read_once(spark, capsys):
    """A frame that runs to the end of its range is read anew for every score in it."""
    df = spark.createDataFrame([("a", "d", False, 0.5)], "resolved_channel string, opportunity_id string, followed_up boolean, score double")
    nearest_matches(df).explain()
    plan = capsys.readouterr().out
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_effect_sets_matches_beside_all_others(spark):
    rows = [("a", True, True, "n", False), ("a", True, True, "n", False), ("a", False, True, "m", True), ("a", False, False, None, None),
            ("a", True, False, None, None)]
    df = spark.createDataFrame(rows, "resolved_channel string, held boolean, followed_up boolean, match_id string, match_held boolean")
    row = follow_up_effect(df).first()
    assert row.effect_pct == pytest.approx(100 / 3) and row.unmatched_difference_pct == pytest.approx(200 / 3 - 50)


def test_reruns_agree(spark, sf001):
    first, second = (sorted(map(str, insights.follow_up_effect_on_shows(spark, sf001).collect())) for _ in range(2))
    assert first and first == second
