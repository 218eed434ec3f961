import random
from collections import defaultdict

import pytest
from cupcast.queries import history, scores

OUTCOMES_SCHEMA = "model string, score double, positives bigint, negatives bigint"


def test_approx_distinct_opponents(spark, staged):
    rng = random.Random(6)
    matches = [
        {
            "team1": "Hub",
            "team2": f"T{rng.randrange(15_000)}",
            "venue": rng.choice([None, "", str(n)]),
        }
        for n in range(30_000)
    ]
    matches_by_team = defaultdict(list)
    for match in matches:
        matches_by_team[match["team1"]].append((match["team2"], match["venue"]))
        matches_by_team[match["team2"]].append((match["team1"], match["venue"]))
    invalid_matches = [{"team1": "Hub", "team2": "Hub"}, {"team1": "Hub"}]

    estimates = history.approx_distinct_opponents(
        spark, staged(stg_matches=matches + invalid_matches)
    )
    assert estimates.count() == len(matches_by_team)
    for country, match_count, *approx_counts in estimates.collect():
        exact_counts = [
            len(set(values) - {None}) for values in zip(*matches_by_team[country])
        ]
        assert match_count == len(matches_by_team[country])
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)
