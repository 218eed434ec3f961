"""Test report queries on small synthetic edge cases against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal
from math import log

import pytest

from cupcast.queries import history, panels, scores
from cupcast.tournament import TARGETS
from tests.comparison import collect_sorted_rows
from tests.datasets import NAN

MONDAY, TUESDAY, FRIDAY = (datetime(2026, 6, day) for day in (1, 2, 5))


@pytest.fixture
def result_of(spark, staged):
    """Run a query on the given tables, with "Old A" as an alias of "A"."""
    aliases = [{"raw_name": "Old A", "canonical_name": "A"}]
    return lambda query, **tables: collect_sorted_rows(
        query(spark, staged(country_name_map=aliases, **tables))
    )


def make_match(team1, score1, score2, team2, **extra_fields) -> dict:
    return {
        "team1": team1,
        "score1": score1,
        "score2": score2,
        "team2": team2,
        **extra_fields,
    }


def score(
    team, probability: float, scored_at=FRIDAY, year=2026, version="form_v2"
) -> dict:
    run_metadata = {"model_version": version, "year": year, "scored_at": scored_at}
    return {**run_metadata, "team": team, **dict.fromkeys(TARGETS, probability)}


def make_outcomes(*rows: tuple) -> list[dict]:
    return [
        {
            "row_no": row_no,
            "version": year,
            "team": team,
            **dict.fromkeys(TARGETS, label),
        }
        for row_no, (year, team, label) in enumerate(rows)
    ]


def test_knockout_winners(result_of):
    matches = [
        make_match(
            "Old A", 0, 1, "B", year=1, stage="Final", notes="Old A win 4-3 pens"
        ),
        make_match(
            "Old A", 1, 1, "B", year=2, stage="Final", notes="AET, Old A win 10-9 pens!"
        ),
        make_match("Old A", 1, 1, "B", year=3, stage="Final", notes="A win 4-3 pens"),
        make_match(
            "A",
            1,
            1,
            "B",
            year=4,
            stage="Final",
            notes="A win 4-3 pens; B win 4-3 pens",
        ),
        make_match(
            "C.",
            0,
            0,
            "B",
            year=5,
            stage="Final",
            notes="Cx win 4-3 pens; B win 5-4 pens",
        ),
        make_match("A", 0, 0, "B", year=6, stage="Final", notes="b win 4-3 pens"),
        make_match("A", 2, 0, "B", stage="GROUP stage"),
        make_match("A", 2, 0, "B"),
        make_match("A", 2, None, "B", stage="Final"),
        make_match("A", 2, 0, "Old A", stage="Final"),
    ]
    assert result_of(history.knockout_winners, stg_matches=matches) == [
        (1, "Final", "A", "B", "B", "score"),
        (2, "Final", "A", "B", "A", "penalties"),
        (3, "Final", "A", "B", None, "unknown"),
        (4, "Final", "A", "B", None, "unknown"),
        (5, "Final", "C.", "B", "B", "penalties"),
        (6, "Final", "A", "B", None, "unknown"),
    ]


def test_four_year_form_uses_1461_day_lookback(result_of):
    matches = [
        make_match("Old A", 3, 1, "B", date="2014-06-14"),
        *[make_match("C", 2, 2, "A", date="2018-06-14")] * 2,
        make_match("A", 0, 9, "B", date="2018-06-15"),
        make_match("A", 7, 0, "B", date="2018-6-1"),
    ]
    assert result_of(history.four_year_form, stg_matches=matches) == [
        ("A", date(2014, 6, 14), 0, 0, 0, 0, 0),
        ("A", date(2018, 6, 14), 1, 0, 0, 3, 1),
        ("A", date(2018, 6, 15), 0, 2, 0, 4, 4),
        ("B", date(2014, 6, 14), 0, 0, 0, 0, 0),
        ("B", date(2018, 6, 15), 0, 0, 0, 0, 0),
        ("C", date(2018, 6, 14), 0, 0, 0, 0, 0),
    ]


def test_home_advantage(result_of):
    entrants = [
        {"team": "Old A", "confederation": name} for name in ("north", "South", None)
    ]
    matches = [
        make_match("A", 2, 0, "B", country="Old A"),
        make_match("B", 1, 1, "A", country="A"),
        make_match("A", 0, 3, "B", country="C"),
        make_match("A", 4, 1, "B"),
    ]
    assert result_of(
        history.home_advantage, stg_matches=matches, stg_field=entrants
    ) == [
        ("South", "home", 2, 1, 1, 3, 1, 0.5),
        ("South", "neutral", 1, 0, 0, 0, 3, 0),
        ("South", "unknown", 1, 1, 0, 4, 1, 1),
        (None, "away", 2, 0, 1, 1, 3, 0),
        (None, "neutral", 1, 1, 0, 3, 0, 1),
        (None, "unknown", 1, 0, 0, 1, 4, 0),
    ]


def test_fixture_preview(result_of):
    fixtures = [
        {"stage": "Group", "team1": "B", "team2": "Old A", "date": "2026-06-11"},
        *[{"stage": "Final", "team1": "Winner 1", "date": "TBD"}] * 2,
    ]
    matches = [
        *[make_match("A", 1, 0, "B", year=2022)] * 2,
        make_match("B", 2, 0, "Old A", year=2018),
        make_match("B", 0, 0, "A", year=2025),
        make_match("B", 5, 0, "A", year=2026),
        make_match("B", 5, 0, "A"),
    ]
    score_rows = [
        score("A", 0.01),
        score("Old A", 0.03125),
        score(None, 0.9),
        score("B", 0.5, MONDAY),
    ]
    score_rows.append(score("B", 0.7, version="form_v1"))
    tables = {
        "stg_fixtures": fixtures,
        "stg_matches": matches,
        "model_scores": score_rows,
    }
    assert result_of(scores.fixture_preview, **tables) == [
        *[("Final", None, "Winner 1", None, None, None, 0, 0, 0)] * 2,
        ("Group", date(2026, 6, 11), "B", "A", None, Decimal("0.0312"), 4, 1, 2),
    ]


def test_group_outlook(result_of):
    teams_by_group = {
        "1": ["A", "Old A", "a", "B", "C"],
        "2": ["C", None],
        "3": [None],
        None: ["A"],
    }
    entrants = [
        {"group_name": group, "team": t}
        for group, teams in teams_by_group.items()
        for t in teams
    ]
    score_rows = [
        score("a", 0.5),
        score("A", 0.25),
        score("Old A", 0.5),
        score("B", 0.125),
    ]
    score_rows.append(score("C", 0.9, MONDAY))
    assert result_of(
        scores.group_outlook, stg_field=entrants, model_scores=score_rows
    ) == [
        ("1", 4, 3, 1.125, "A", 0.5),
        ("2", 1, 0, 0, None, None),
    ]


def test_possession_gauge(result_of):
    entrants = [{"team": "A", "confederation": c} for c in ("South", "North")] + [
        {"team": "B"}
    ]
    possession_pcts = [
        ("A", 40.005),
        ("Old A", 50),
        ("A", 50),
        ("A", 999.995),
        ("B", NAN),
        ("Unknown", 9),
    ]
    teams = [{"team_country": team, "possession": pct} for team, pct in possession_pcts]
    teams.append({"team_country": "B", "possession": 70, "shots": 2**31})
    expected_mean = pytest.approx((40.01 + 50 + 50) / 3)
    assert result_of(panels.possession_gauge, stg_field=entrants, stg_teams=teams) == [
        ("all", None, 2, expected_mean),
        ("confederation", "North", 1, expected_mean),
        ("confederation", None, 1, None),
    ]


def test_score_log_loss_weights_editions_equally(result_of):
    outcomes = make_outcomes(
        (2018, "A", 1), (2022, "Old A", 1), (2022, "B", None), (2022, None, 1)
    )
    score_rows = [
        score("A", 0.5, year=2018),
        score("A", 0.9, MONDAY, 2018),
        score("A", 0.1),
    ]
    score_rows += [score(team, 1.0, year=2022) for team in ("A", "A", "B", None)]
    log_loss = (log(2) - log(1e-15) / 3) / 2
    brier_score = (0.25 + 1 / 3) / 2
    assert result_of(
        scores.score_log_loss, stg_train=outcomes, model_scores=score_rows
    ) == [
        ("form_v2", target, 2, pytest.approx(log_loss), pytest.approx(brier_score))
        for target in sorted(TARGETS)
    ]


def test_score_calibration_assigns_probability_one_to_last_bin(result_of):
    outcomes = make_outcomes(
        (2022, "A", 1), (2022, "A", 2), (2022, "B", 1), (2022, "C", None)
    )
    predictions = [("A", 1.0), ("B", 0.9), ("B", 0.1), ("C", 0.0999)]
    score_rows = [
        score(team, probability, year=2022) for team, probability in predictions
    ]
    expected_bins = [
        (0, 1, 0, 0.0999, 0),
        (1, 1, 1, 0.1, 1),
        (9, 3, 2, pytest.approx(2.9 / 3), 2 / 3),
    ]
    assert result_of(
        scores.score_calibration, stg_train=outcomes, model_scores=score_rows
    ) == [
        ("form_v2", target, *bin_stats)
        for target in sorted(TARGETS)
        for bin_stats in expected_bins
    ]


def test_forecast_movement_skips_runs_where_country_is_missing(result_of):
    score_rows = [
        score("A", 0.09375, MONDAY),
        score("B", 0.5, TUESDAY),
        score(None, 0.5, TUESDAY),
    ]
    score_rows += [
        score("Old A", 0.03125),
        score("A", 0.01),
        score("A", 1.0, year=2022),
    ]
    assert result_of(scores.forecast_movement, model_scores=score_rows) == [
        ("form_v2", 2022, "A", FRIDAY, 1, None, None),
        ("form_v2", 2026, "A", MONDAY, Decimal("0.0938"), None, None),
        ("form_v2", 2026, "A", FRIDAY, Decimal("0.0312"), MONDAY, Decimal("-0.0626")),
        ("form_v2", 2026, "B", TUESDAY, Decimal("0.5"), None, None),
    ]
