"""Tests for playoff odds, season replays and points imputation against reference calculations."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

import pytest

from scorebook.models import playoffs
from scorebook.plans import matchups, players
from scorebook.sources.store import LeagueStore
from tests.support import (
    append_tables,
    as_dicts,
    as_tuples,
    assert_same_rows,
    run_reference_sql,
    written,
)

PLAYER_WEEK_KEY = ("league_key", "week", "player_key")


def game(week, teams, score_1=None, score_2=None, **overrides):
    team_fields = dict(
        team_1_key=teams[0], team_1_act=score_1, team_2_key=teams[1], team_2_act=score_2
    )
    return (
        {"league_key": "l", "week": week, "matchup_pos": ord(teams[0])}
        | team_fields
        | overrides
    )


def test_playoff_odds_match_exhaustive_enumeration(spark, tmp_path):
    scores = [
        game(1, "ab", "0.1", "0.3", winner_key="b"),
        game(1, "cd", "0.2", "0.2", is_tied="1"),
        game(2, "ac", "0.2", "0.4", winner_key="a"),
        game(2, "bd", "0", "0.1", winner_key="d"),
        game(3, "ad", "9", "1", winner_key="a"),
        game(3, "bc"),
        game(4, "ab"),
        game(4, "cz"),
        game(5, "cd", is_playoffs="1"),
    ]
    past_scores = {"a": "0.1 0.2", "b": "0.3 0", "c": "0.2 0.4", "d": "0.2 0.1"}
    past_scores = {
        team: list(map(Decimal, points.split())) for team, points in past_scores.items()
    }
    rankings = []
    for outcome in product(*(past_scores[team] for team in "adbcab")):
        wins = {"a": 1, "b": 1, "c": 0.5, "d": 1.5}
        points = {team: sum(team_scores) for team, team_scores in past_scores.items()}
        for i, team in enumerate("adbcab"):
            wins[team] += (outcome[i] > outcome[i ^ 1]) + (
                outcome[i] == outcome[i ^ 1]
            ) / 2
            points[team] += outcome[i]
        rankings.append(
            sorted(wins, key=lambda team: (-wins[team], -points[team], team))
        )

    actual = as_dicts(
        matchups.playoff_odds(spark, append_tables(tmp_path, scores=scores), 2, 2)
    )
    assert as_tuples(actual, "team_key", "wins", "games_left") == [
        ("a", 1, 2),
        ("b", 1, 2),
        ("c", 0.5, 1),
        ("d", 1.5, 1),
    ]
    for row, (column, top_n) in product(
        actual, [("playoff_odds", 2), ("first_place_odds", 1)]
    ):
        exact_odds = sum(
            row["team_key"] in ranking[:top_n] for ranking in rankings
        ) / len(rankings)
        assert row[column] == pytest.approx(exact_odds, abs=0.02)


def test_playoff_odds_sum_to_available_spots_and_are_deterministic(
    spark, data_dir, small_batches
):
    odds_pdf = matchups.playoff_odds(spark, data_dir).toPandas()
    for _, league_pdf in odds_pdf.groupby("league_key"):
        assert league_pdf.playoff_odds.sum() == pytest.approx(min(4, len(league_pdf)))
        assert league_pdf.first_place_odds.sum() == pytest.approx(1)
    rerun_df = playoffs.playoff_odds(LeagueStore(spark, data_dir).scores.repartition(5))
    assert_same_rows(rerun_df, odds_pdf.to_dict("records"), tolerance=0)


@pytest.mark.parametrize("rates", [{}, {"Receptions": 0}])
def test_replay_without_extra_points_leaves_standings_unchanged(spark, odd_dir, rates):
    actual = as_dicts(matchups.scoring_change_replay(spark, odd_dir, rates))
    assert actual and not any(row["changed_games"] for row in actual)
    for column in ("wins", "points_for", "rank"):
        assert all(row[column] == row[f"new_{column}"] for row in actual)


def test_missing_points_are_imputed_from_consensus_stats_and_scoring_rules(
    spark, data_dir, tmp_path
):
    reported = {
        row[:3]: row[3] and float(row[3])
        for row in as_tuples(
            run_reference_sql("current_player_weeks", data_dir),
            *PLAYER_WEEK_KEY,
            "points",
        )
    }
    stat_lines = defaultdict(list)
    for row in as_dicts(run_reference_sql("consensus_stat_lines", data_dir)):
        stat_lines[row["week"], row["player_key"]].append(
            (row["stat_id"], row["value"])
        )
    rules = defaultdict(dict)
    for row in as_dicts(players.learn_scoring_rules(spark, data_dir)):
        rules[row["league_key"]][row["stat_id"]] = row["weight"]

    expected = []
    for key in {
        *reported,
        *as_tuples(run_reference_sql("current_rosters", data_dir), *PLAYER_WEEK_KEY),
    }:
        if reported.get(key) is None:
            weights = rules[key[0]]
            terms = [
                value * weights[stat]
                for stat, value in stat_lines[key[1:]]
                if stat in weights
            ]
            reason = "bad_points" if key in reported else "no_row"
            estimate = sum(terms) if terms else None
            imputation = {
                "reason": reason,
                "stats_used": len(terms),
                "estimate": estimate,
            }
            expected.append(dict(zip(PLAYER_WEEK_KEY, key)) | imputation)
    assert {row["reason"] for row in expected} == {"bad_points", "no_row"}
    assert_same_rows(
        players.repair_missing_points(spark, data_dir, str(tmp_path)), expected, 1e-6
    )

    reported_df = (
        written(spark, tmp_path / "repaired_points").read().where("NOT is_estimate")
    )
    valid_points = [
        (*key, points) for key, points in reported.items() if points is not None
    ]
    assert Counter(as_tuples(reported_df, *PLAYER_WEEK_KEY, "points")) == Counter(
        valid_points
    )
