"""Test the master table and its invariants on a league with hand-computed results."""

import csv
from dataclasses import replace

import pytest
from scorebook.operators.master import LeagueTables, build_master
from scorebook.plans import draft, matchups, players
from scorebook.sources.store import LeagueStore
from tests.support import append_tables, as_tuples

COMPARED_COLUMNS = (
    "player_key week player_name owner points total_weeks_owned game_reference actual_points"
    " owner_opponent game_result pick drafted_by"
).split()


def table(columns, *rows):
    return [
        {"league_key": "390.l.1", **dict(zip(columns.split(), row))} for row in rows
    ]


def key(player_id):
    return f"390.p.{player_id}"


@pytest.fixture(scope="module")
def league_dir(tmp_path_factory):
    names = {1: "Al", 2: "Bo", 3: "Cy", 4: "Cy", 5: "Ed"}
    lineups = {1: [1, 2, 3, 4], 2: [2, 1, 3, 5]}
    points = {1: ["20", "5"], 2: ["10", "12"], 3: ["7", "12"], 4: ["8", "-"], 5: ["3"]}
    stats = [("16", "250"), ("33", "2"), ("34", "-"), ("99", "1")]
    return append_tables(
        tmp_path_factory.mktemp("league"),
        standings=table(
            "team_key owner",
            ("t1", "ann"),
            ("t2", "bob"),
            ("t3", "sam"),
            ("t4", "sam"),
            ("t5", "ida"),
        ),
        scores=table(
            "week matchup_pos team_1_key team_1_act team_2_key team_2_act winner_key",
            (1, 0, "t1", "20", "t2", "10", "t1"),
            (1, 1, "t3", "7", "t4", "8", "t4"),
            (2, 0, "t1", "12", "t3", "12", None),
        ),
        rosters=table(
            "week manager_key player_key player_name",
            *(
                (week, f"t{team}", key(player_id), names[player_id])
                for week, player_ids in lineups.items()
                for team, player_id in enumerate(player_ids, 1)
            ),
        ),
        player_weeks=table(
            "player_key player_name week points stats",
            *(
                (key(player_id), names[player_id], week, value, stats)
                for player_id, weekly_points in points.items()
                for week, value in enumerate(weekly_points, 1)
            ),
        ),
        draft_results=table(
            "pick round team_key player_key",
            (1, "1", "t1", key(1)),
            (2, "1", "t2", key(2)),
            (9, "9", "t3", key(3)),
            (10, "10", "t4", key(4)),
        ),
        stat_categories=table(
            "stat_id name", ("16", "Passing Yards"), ("33", "Sack"), ("34", "Sack")
        ),
    )


def test_duplicate_stat_name_uses_last_value_even_if_non_numeric(spark, league_dir):
    df = players.player_week_stats(
        spark, league_dir, ["Sack", "Passing Yards", "Not kept"]
    )
    assert df.columns[5:] == ["stat_sack", "stat_passing_yards", "stat_not_kept"]
    assert set(as_tuples(df, *df.columns[5:])) == {(0, 250, 0)}


def test_teams_missing_from_the_standings_have_no_games(spark, league_dir):
    tables = LeagueTables.from_store(LeagueStore(spark, league_dir))
    master_df = build_master(
        replace(tables, standings=tables.standings.where("team_key != 't1'"))
    )
    first_game_df = master_df.where("week = 1 AND team_key IN ('t1', 't2')")
    assert as_tuples(
        first_game_df, "team_key", "game_reference", "game_result", "owner_opponent"
    ) == [
        ("t1", None, "L", None),
        ("t2", 0, "L", None),
    ]


@pytest.mark.parametrize(
    "job, order",
    [
        (draft.points_by_draft_slot, ["league_key", "round", "pick", "week"]),
        (matchups.team_games, ["league_key", "game_reference", "side"]),
    ],
)
def test_reports_are_sorted(spark, data_dir, job, order):
    sort_keys = [
        [row[column] for column in order] for row in job(spark, data_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def read_csv_files(directory):
    return {
        path.relative_to(directory): path.read_bytes()
        for path in directory.rglob("*.csv")
    }
