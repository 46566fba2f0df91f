"""Tests for the optimizations that keep shuffles by league small and avoid disk spills.

All leagues and players are synthetic.
"""

import re

import pytest
from pyspark.sql import DataFrameWriter

from scorebook.plans import players, steps
from tests.support import (
    append_tables,
    assert_same_rows,
    run_reference_sql,
    get_physical_plan,
)


def append_league(data_dir, league_key) -> str:
    def with_league_key(*rows):
        return [{"league_key": league_key} | row for row in rows]

    player_weeks = [
        {
            "week": week,
            "player_key": f"390.p.{player_id}",
            "player_name": f"Al {player_id}",
        }
        for week in (1, 2)
        for player_id in (2, 1)
    ]
    return append_tables(
        data_dir,
        standings=with_league_key(
            {"team_key": "t1", "owner": "ann"}, {"team_key": "t2", "owner": "bo"}
        ),
        scores=with_league_key(
            {"week": 1, "matchup_pos": 0, "team_1_key": "t1", "team_2_key": "t2"}
        ),
        rosters=with_league_key(*(row | {"manager_key": "t1"} for row in player_weeks)),
        stat_categories=with_league_key({"stat_id": "1", "name": "Sack"}),
        player_weeks=with_league_key(
            *player_weeks, player_weeks[0] | {"pull_id": 2, "stats": [("1", "3")]}
        ),
    )


@pytest.fixture
def league_count(spark):
    """Return a league count above Spark's default scan task count; each league has its own files."""
    return 3 * spark.sparkContext.defaultParallelism


@pytest.fixture
def leagues_dir(league_count, tmp_path):
    for league_id in range(league_count):
        append_league(tmp_path, f"390.l.{league_id}")
    return str(tmp_path)


@pytest.fixture
def saved_tables(monkeypatch):
    """Record every DataFrame written as Parquet or CSV."""
    tables = []

    def record_writes(write):
        def wrapper(self, path):
            tables.append(self._df)
            write(self, path)

        return wrapper

    for file_format in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            record_writes(getattr(DataFrameWriter, file_format)),
        )
    return tables


def test_stats_are_shuffled_as_one_string_next_to_weekly_columns(
    spark, leagues_dir, large_inputs, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    stats_df = players.player_week_stats(spark, leagues_dir)
    node = stats_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    stable_columns = ["league_key", "player_key", "player_name", "stats", "pull_id"]
    assert list(node.schema().fieldNames()) == [
        *stable_columns,
        "points",
        "week",
        "_values",
    ]
    assert_same_rows(stats_df, run_reference_sql("player_week_stats", leagues_dir))


@pytest.fixture
def many_rows(monkeypatch, configure, large_inputs):
    """Make each file exceed the per-task row limit, and disable AQE to expose scan nodes."""
    monkeypatch.setattr("scorebook.operators.league_split.ROWS_PER_SCAN", 1)
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.files.openCostInBytes", "4m")


def get_scan_task_counts(df, column) -> list[int]:
    """Return the task count of each scan that reads `column`."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    matching_scans = (scan for scan in scans if column in scan.schema().fieldNames())
    return [scan.inputRDD().getNumPartitions() for scan in matching_scans]


def test_stats_zero_fill_respects_caller_read_config(
    spark, leagues_dir, league_count, many_rows, configure, tmp_path
):
    expected = run_reference_sql("player_week_stats", leagues_dir)
    # This file is corrupted on purpose.
    (tmp_path / "player_weeks.parquet" / "cut.parquet").write_text("not Parquet at all")
    configure("spark.sql.files.ignoreCorruptFiles", "true")
    stats_df = players.player_week_stats(spark, leagues_dir)
    assert get_scan_task_counts(stats_df, "stats") == [league_count + 1]
    assert_same_rows(stats_df, expected)


def test_stats_scan_tasks_are_sized_by_row_count_for_skewed_leagues(
    spark, leagues_dir, league_count, many_rows, monkeypatch
):
    monkeypatch.setattr("scorebook.operators.league_split.MAX_ROWS_PER_TASK", 10)
    append_league(leagues_dir, "390.l.0")
    stats_df = players.player_week_stats(spark, leagues_dir)
    assert get_scan_task_counts(stats_df, "stats") == [league_count + 1] * 2
    assert_same_rows(stats_df, run_reference_sql("player_week_stats", leagues_dir))


def test_rows_per_scan_task_are_halved_for_sort_based_shuffle(
    spark, league_count, many_rows, monkeypatch, tmp_path
):
    player_weeks = [
        {"week": 1, "player_key": f"390.p.{player_id}"} for player_id in range(100)
    ]
    for league_id in range(league_count):
        league = {"league_key": f"390.l.{league_id}"}
        data_dir = append_tables(
            tmp_path, player_weeks=[league | row for row in player_weeks]
        )
    monkeypatch.setattr("scorebook.operators.league_split.ROWS_PER_TASK", 1)
    monkeypatch.setattr(
        "scorebook.operators.league_split.ROWS_PER_SCAN", 2 * len(player_weeks)
    )
    stats_df = players.player_week_stats(spark, data_dir)
    assert get_scan_task_counts(stats_df, "stats") == [league_count]
    assert_same_rows(stats_df, run_reference_sql("player_week_stats", data_dir))


def test_games_join_reads_only_roster_key_columns(spark, leagues_dir, large_inputs):
    joined_df = steps.rosters_with_games(spark, leagues_dir)
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*manager_key.*)>", get_physical_plan(joined_df)
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "league_key",
        "week",
        "manager_key",
        "player_key",
    ]
    assert_same_rows(joined_df, run_reference_sql("rosters_with_games", leagues_dir))
