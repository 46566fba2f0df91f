"""Tests that table-writing jobs resume and ingest new input without reprocessing or duplicates."""

from datetime import datetime, timezone

import pytest
from scorebook.plans import players, rosters, season, upkeep
from scorebook.sources.schemas import STORED_KEYS
from scorebook.sources.written import read_table
from tests.documents import make_response
from tests.support import (
    append_tables,
    as_tuples,
    assert_same_rows,
    read_latest_rows,
    run_reference_sql,
    written,
)

CUTOFF = datetime(2019, 11, 1, tzinfo=timezone.utc)


def parts_by_table(spark, output_dir):
    tables = {path.name: written(spark, path) for path in output_dir.iterdir()}
    return {name: table.parts for name, table in tables.items() if table.exists}


def test_new_responses_overwrite_league_tables(spark, tmp_path):
    for response_id, team in enumerate(["old", "new"]):
        responses = [make_response(response_id, "teams", [{"team_key": team}])]
        season.league_tables(
            spark, append_tables(tmp_path, api_responses=responses), str(tmp_path)
        )
        assert as_tuples(written(spark, tmp_path / "teams").read(), "team_key") == [
            (team,)
        ]


def test_wide_table_schema_evolves_for_leagues_with_new_stats(spark, tmp_path):
    def ingest_league(league, *stat_names):
        categories = [
            {"league_key": league, "stat_id": name, "name": name} for name in stat_names
        ]
        player_week = {"league_key": league, "week": 1, "player_key": "p"}
        player_week["stats"] = [
            (name, str(value)) for value, name in enumerate(stat_names, 1)
        ]
        data_dir = append_tables(
            tmp_path / league, stat_categories=categories, player_weeks=[player_week]
        )
        return players.all_stats_wide(spark, data_dir, str(tmp_path / "out"))

    ingest_league("390.l.1", "sack")
    ingest_league("399.l.1", "sack", "Yds.")
    for _ in range(2):
        wide_df = ingest_league("399.l.2", "Sack", "Yds.")
        assert_same_rows(
            read_table(spark, str(tmp_path / "out" / "all_stats")), wide_df
        )
        assert wide_df.columns[5:] == ["stat_sack", "stat_yds", "stat_sack_2"]
        assert as_tuples(wide_df, "league_key", *wide_df.columns[5:]) == [
            ("390.l.1", 1, 0, 0),
            ("399.l.1", 1, 2, 0),
            ("399.l.2", 0, 2, 1),
        ]


def test_wide_table_includes_master_stats(spark, data_dir):
    wide_df = players.all_stats_wide(spark, data_dir)
    expected = run_reference_sql("player_week_stats", data_dir)
    stat_names = set(
        run_reference_sql("current_categories", data_dir)["name"].to_pylist()
    ) - {None}
    assert len(wide_df.columns) == 5 + len(stat_names)
    common_columns = [name for name in expected.column_names if name in wide_df.columns]
    assert_same_rows(wide_df.select(common_columns), expected.select(common_columns))


def test_compaction_preserves_latest_rows(spark, odd_dir, tmp_path):
    upkeep.compact_stored_tables(spark, odd_dir, str(tmp_path))
    for name in STORED_KEYS:
        compacted_df = written(spark, tmp_path / f"{name}.parquet").read()
        assert_same_rows(compacted_df, read_latest_rows(odd_dir, name))
    rerun_df = upkeep.compact_stored_tables(spark, str(tmp_path))
    assert set(as_tuples(rerun_df, "repeats", "superseded")) == {(0, 0)}


def test_audit_findings_identify_rows_with_unknown_stats(spark, odd_dir, tmp_path):
    upkeep.stored_table_audit(spark, odd_dir, str(tmp_path))
    unknown_df = (
        written(spark, tmp_path / "findings").read().where("problem = 'unknown_stat'")
    )
    known_keys = set(
        as_tuples(
            run_reference_sql("current_categories", odd_dir), "league_key", "stat_id"
        )
    )
    columns = ("league_key", "stat_id", "week", "player_key", "stat_pos")
    stat_rows = as_tuples(run_reference_sql("named_stat_values", odd_dir), *columns)
    assert as_tuples(unknown_df, *columns) == [
        row for row in stat_rows if row[:2] not in known_keys
    ]


def test_repair_writes_every_current_roster_row(spark, odd_dir, tmp_path):
    key_columns = STORED_KEYS["rosters"]
    report_df = rosters.repair_pro_teams(spark, odd_dir, str(tmp_path))
    changes = as_tuples(report_df, *key_columns, "repaired_team")
    current = as_tuples(
        run_reference_sql("current_rosters", odd_dir), *key_columns, "team_name"
    )
    repaired = as_tuples(
        written(spark, tmp_path / "repaired_rosters").read(), *key_columns, "team_name"
    )
    assert repaired == list({row[:-1]: row for row in current + changes}.values())
