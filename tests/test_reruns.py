"""A rerun costs what has changed. The single responses here are made up for the tests."""

import os
import random
from pathlib import Path

import pytest
from scorebook.plans import season
from tests.documents import make_response
from tests.support import (
    append_tables,
    as_tuples,
    written,
)


def make_teams_response(response_id, league_key, name, resource="teams"):
    return make_response(
        response_id, resource, [{"team_key": "t", "name": name}], league_key=league_key
    )


def entry(number):
    return dict(
        entry_id=number,
        account_id=number,
        year=2019,
        gameid="390",
        leagueid=str(number),
    )


def corrupt_response_files(data_dir):
    """Zero out existing response files, preserving size and mtime so only a read detects it."""
    for path in Path(data_dir).glob("api_responses.parquet/*.parquet"):
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def list_data_files(directory):
    return {
        path
        for extension in ("parquet", "csv")
        for path in directory.rglob(f"*.{extension}")
    }


@pytest.fixture
def parsed(monkeypatch):
    """Record the response IDs passed to the parser, one list per pull."""
    recorded, decode = [], season.decode_responses

    def spy_decode(df, *resources):
        recorded.append(
            [response_id for (response_id,) in as_tuples(df, "response_id")]
        )
        return decode(df, *resources)

    monkeypatch.setattr(season, "decode_responses", spy_decode)
    return recorded


def test_rerun_reads_only_new_files_and_rewrites_only_affected_leagues(
    spark, tmp_path, parsed
):
    data_dir = tmp_path / "in put"
    out_dir = tmp_path / "out"
    first_batch = [
        make_teams_response(1, "380.l.1", "Same"),
        make_teams_response(2, "380.l.2", "Old"),
    ]
    season.league_tables(
        spark, append_tables(data_dir, api_responses=first_batch), str(out_dir)
    )
    files_before = list_data_files(out_dir / "teams")

    corrupt_response_files(data_dir)
    second_batch = [
        make_teams_response(3, "380.l.2", "Renamed"),
        make_response(4, "teams", status=999),
    ]
    summary_df = season.league_tables(
        spark, append_tables(data_dir, api_responses=second_batch), str(out_dir)
    )
    season.league_tables(spark, str(data_dir), str(out_dir))

    assert parsed == [[1, 2], [3, 4]]
    counts = as_tuples(
        summary_df.where("table_name = 'teams'"), "league_key", "row_count"
    )
    assert counts == [("380.l.1", 1), ("380.l.2", 1), ("390.l.1", 0)]
    assert as_tuples(written(spark, out_dir / "teams").read(), "team_name") == [
        ("Renamed",),
        ("Same",),
    ]
    added_df = spark.read.parquet(
        *map(str, list_data_files(out_dir / "teams") ^ files_before)
    )
    assert set(as_tuples(added_df, "league_key")) == {("380.l.2",)}


def test_rewritten_input_triggers_full_refresh(spark, tmp_path):
    shared_responses = [
        make_teams_response(1, "371.l.1", "Same"),
        make_teams_response(2, "380.l.1", "Old"),
    ]
    first_batch = [
        make_teams_response(3, "359.l.1", "Gone"),
        make_teams_response(6, "399.l.1", "") | {"body": "<garbled"},
    ]
    second_batch = [
        make_teams_response(4, "380.l.1", "Renamed"),
        make_teams_response(5, "390.l.1", "New"),
        make_teams_response(6, "399.l.1", "Restored"),
    ]
    for directory, responses in (("first", first_batch), ("second", second_batch)):
        data_dir = append_tables(
            tmp_path / directory, api_responses=shared_responses + responses
        )
        season.league_tables(spark, data_dir, str(tmp_path / "out"))

    assert written(spark, tmp_path / "out" / "quarantine").read().isEmpty()
    teams_df = written(spark, tmp_path / "out" / "teams").read()
    assert as_tuples(teams_df, "league_key", "team_name") == [
        ("371.l.1", "Same"),
        ("380.l.1", "Renamed"),
        ("390.l.1", "New"),
        ("399.l.1", "Restored"),
    ]


def test_rerun_syncs_leagues_with_registry(spark, tmp_path):
    responses = [
        make_teams_response(n, f"390.l.{n}", "Team", "standings") for n in (1, 2, 3)
    ]
    responses_path = f"{append_tables(tmp_path / 'saved', api_responses=responses)}/api_responses.parquet"
    out_dir = tmp_path / "out"
    for league_ids in ([1, 2], [2, 3]):
        data_dir = append_tables(
            tmp_path / str(league_ids[0]), league_registry=map(entry, league_ids)
        )
        runs_df = season.weekly_rerun(spark, data_dir, str(out_dir), responses_path)
        master_df = written(spark, out_dir / "master").read()
        assert as_tuples(master_df, "league_key") == [
            (f"390.l.{n}",) for n in league_ids
        ]
    rebuilt = set(as_tuples(runs_df, "run", "league_key"))
    assert rebuilt == {(1, "390.l.1"), (1, "390.l.2"), (2, "390.l.3")}


def test_rerun_exports_only_leagues_with_new_responses(spark, tmp_path):
    responses = [
        make_teams_response(n, f"390.l.{n}", "Team", "standings") for n in (1, 2)
    ]
    data_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    append_tables(data_dir, league_registry=map(entry, (1, 2)), api_responses=responses)
    season.season_end_to_end(spark, str(data_dir), str(out_dir))
    unchanged_csv, changed_csv = (
        out_dir / "master_csv" / f"league=390.l.{n}.csv" for n in (1, 2)
    )
    unchanged_csv.write_text("a run that opened this file would replace it")

    teams = [{"team_key": "t"}, {"team_key": "joined later"}]
    append_tables(
        data_dir,
        api_responses=[make_response(3, "standings", teams, league_key="390.l.2")],
    )
    season.season_end_to_end(spark, str(data_dir), str(out_dir))
    assert (
        unchanged_csv.read_text().startswith("a run")
        and "joined later" in changed_csv.read_text()
    )

    season.season_end_to_end(spark, str(data_dir), str(out_dir), max_week=3)
    assert unchanged_csv.read_text().startswith("bye_week,")
