"""Test behaviour common to all jobs and the CLI that runs them."""

from pathlib import Path

import pytest

from scorebook import cli
from scorebook.jobs import all_jobs
from scorebook.streaming.runner import TriggerConfig
from tests.documents import player, make_response
from tests.support import (
    append_tables,
    as_dicts,
    assert_same_rows,
    run_reference_sql,
    written,
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return append_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", all_jobs())
def test_empty_input_returns_no_rows(job_result, empty_dir, name):
    assert job_result(name, empty_dir).num_rows == 0


def test_cli_passes_options_to_job(spark, odd_dir, tmp_path):
    cli.main(
        [
            "resolve_league_keys",
            odd_dir,
            "--years",
            "2019",
            "--save",
            str(tmp_path / "keys"),
        ]
    )
    all_years = as_dicts(run_reference_sql("resolve_league_keys", odd_dir))
    expected = [row for row in all_years if row["year"] == 2019]
    assert_same_rows(spark.read.parquet(str(tmp_path / "keys")), expected)


def test_results_are_printed_unless_saved(spark, odd_dir, capsys):
    cli.main(["draft_grade_outcomes", odd_dir])
    assert "playoff_rate" in capsys.readouterr().out


def test_cli_parses_streaming_trigger_options():
    command = [
        "stream_live_scoreboard",
        "in",
        "--poll-every",
        "1 hour",
        "--state-partitions",
        "9",
    ]
    assert cli.parse_arguments(command)["pace"] == TriggerConfig(
        poll_every="1 hour", state_partitions=9
    )


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_master_refresh", "master"),
        ("player_seasons", None),
        ("find_game_ids", None),
    ],
)
def test_season_years_maps_new_game_id_to_year(spark, tmp_path, name, table):
    league = {"league_key": "7.l.1"}
    data_dir = append_tables(
        tmp_path / "in",
        league_registry=[
            dict(entry_id=1, account_id=1, year=2040, gameid="7", leagueid="1")
        ],
        rosters=[league | {"week": 1, "manager_key": "a", "player_key": "7.p.1"}],
        api_responses=[
            make_response(1, "game", [{"game_id": "7", "season": "2040"}]),
            make_response(2, "teams", [{"team_key": "a"}], **league),
            make_response(
                3, "roster", [player("7.p.1")], week=1, team_key="a", **league
            ),
        ],
    )
    output_kwargs = {"out_dir": str(tmp_path)} if table else {}
    results = [
        all_jobs()[name](spark, data_dir, season_years={"7": "2040"}, **output_kwargs)
    ]
    results += [written(spark, tmp_path / table).read()] if table else []
    rows = [row for result in results for row in as_dicts(result)]
    actual = {row.get("league_year", row.get("recoded")) for row in rows}
    assert actual - {None} in ({"2040"}, {True})


@pytest.mark.parametrize(
    "name, folders_left",
    [
        ("resume_requests", 0),
        ("validate_responses", 0),
        ("waiver_recommendations", 1),
        ("league_networks", 2),
    ],
)
def test_retains_only_scratch_dirs_read_by_result(
    spark, odd_dir, tmp_path, name, folders_left
):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(scratch_dir.glob("scorebook/*"))
    all_jobs()[name](spark, odd_dir, *([] if folders_left else [str(tmp_path)]))
    assert len(set(scratch_dir.glob("scorebook/*")) - dirs_before) == folders_left
