"""Test shuffles, broadcasts and writes as job inputs scale. All league data is synthetic."""

import csv
import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from scorebook.functions.stat_lists import pack_stats, unpack_stats
from scorebook.jobs import all_jobs
from scorebook.sources.store import LeagueStore
from tests.documents import make_response
from tests.support import (
    NOON,
    append_tables,
    as_tuples,
    assert_same_rows,
    run_reference_sql,
    get_physical_plan,
)

JOBS = all_jobs()
LEAGUES = ("380.l.1", "390.l.1")
STAT_LISTS = [
    [("1", "250"), ("2", "0.5")],
    [("1", "-0"), ("2", "10000000.05")],
    [("1,2", "3"), ("", ",")],
    [(None, "1"), ("2", None), None],
    [("", "")],
    [],
    None,
]


def repeat_for_leagues(*rows):
    return [{"league_key": league} | row for league in LEAGUES for row in rows]


@pytest.fixture(scope="module")
def pulls_dir(tmp_path_factory):
    players = [
        {
            "week": 1,
            "player_key": f"p{index}",
            "player_name": "Al",
            "points": "1",
            "stats": stats,
        }
        for index, stats in enumerate(STAT_LISTS)
    ]
    duplicate = players[0] | {
        "league_key": "390.l.1",
        "pulled_at": NOON + timedelta(days=60),
    }
    players_xml = "".join(
        f"<player><player_key>{key}</player_key></player>" for key in ("p1", "new")
    )
    body = f"<fantasy_content><league><players>{players_xml}</players></league></fantasy_content>"
    response = make_response(1, "teams", body=body) | {
        "resource": "players",
        "league_key": "390.l.1",
    }
    response |= {"week": 1, "fetched_at": NOON + timedelta(days=1)}
    return append_tables(
        tmp_path_factory.mktemp("pulls"),
        league_registry=[
            dict(entry_id=1, account_id=1, year=2019, gameid="390", leagueid="1")
        ],
        api_responses=[response, response, response | {"response_id": 2}],
        standings=repeat_for_leagues({"team_key": "t1", "owner": "ann"}),
        scores=repeat_for_leagues(
            {"week": 1, "matchup_pos": 0, "team_1_key": "t1", "team_2_key": "t2"}
        ),
        rosters=repeat_for_leagues(
            *(player | {"manager_key": "t1"} for player in players)
        ),
        draft_results=repeat_for_leagues(
            {"pick": 1, "round": "1", "team_key": "t1", "player_key": "p0"}
        ),
        stat_categories=repeat_for_leagues(
            {"stat_id": "1", "name": "Sack"}, {"stat_id": "2", "name": "Safety"}
        ),
        player_weeks=repeat_for_leagues(*players)
        + [duplicate | {"pull_id": pull_id} for pull_id in range(2, 28)],
    )


@pytest.fixture
def writes(monkeypatch, large_inputs):
    """Record the physical plan of each Parquet write and return a lookup by path substring."""
    recorded = []
    parquet = DataFrameWriter.parquet
    save_as_table = DataFrameWriter.saveAsTable

    def spy_parquet(self, path, *args, **kwargs):
        recorded.append((path, get_physical_plan(self._df)))
        parquet(self, path, *args, **kwargs)

    def spy_save_as_table(self, *args, path):
        recorded.append((path, get_physical_plan(self._df)))
        save_as_table(self, *args, path=path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", spy_save_as_table)
    return lambda substring: [plan for path, plan in recorded if substring in path]


def sized_shuffles(plan) -> int:
    """Count a plan's shuffles, asserting each is by league with an explicit partition count."""
    shuffles = re.findall(r"\bExchange .*", plan)
    assert all(
        re.search(r"\(league_key#\d+, \d+\), REPARTITION_BY_NUM", shuffle)
        for shuffle in shuffles
    )
    return len(shuffles)


def test_pack_stats_round_trip_is_lossless(spark, pulls_dir):
    df = (
        LeagueStore(spark, pulls_dir)
        .table("player_weeks")
        .where("league_key = '380.l.1'")
    )
    assert pack_stats(df).where("stats IS NOT NULL").count() == 3
    assert_same_rows(unpack_stats(pack_stats(df)), df)


def test_partition_count_scales_and_skewed_league_is_preaggregated(
    spark, pulls_dir, monkeypatch
):
    monkeypatch.setattr("scorebook.operators.league_split.ROWS_PER_TASK", 1)
    monkeypatch.setattr("scorebook.operators.league_split.MAX_ROWS_PER_TASK", 10)
    store = LeagueStore(spark, pulls_dir)
    partitioned = store.by_league("player_weeks")
    assert partitioned.split.partitions == max(
        40, spark.sparkContext.defaultParallelism
    )
    assert partitioned.split.crowded == ("390.l.1",)
    assert (
        "partial_max_by"
        in get_physical_plan(partitioned.player_weeks).rpartition("Exchange")[2]
    )
    assert_same_rows(partitioned.current("player_weeks"), store.current("player_weeks"))


def test_replaced_keys_above_size_limit_are_not_broadcast(
    spark, pulls_dir, monkeypatch
):
    broadcast_df = JOBS["refresh_player_weeks"](spark, pulls_dir)
    monkeypatch.setattr("scorebook.operators.rows.MAX_BROADCAST_BYTES", 0)
    df = JOBS["refresh_player_weeks"](spark, pulls_dir)
    assert (
        "Broadcast" not in get_physical_plan(df)
        and sized_shuffles(get_physical_plan(df)) == 1
    )
    assert set(as_tuples(df, "action")) == {("inserted",), ("updated",), ("kept",)}
    assert_same_rows(df, broadcast_df)


def test_task_side_response_reader_matches_spark_reader(
    spark, pulls_dir, writes, tmp_path, monkeypatch
):
    JOBS["response_file_scan"](spark, pulls_dir, str(tmp_path))
    assert "binaryFile" not in "".join(writes("/"))
    (files_dir,) = tmp_path.glob("files-*")
    for name, text in {
        "teams/3.xml": "",
        "teams/4.xml": "<",
        "teams/_a/teams/5.xml": "<",
    }.items():
        (files_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (files_dir / name).write_text(text)
    task_reader_df = JOBS["compact_response_files"](spark, str(files_dir))
    assert as_tuples(task_reader_df, "response_id") == [(1,), (2,), (4,)]
    monkeypatch.setattr("scorebook.sources.response_files._SCHEMES_FOR_TASKS", ())
    assert_same_rows(
        task_reader_df, JOBS["compact_response_files"](spark, str(files_dir))
    )


def test_pull_sorts_only_in_partitions_sized_by_row_count(spark, pulls_dir, writes):
    JOBS["weekly_rerun"](spark, pulls_dir)
    assert "Sort" not in writes("/player_responses/")[0]
    tables = ("/rosters/", "/players/", "/master/")
    assert [sized_shuffles(writes(table)[0]) for table in tables] == [2, 3, 5]


def test_compaction_shuffles_each_table_once(spark, pulls_dir, writes):
    JOBS["compact_stored_tables"](spark, pulls_dir)
    assert list(map(sized_shuffles, writes(".parquet/"))) == [1] * 7


def test_repair_scans_stored_player_weeks_once(spark, pulls_dir, writes):
    JOBS["repair_missing_points"](spark, pulls_dir)
    (scan_plan,) = (plan for plan in writes("/") if "player_weeks.parquet" in plan)
    assert sized_shuffles(scan_plan) == 1


def test_micro_batch_rebuild_partitions_only_by_league(spark, pulls_dir, writes):
    JOBS["stream_master_refresh"](spark, pulls_dir)
    (plan,) = writes("/master/")
    assert not re.findall("InMemoryTableScan|REBALANCE", plan)
    assert set(re.findall(r"hashpartitioning\((.*?)#\d+, \d+\)", plan)) <= {
        "league_key"
    }


def test_all_stats_are_written_without_a_shuffle_after_pivot(spark, pulls_dir, writes):
    JOBS["all_stats_wide"](spark, pulls_dir)
    assert list(map(sized_shuffles, writes("/all_stats/"))) == [2]


def test_weeks_owned_join_shuffles_each_table_once(spark, pulls_dir, large_inputs):
    assert (
        sized_shuffles(
            get_physical_plan(JOBS["player_weeks_with_weeks_owned"](spark, pulls_dir))
        )
        == 3
    )


def test_roster_points_join_shuffles_each_table_once(spark, pulls_dir, large_inputs):
    assert (
        sized_shuffles(
            get_physical_plan(JOBS["rosters_beside_points"](spark, pulls_dir))
        )
        == 2
    )


def test_stored_and_fetched_stats_are_shuffled_once(
    spark, pulls_dir, monkeypatch, large_inputs
):
    monkeypatch.setattr("scorebook.sources.store.BYTES_TO_FILL_A_CORE", 0)
    # One shuffle each for stored weeks, stored stat names and fetched weeks.
    # These responses contain no stat names.
    assert (
        sized_shuffles(
            get_physical_plan(JOBS["stored_and_fetched_stats"](spark, pulls_dir))
        )
        == 3
    )


def test_non_packable_stat_lists_are_zero_filled(spark, pulls_dir):
    df = JOBS["player_week_stats"](spark, pulls_dir)
    assert "max_by(_values" in get_physical_plan(df)
    assert_same_rows(df, run_reference_sql("player_week_stats", pulls_dir))


def test_unfilled_stats_are_pivoted_after_one_shuffle(spark, pulls_dir, large_inputs):
    assert (
        sized_shuffles(
            get_physical_plan(JOBS["unfilled_player_stats"](spark, pulls_dir))
        )
        == 2
    )


def test_filled_stats_are_pivoted_after_one_shuffle(spark, pulls_dir, large_inputs):
    assert (
        sized_shuffles(get_physical_plan(JOBS["player_week_stats"](spark, pulls_dir)))
        == 2
    )


def test_opponent_lookup_does_not_shuffle_by_game(spark, pulls_dir, large_inputs):
    df = JOBS["rosters_with_games"](spark, pulls_dir)
    assert "Exchange" not in get_physical_plan(df).partition("collect_list(game")[0]
    assert_same_rows(df, run_reference_sql("rosters_with_games", pulls_dir))


def test_games_join_shuffles_each_table_once(spark, pulls_dir, large_inputs):
    assert (
        sized_shuffles(get_physical_plan(JOBS["rosters_with_games"](spark, pulls_dir)))
        == 3
    )


def test_flattened_fields_are_extracted_once_and_not_shuffled(spark, pulls_dir):
    df = JOBS["flatten_response_fields"](spark, pulls_dir)
    downstream_plan, _ = get_physical_plan(df).split("ArrowEvalPython")
    assert "Exchange" not in downstream_plan
    assert as_tuples(df, "response_id", "value") == [
        (1, "new"),
        (1, "p1"),
        (2, "new"),
        (2, "p1"),
    ]
