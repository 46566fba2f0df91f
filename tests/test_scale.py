"""Tests for the physical plan properties that let jobs scale to large datasets."""

import re

import pytest
from pyspark.sql import functions as F

from scorebook.analytics.history import stat_corrections
from scorebook.jobs import all_jobs
from scorebook.operators import league_filter
from scorebook.operators.master import LeagueTables, build_master
from scorebook.sources.store import LeagueStore
from tests.documents import make_response
from tests.support import (
    append_tables,
    as_tuples,
    assert_same_rows,
    run_reference_sql,
    get_physical_plan,
    written,
)

JOBS = all_jobs()


def test_pull_history_is_only_shuffled_by_player_and_block(
    spark, odd_dir, large_inputs
):
    plan = get_physical_plan(JOBS["stat_corrections"](spark, odd_dir))
    assert not re.findall("SinglePartition|Cartesian|Python|Arrow", plan)
    shuffles = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert shuffles and all(
        re.search("player_key.*(pull_id|block)#", keys) for keys in shuffles
    )


def test_pull_deduplication_uses_partial_aggregation_before_shuffle(spark, small_dir):
    plan = get_physical_plan(LeagueStore(spark, small_dir).player_weeks)
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max_by")


def test_league_filter_is_pushed_down_to_every_scan(spark, small_dir, large_inputs):
    store = LeagueStore(spark, small_dir).where(F.col("league_key") == "x")
    plan = get_physical_plan(build_master(LeagueTables.from_store(store)))
    filters = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert filters and all("EqualTo(league_key,x)" in pushed for pushed in filters)


def test_extraction_pushes_down_filters_and_decodes_once(
    spark, small_dir, large_inputs
):
    plan = get_physical_plan(JOBS["extract_stat_values"](spark, small_dir))
    assert "EqualTo(resource,players)" in plan and "LessThanOrEqual(week,16)" in plan
    assert plan.count("from_xml(StructField(league") == 1


@pytest.fixture
def long_league_lists(monkeypatch):
    """Treat every league list as too large to broadcast."""
    monkeypatch.setattr(league_filter, "MAX_BROADCAST_LEAGUES", 0)


def test_large_league_list_is_joined_after_deduplication(
    spark, odd_dir, large_inputs, long_league_lists
):
    leagues_df = spark.createDataFrame([("390.l.2",)], "league_key string")
    rosters_df = LeagueStore(spark, odd_dir).only_leagues(leagues_df).rosters
    plan = get_physical_plan(rosters_df)
    assert "Broadcast" not in plan and plan.index("Join") < plan.index("max_by")
    assert_same_rows(
        rosters_df, LeagueStore(spark, odd_dir).rosters.where("league_key = '390.l.2'")
    )


@pytest.mark.parametrize("broadcast_leagues", [0, 10])
@pytest.mark.parametrize("name", ["season_end_to_end", "stream_master_refresh"])
def test_quarantine_is_independent_of_broadcast_threshold(
    spark, tmp_path, monkeypatch, name, broadcast_leagues
):
    monkeypatch.setattr(league_filter, "MAX_BROADCAST_LEAGUES", broadcast_leagues)
    entry = {
        "entry_id": 1,
        "account_id": 1,
        "year": 2019,
        "gameid": "390",
        "leagueid": "1",
    }
    responses = [
        make_response(1, "teams"),
        make_response(2, "teams", body="<cut"),
        make_response(3, "teams", body="<cut", league_key="unlisted"),
        make_response(4, "settings", status=999, league_key="unlisted"),
        make_response(5, "teams", league_key=None),
        make_response(6, "teams") | {"resource": "unknown"},
    ]
    data_dir = append_tables(
        tmp_path / "in", league_registry=[entry], api_responses=responses
    )
    JOBS[name](spark, data_dir, str(tmp_path))
    assert as_tuples(
        written(spark, tmp_path / "quarantine").read(), "response_id", "verdict"
    ) == [
        (2, "malformed"),
        (4, "rate_limited"),
        (5, "bad_request"),
        (6, "bad_request"),
    ]


def test_large_response_table_is_parsed_without_repartitioning(
    spark, odd_dir, monkeypatch
):
    shuffled_df = JOBS["extract_rosters"](spark, odd_dir)
    monkeypatch.setattr("scorebook.sources.store.BYTES_TO_FILL_A_CORE", 0)
    unshuffled_df = JOBS["extract_rosters"](spark, odd_dir)
    assert "REPARTITION" in get_physical_plan(
        shuffled_df
    ) and "REPARTITION" not in get_physical_plan(unshuffled_df)
    assert_same_rows(unshuffled_df, shuffled_df)


def iter_plan_nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(i))


@pytest.mark.parametrize("rows_per_block", [1, 150, 200])
def test_stat_corrections_are_independent_of_block_size(spark, odd_dir, rows_per_block):
    corrections_df = stat_corrections(
        LeagueStore(spark, odd_dir).table("player_weeks"), rows_per_block
    )
    assert_same_rows(corrections_df, run_reference_sql("stat_corrections", odd_dir))
