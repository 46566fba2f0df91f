"""Tests for the compacted store: bucket pruning, catalog cleanup and unbucketed overwrites."""

import pytest
from pyspark.sql import functions as F

from scorebook.jobs import all_jobs
from scorebook.plans.upkeep import compact_stored_tables
from scorebook.sources.store import LeagueStore
from tests.support import assert_same_rows, get_physical_plan, written


@pytest.fixture(scope="module")
def compacted(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("compacted") / "it's 100% here"
    compact_stored_tables(spark, odd_dir, str(output_dir), buckets=5)
    return output_dir


def test_league_filter_prunes_to_one_bucket(spark, compacted, large_inputs):
    store = LeagueStore(spark, str(compacted)).where(F.col("league_key") == "390.l.1")
    counts_df = store.player_weeks.groupBy("league_key").count()
    assert (
        "SelectedBucketsCount: 1 out of 5" in get_physical_plan(counts_df)
        and counts_df.count() == 1
    )


def test_compaction_leaves_no_persistent_catalog_tables(spark, compacted):
    assert LeagueStore(spark, str(compacted)).rosters.count() > 0
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    assert len(list(compacted.glob("rosters.parquet/*/*.parquet"))) <= 5


def test_table_is_readable_after_unbucketed_overwrite(spark, odd_dir, tmp_path):
    compact_stored_tables(spark, odd_dir, str(tmp_path))
    written(spark, tmp_path / "teams.parquet").replace(
        LeagueStore(spark, odd_dir).table("teams")
    )
    assert_same_rows(
        LeagueStore(spark, str(tmp_path)).teams, LeagueStore(spark, odd_dir).teams
    )
