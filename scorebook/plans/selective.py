"""Jobs that pull selected years while preserving the other years in the output tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.defaults import MAX_WEEK
from scorebook.operators import extract
from scorebook.operators.league_filter import LeagueFilter
from scorebook.operators.master import build_selected_player_table
from scorebook.operators.players import gather_stats, spread_stats
from scorebook.operators.registry import get_registered_leagues
from scorebook.operators.responses import decode_responses, is_ok
from scorebook.operators.rows import union_by_name
from scorebook.session import run_concurrently
from scorebook.sources.folders import Scratch, resolve_output_folder
from scorebook.sources.schemas import LEAGUE_RESOURCES, PLAYER_RESOURCES
from scorebook.sources.store import LeagueStore
from scorebook.sources.written import LayeredTable

_STAGE_RESOURCES = {1: LEAGUE_RESOURCES, 2: PLAYER_RESOURCES}


def pull_stage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stage: int = 1,
    years: Sequence[int] | None = None,
    max_week: int = MAX_WEEK,
    teams: extract.Selection = None,
    players: extract.Selection = None,
) -> DataFrame:
    """Run one stage for the leagues registered in `years`; return row counts per league and table.

    Stage 1 writes the five league tables. Stage 2 writes the `players` table for the selected
    `players`, or otherwise for every player on the stored rosters of `teams` (default all). Both
    stages overwrite only those leagues' rows in `out_dir`.
    """
    if stage not in _STAGE_RESOURCES:
        raise ValueError("a pull has the stages 1 and 2")
    store = LeagueStore(spark, data_dir)
    out = resolve_output_folder(spark, out_dir, "pull")
    with Scratch("pull") as scratch:
        leagues = scratch.hold(get_registered_leagues(store.registry, years))
        league_filter = LeagueFilter(leagues)
        decoded = decode_responses(
            league_filter.early(store.responses), *_STAGE_RESOURCES[stage]
        )
        decoded = scratch.hold(decoded.where(is_ok()))
        if stage == 1:
            extractors = extract.league_tables(decoded, max_week)
        else:
            load_rosters = LayeredTable(out / "rosters").read
            selected_players = build_selected_player_table(
                decoded, load_rosters, max_week, teams, players
            )
            extractors = {"players": partial(spread_stats, selected_players)}

        def write_table(name: str) -> DataFrame:
            table = LayeredTable(out / name)
            table.replace_groups(leagues, league_filter.late(extractors[name]()))
            return table.read().select("league_key", F.lit(name).alias("table_name"))

        rows = union_by_name(
            run_concurrently(spark, (partial(write_table, name) for name in extractors))
        )
    return rows.groupBy(rows.columns).agg(F.count("*").alias("row_count"))


def selective_pull(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_year: int = 2018,
    max_week: int = MAX_WEEK,
    rank: int = 1,
) -> DataFrame:
    """Pull the league tables, starting with `first_year`, then player stats for teams at `rank`.

    Returns the `players` table, with all weeks for every player ever rostered by those teams.
    """
    out = resolve_output_folder(spark, out_dir, "selective-pull")
    run_stage = partial(pull_stage, spark, data_dir, out.path, max_week=max_week)
    remaining_entries = LeagueStore(spark, data_dir).registry.where(
        F.col("year") != first_year
    )
    run_stage(stage=1, years=[first_year])
    run_stage(
        stage=1,
        years=[
            year for (year,) in remaining_entries.select("year").distinct().collect()
        ],
    )
    run_stage(
        stage=2,
        teams=LayeredTable(out / "standings").read().where(F.col("rank") == rank),
    )
    return gather_stats(LayeredTable(out / "players").read())
