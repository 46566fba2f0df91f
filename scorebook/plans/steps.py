"""Intermediate results of extraction and of the master build.

Use these to inspect each step's output when debugging a master row. Each function runs the same
operator as the full job, over the whole input.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.defaults import MAX_WEEK, SEASON_YEARS
from scorebook.functions.keys import league_year, player_game_id
from scorebook.functions.stat_lists import stat_column_names
from scorebook.operators import draft, extract, master, matchups, players, requests
from scorebook.operators.responses import decode_by_league, is_ok
from scorebook.operators.rows import union_by_name, explode_weeks, filter_through_week
from scorebook.operators.stacking import packed
from scorebook.plans.extraction import load_decoded_responses, extract_rosters
from scorebook.sources.schemas import (
    PLAYER_KEY,
    PLAYER_RESOURCES,
    PLAYER_WEEK_KEY,
    RESOURCES,
    STORED_KEYS,
)
from scorebook.sources.store import LeagueStore


def decoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested content of each valid response as JSON."""
    content = F.coalesce(*(F.to_json(resource) for resource in RESOURCES)).alias(
        "content"
    )
    valid_responses = load_decoded_responses(spark, data_dir, *RESOURCES).where(is_ok())
    documents = valid_responses.select(
        "response_id", "resource", "league_key", "week", content
    )
    return documents.dropDuplicates(["response_id"])


def season_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season, game id and field names of each valid season descriptor."""
    return extract.games(load_decoded_responses(spark, data_dir, "game"))


def kept_score_weeks(
    spark: SparkSession, data_dir: str, max_week: int = MAX_WEEK
) -> DataFrame:
    """Return the weeks retained by score extraction, each with its source response."""
    weeks = extract.get_contiguous_scoreboards(
        load_decoded_responses(spark, data_dir, "scoreboard"), max_week
    )
    return weeks.select(
        "league_key", "week", "response_id", F.size("scoreboard").alias("matchups")
    )


def bye_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each extracted roster row falls in its player's bye week."""
    return extract_rosters(spark, data_dir).select(*STORED_KEYS["rosters"], "bye_week")


def eligible_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player's eligible lineup positions for each extracted roster row."""
    return extract_rosters(spark, data_dir).select(
        *STORED_KEYS["rosters"], "eligible_pos"
    )


def stored_and_fetched_stats(
    spark: SparkSession, data_dir: str, max_week: int | None = None
) -> DataFrame:
    """Union the stored and newly fetched player tables, each with its own stat columns.

    A stat present in only one source is null in the other. If `max_week` is set, both sources are
    filtered to weeks 1 through `max_week`; otherwise all weeks are included.
    """
    store = LeagueStore(spark, data_dir).by_league("player_weeks", "stat_categories")
    responses = decode_by_league(store.responses, *PLAYER_RESOURCES)
    sources = {
        "stored": (
            filter_through_week(store.player_weeks, max_week),
            store.stat_categories,
        ),
        "fetched": (
            extract.player_weeks(responses, max_week),
            extract.stat_categories(responses),
        ),
    }
    names_by_source = {
        source: players.stat_names(categories)
        for source, (_, categories) in sources.items()
    }
    all_names = sorted(set().union(*names_by_source.values()))
    column_by_stat = dict(zip(all_names, stat_column_names(all_names)))

    def build_wide_table(source: str) -> DataFrame:
        player_df = players.build_player_table(
            *sources[source], names_by_source[source]
        )
        wide_df = players.spread_stats(
            player_df, [column_by_stat[name] for name in names_by_source[source]]
        )
        return wide_df.select(F.lit(source).alias("source"), "*")

    return union_by_name(map(build_wide_table, sources))


def rosters_through_week(
    spark: SparkSession, data_dir: str, max_week: int = MAX_WEEK
) -> DataFrame:
    """Return the current roster rows for weeks 1 through `max_week`."""
    return filter_through_week(LeagueStore(spark, data_dir).rosters, max_week)


def typed_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current standings with their measures cast to numeric types."""
    return LeagueStore(spark, data_dir).standings


def team_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team with its owner."""
    return matchups.get_team_owners(LeagueStore(spark, data_dir).standings)


def rostered_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every player who was ever rostered, deduplicated per league."""
    return players.rostered_players(LeagueStore(spark, data_dir).rosters)


def player_seasons(
    spark: SparkSession, data_dir: str, season_years: Mapping[str, str] = SEASON_YEARS
) -> DataFrame:
    """Return the game id in each rostered player's key and the league year it maps to."""
    player_keys = LeagueStore(spark, data_dir).rosters.select("player_key").distinct()
    with_game_id = player_keys.withColumn("game_id", player_game_id())
    return with_game_id.withColumn("league_year", league_year("game_id", season_years))


def stats_requests(
    spark: SparkSession, data_dir: str, max_week: int = MAX_WEEK
) -> DataFrame:
    """Return the stats requests for a full pull, one per player batch and week."""
    return explode_weeks(
        requests.build_player_batches(LeagueStore(spark, data_dir).rosters), max_week
    )


def unfilled_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide stat table before zero-filling, where null means no value was reported."""
    store = LeagueStore(spark, data_dir).by_league("player_weeks", "stat_categories")
    return players.spread_stats(
        players.pivot_stats(store.player_weeks, store.stat_categories)
    )


def slotted_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the picks eligible for the draft-slot report."""
    return draft.filter_slotted_picks(LeagueStore(spark, data_dir).draft_results)


def picks_with_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pick with the owner of the drafting team."""
    store = LeagueStore(spark, data_dir)
    return draft.with_drafted_by(store.draft_results, store.standings)


def _union_rosters_and_standings(
    store: LeagueStore, *other_dfs: DataFrame
) -> DataFrame:
    dfs = [
        master.prepare_roster_rows(store.rosters),
        master.prepare_standings_rows(store.standings),
        *other_dfs,
    ]
    return union_by_name(dfs)


def _union_with_players(store: LeagueStore, roster_df: DataFrame) -> DataFrame:
    packed_rosters = packed(roster_df, "holder", [*PLAYER_WEEK_KEY, "player_name"])
    return union_by_name(
        [packed_rosters, master.prepare_player_rows(store.player_weeks)]
    )


def player_weeks_with_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player-week with the draft slot assigned to it in the master table."""
    store = LeagueStore(spark, data_dir)
    slots = master.prepare_draft_slot_rows(
        draft.with_drafted_by(store.draft_results, store.standings)
    )
    df = master.with_draft_slots(
        union_by_name([slots, master.prepare_player_rows(store.player_weeks)])
    )
    return df.select(
        *PLAYER_KEY, "week", "player_name", "points", "pick", "round", "drafted_by"
    )


def player_weeks_with_weeks_owned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player-week with its total weeks owned, matched on player name."""
    store = LeagueStore(spark, data_dir).by_league(
        "rosters", "standings", "player_weeks"
    )
    roster_df = master.with_standings(_union_rosters_and_standings(store))
    weeks_owned_df = master.with_weeks_owned(
        _union_with_players(store, roster_df)
    ).where("player")
    return weeks_owned_df.select(
        "league_key", "player_name", "week", "player_key", "points", "total_weeks_owned"
    )


def rosters_beside_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of roster rows and player-weeks."""
    store = LeagueStore(spark, data_dir).by_league("rosters", "player_weeks")
    joined_df = master.join_holders_to_players(
        _union_with_players(store, master.prepare_roster_rows(store.rosters))
    )
    exploded_df = joined_df.selectExpr("*", "inline_outer(holder)")
    return exploded_df.select(
        *PLAYER_WEEK_KEY, "team_key", "held.pos", "player_name", "points"
    )


def rosters_with_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster rows with their team's owner and rank, including teams with no roster rows."""
    store = LeagueStore(spark, data_dir).by_league("rosters", "standings")
    df = master.with_standings(_union_rosters_and_standings(store)).select(
        "*", "standing.*"
    )
    return df.select(*PLAYER_WEEK_KEY, "team_key", "owner", "rank", "percentage")


def numbered_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each typed matchup with its game number within the league."""
    return matchups.number_games(LeagueStore(spark, data_dir).scores)


def game_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct owner nicknames per game; two are required to assign opponents."""
    store = LeagueStore(spark, data_dir)
    games = matchups.get_games_with_rosters(
        store.scores, store.standings, store.rosters
    )
    return games.select("league_key", "game_reference", "owner").dropna().distinct()


def rosters_with_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster rows with their team's game and opponent for that week, if any."""
    store = LeagueStore(spark, data_dir).by_league("rosters", "standings", "scores")
    unioned_df = _union_rosters_and_standings(
        store, master.prepare_game_rows(store.scores)
    )
    # Replace the roster struct with a flag so Spark can prune its columns from the scan.
    flagged_df = unioned_df.withColumn("held", F.when(F.col("held").isNotNull(), True))
    df = master.with_standings_and_games(flagged_df).where("held").select("*", "game.*")
    return df.select(
        *PLAYER_WEEK_KEY,
        "team_key",
        "game_reference",
        "actual_points",
        "proj_points",
        "owner_opponent"
    )
