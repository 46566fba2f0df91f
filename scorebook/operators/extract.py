"""Flatten decoded responses into typed league tables.

Each extractor takes the output of `decode_responses`, which must include its resource. If a
request has multiple responses, the ok response with the highest `response_id` is used.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.defaults import MAX_WEEK
from scorebook.functions.lineups import is_bye_week, non_null_positions
from scorebook.functions.numbers import whole_number
from scorebook.functions.xml import child_names
from scorebook.operators.responses import is_ok
from scorebook.operators.rows import (
    explode_last_by_key,
    latest_rows,
    filter_through_week,
)
from scorebook.sources.casts import cast_measures, cast_stats
from scorebook.sources.schemas import PLAYER_WEEK_KEY, TEAM_WEEK_KEY

# Teams or players: one key, a list of keys, or a table of keys with their `league_key`.
Selection = DataFrame | Sequence[str] | str | None


def has_selection(selection: Selection) -> bool:
    """Return whether a selection was given; None and an empty list mean no filter."""
    return isinstance(selection, (DataFrame, str)) or bool(selection)


def filter_by_selection(df: DataFrame, key: str, selection: Selection) -> DataFrame:
    """Return the rows whose `key` is in `selection`, or all rows if there is no selection."""
    if isinstance(selection, DataFrame):
        # Use an inner join: a semi join could be pushed below the parsing step and shuffle raw
        # XML. Joining on `league_key` alone preserves any existing partitioning by league.
        keys_by_league = selection.groupBy("league_key").agg(
            F.collect_set(key).alias("_chosen")
        )
        selected = df.join(keys_by_league, "league_key").where(
            F.array_contains("_chosen", F.col(key))
        )
        return selected.select(*dict.fromkeys(["league_key", key, *df.columns]))
    if not has_selection(selection):
        return df
    return df.where(
        F.col(key).isin([selection] if isinstance(selection, str) else list(selection))
    )


def _get_ok_responses(
    decoded: DataFrame, resource: str, request_key: Sequence[str]
) -> DataFrame:
    ok_responses = decoded.where((F.col("resource") == resource) & is_ok())
    return ok_responses.select(*request_key, "response_id", "fetched_at", resource)


def get_latest_responses(
    decoded: DataFrame, resource: str, request_key: Sequence[str] = ("league_key",)
) -> DataFrame:
    """Return a resource's latest ok response per `request_key`, with its content still nested."""
    return latest_rows(
        _get_ok_responses(decoded, resource, request_key), request_key, "response_id"
    )


def _explode_latest_list(decoded: DataFrame, resource: str, keys: Column) -> DataFrame:
    """Explode each league's latest response for a resource into one `item` per distinct key."""
    latest = get_latest_responses(decoded, resource)
    return explode_last_by_key(latest, F.col(resource), keys, "item")


def teams(decoded: DataFrame) -> DataFrame:
    """Extract the key and name of every team."""
    return _explode_latest_list(decoded, "teams", F.col("teams.team_key")).selectExpr(
        "league_key", "item.team_key", "item.name AS team_name"
    )


def standings(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract every team's owner, activity and record. The owner is the team's first manager.

    `keep` may list `response_id` and `fetched_at` as passthrough columns.
    """
    df = _explode_latest_list(
        decoded, "standings", F.col("standings.team_key")
    ).selectExpr(
        "league_key",
        "item.team_key",
        "item.name",
        "get(item.managers.manager, 0).nickname AS owner",
        "item.number_of_trades AS trades",
        "item.number_of_moves AS moves",
        "item.draft_grade",
        "item.team_standings.points_for",
        "item.team_standings.points_against",
        "item.team_standings.outcome_totals.percentage",
        "item.team_standings.rank",
        "item.team_standings.playoff_seed",
        *keep,
    )
    return cast_measures(df, "standings")


def draft_results(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract every pick with an integer pick number, plus the response columns in `keep`."""
    pick_numbers = F.transform("draftresults", lambda result: whole_number(result.pick))
    df = _explode_latest_list(decoded, "draftresults", pick_numbers).select(
        "league_key",
        whole_number("item.pick").alias("pick"),
        "item.round",
        "item.team_key",
        "item.player_key",
        *keep,
    )
    return cast_measures(df, "draft_results")


def stat_categories(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract each league's lookup from stat id to name, plus the response columns in `keep`."""
    return _explode_latest_list(decoded, "settings", F.col("settings.stat_id")).select(
        "league_key", "item.stat_id", "item.name", *keep
    )


def scoreboard_error() -> Column:
    """Return an ok scoreboard's validation error: `no_matchups`, `missing_team_key` or null."""

    def is_missing_team_key(matchup: Column) -> Column:
        keys = matchup.teams.team.team_key
        return F.get(keys, 0).isNull() | F.get(keys, 1).isNull()

    return F.when(
        F.expr("coalesce(array_size(scoreboard), 0) = 0"), "no_matchups"
    ).when(F.exists("scoreboard", is_missing_team_key), "missing_team_key")


def get_valid_scoreboards(decoded: DataFrame, max_week: int = MAX_WEEK) -> DataFrame:
    """Select the latest scoreboard per league and week, then drop the invalid ones."""
    latest = get_latest_responses(
        filter_through_week(decoded, max_week), "scoreboard", ["league_key", "week"]
    )
    return latest.where(scoreboard_error().isNull())


def get_contiguous_scoreboards(
    decoded: DataFrame, max_week: int = MAX_WEEK
) -> DataFrame:
    """Return each league's latest scoreboards from week 1 until a week is missing or invalid."""
    valid_week_count = F.row_number().over(
        Window.partitionBy("league_key").orderBy("week")
    )
    return (
        get_valid_scoreboards(decoded, max_week)
        .withColumn("good_so_far", valid_week_count)
        .where("good_so_far = week")
        .drop("good_so_far")
    )


def matchups(scoreboards: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode decoded scoreboards into one typed row per matchup, plus the columns in `keep`."""
    side_fields = {
        "key": "team_key",
        "name": "name",
        "proj": "team_projected_points.total",
        "act": "team_points.total",
    }
    df = scoreboards.select(
        "*", F.posexplode("scoreboard").alias("matchup_pos", "matchup")
    )
    df = df.selectExpr(
        "league_key",
        "week",
        "matchup_pos",
        "matchup.is_playoffs",
        "matchup.is_consolation",
        "matchup.is_tied",
        "matchup.winner_team_key AS winner_key",
        *(
            f"get(matchup.teams.team, {side - 1}).{field} AS team_{side}_{suffix}"
            for side in (1, 2)
            for suffix, field in side_fields.items()
        ),
        *keep,
    )
    return cast_measures(df, "scores")


def scores(decoded: DataFrame, max_week: int = MAX_WEEK) -> DataFrame:
    """Extract matchups, both teams in one row, before a league's first missing or invalid week."""
    return matchups(get_contiguous_scoreboards(decoded, max_week))


def get_latest_rosters(decoded: DataFrame, max_week: int = MAX_WEEK) -> DataFrame:
    """Return the latest decoded roster for each requested team and week, still nested."""
    return get_latest_responses(
        filter_through_week(decoded, max_week), "roster", TEAM_WEEK_KEY
    )


def get_selected_rosters(
    decoded: DataFrame, max_week: int = MAX_WEEK, chosen: Selection = None
) -> DataFrame:
    """Filter `get_latest_rosters` to the selected teams. See `rosters` for `chosen`."""
    chosen = chosen if has_selection(chosen) else teams(decoded)
    return filter_by_selection(
        get_latest_rosters(decoded, max_week), "team_key", chosen
    )


def explode_roster_players(
    team_weeks: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode decoded rosters into one row per player, plus the columns in `keep`."""
    players = F.col("roster.roster.players.player")
    return explode_last_by_key(
        team_weeks, players, players.player_key, "player"
    ).select(
        "league_key",
        "week",
        F.col("team_key").alias("manager_key"),
        F.col("roster.name").alias("manager"),
        "player.player_key",
        F.col("player.name.full").alias("player_name"),
        F.col("player.editorial_team_full_name").alias("team_name"),
        F.col("player.selected_position.position").alias("pos"),
        non_null_positions("player.eligible_positions.position").alias("eligible_pos"),
        is_bye_week("week", "player.bye_weeks.week").alias("bye_week"),
        *keep,
    )


def rosters(
    decoded: DataFrame, max_week: int = MAX_WEEK, chosen: Selection = None
) -> DataFrame:
    """Extract the weekly rosters of the selected teams.

    `chosen` is one team key, a list of team keys, or a table of `league_key` and `team_key`. None
    or an empty list selects every listed team; `decoded` must then include `teams`.
    """
    return explode_roster_players(get_selected_rosters(decoded, max_week, chosen))


def league_tables(
    decoded: DataFrame, max_week: int
) -> dict[str, Callable[[], DataFrame]]:
    """Map each of the five tables in a pull's first stage to its extractor."""
    return {
        "teams": partial(teams, decoded),
        "standings": partial(standings, decoded),
        "scores": partial(scores, decoded, max_week),
        "rosters": partial(rosters, decoded, max_week),
        "draft_results": partial(draft_results, decoded),
    }


def get_latest_players(
    decoded: DataFrame, max_week: int | None = MAX_WEEK
) -> DataFrame:
    """Return the latest record per league, week and player, with one column per child element.

    Batches differ between pulls, so deduplication is per player rather than per response.
    """
    batches = _get_ok_responses(
        filter_through_week(decoded, max_week), "players", ["league_key", "week"]
    )
    exploded = explode_last_by_key(
        batches, F.col("players"), F.col("players.player_key"), "player"
    )
    flattened = exploded.select("*", "player.*").drop("players", "player")
    return latest_rows(flattened, PLAYER_WEEK_KEY, "response_id")


def player_weeks(
    decoded: DataFrame, max_week: int | None = MAX_WEEK, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract every player's weekly name, points and stat list, all from the same response.

    `keep` may list `response_id` and `fetched_at` as passthrough columns.
    """
    df = get_latest_players(decoded, max_week).selectExpr(
        *PLAYER_WEEK_KEY,
        "name.full AS player_name",
        "player_points.total AS points",
        "player_stats.stats.stat AS stats",
        *keep,
    )
    return cast_stats(cast_measures(df, "player_weeks"))


def games(decoded: DataFrame) -> DataFrame:
    """Extract one row per season descriptor that has a game id and season, with its field names."""
    descriptors = _get_ok_responses(decoded, "game", []).select(
        "response_id",
        whole_number("game.season").alias("season"),
        "game.game_id",
        child_names(F.col("game")).alias("fields"),
    )
    return descriptors.dropna(subset=["season", "game_id"]).distinct()
