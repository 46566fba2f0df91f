"""Report jobs for matchups, records and ratings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from scorebook.analytics import records, replay
from scorebook.models import elo, playoffs, predictions, strength
from scorebook.operators import matchups
from scorebook.sources.store import LeagueStore

_HALF_PPR_RATES = {"Receptions": 0.5}


def matchup_max_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numbered matchup with its scores and the maximum actual and projected score."""
    numbered_games = matchups.number_games(LeagueStore(spark, data_dir).scores)
    return matchups.with_max_scores(numbered_games).select(
        "league_key",
        "game_reference",
        "week",
        "matchup_pos",
        "team_1_act",
        "team_2_act",
        "team_1_proj",
        "team_2_proj",
        "max_act",
        "max_proj",
    )


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per matchup and team, with points and result, sorted in game order."""
    games = matchups.explode_team_games(LeagueStore(spark, data_dir).scores)
    return games.orderBy("league_key", "game_reference", "side")


def game_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner and opponent for each game, with one row per side."""
    store = LeagueStore(spark, data_dir)
    games = matchups.get_games_with_rosters(
        store.scores, store.standings, store.rosters
    )
    return games.where("owner_opponent IS NOT NULL").select(
        "league_key", "game_reference", "week", "owner", "owner_opponent"
    )


def weekly_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the standings after each week, since the API only returns the latest."""
    return records.compute_weekly_standings(LeagueStore(spark, data_dir).scores)


def all_play_luck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each team's record is attributable to its schedule."""
    return records.compute_all_play_luck(LeagueStore(spark, data_dir).scores)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time record for each pair of a league's owners who have played each other."""
    store = LeagueStore(spark, data_dir)
    return records.compute_head_to_head(store.scores, store.standings)


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's longest winning streak, longest losing streak and current streak."""
    return records.compute_win_streaks(LeagueStore(spark, data_dir).scores)


def projection_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how accurately projected scores predict actual scores and winners."""
    return records.compute_projection_accuracy(LeagueStore(spark, data_dir).scores)


def owner_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each owner's record across all seasons of a league."""
    return records.summarize_owner_careers(LeagueStore(spark, data_dir).standings)


def owner_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute owner Elo ratings, carried over across all seasons of a league."""
    store = LeagueStore(spark, data_dir)
    return elo.compute_owner_ratings(store.scores, store.standings)


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team ratings from score margins, adjusted for strength of schedule."""
    return strength.compute_schedule_adjusted_ratings(
        LeagueStore(spark, data_dir).scores
    )


def win_probability_model(
    spark: SparkSession, data_dir: str, train_through: int = 10
) -> DataFrame:
    """Predict the probability that the first team wins each late-season matchup."""
    return predictions.predict_win_probability(
        LeagueStore(spark, data_dir).scores, train_through
    )


def playoff_odds(
    spark: SparkSession, data_dir: str, through_week: int = 10, playoff_spots: int = 4
) -> DataFrame:
    """Estimate each team's mid-season probability of making the playoffs and of finishing first."""
    return playoffs.playoff_odds(
        LeagueStore(spark, data_dir).scores, through_week, playoff_spots
    )


def scoring_change_replay(
    spark: SparkSession, data_dir: str, rates: Mapping[str, float] = _HALF_PPR_RATES
) -> DataFrame:
    """Compare each team's regular season with and without `rates` extra points per stat unit."""
    store = LeagueStore(spark, data_dir)
    extra_points = replay.compute_extra_points(
        store.rosters, store.player_weeks, store.stat_categories, rates
    )
    return replay.replay_season(store.scores, extra_points)
