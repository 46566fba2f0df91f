"""What-if analysis of a league's regular season under different scoring rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.lineups import is_starter
from scorebook.functions.numbers import exact_plus, exact_times, or_zero, total
from scorebook.operators.matchups import finished_matchups, build_team_results
from scorebook.operators.players import pivot_stats
from scorebook.operators.rosters import normalize_team_key
from scorebook.sources.schemas import PLAYER_WEEK_KEY, TEAM_KEY, TEAM_WEEK_KEY


def compute_extra_points(
    rosters: DataFrame,
    player_weeks: DataFrame,
    categories: DataFrame,
    rates: Mapping[str, float],
) -> DataFrame:
    """Sum starters' `extra` points per team and week, given per-unit `rates` by stat name."""
    stats = pivot_stats(player_weeks, categories, list(rates))
    per_unit = F.lit([float(rate) for rate in rates.values()]).cast("array<double>")
    points = F.explode(
        F.array_compact(F.zip_with("stats", per_unit, exact_times))
    ).alias("earned")
    starters = normalize_team_key(rosters).where(is_starter())
    return (
        starters.join(stats.select(*PLAYER_WEEK_KEY, points), PLAYER_WEEK_KEY)
        .groupBy(TEAM_WEEK_KEY)
        .agg(total("earned").alias("extra"))
    )


def replay_season(scores: DataFrame, extra_points: DataFrame) -> DataFrame:
    """Compute each team's regular-season record and rank before and after adding extra points.

    `extra_points` is the output of `compute_extra_points`. If both teams gain the same amount, the
    reported outcome is kept, which preserves commissioner overrides.
    """
    matchup_window = Window.partitionBy("league_key", "week", "matchup_pos").orderBy(
        "side"
    )

    def opponent_value(name: str) -> Column:
        return F.coalesce(
            F.lag(name).over(matchup_window), F.lead(name).over(matchup_window)
        )

    def rank_by(wins: str, points: str) -> Column:
        window = Window.partitionBy("league_key").orderBy(
            F.desc(wins), F.desc(points), "team_key"
        )
        return F.row_number().over(window)

    rescored = (1 + F.signum(F.col("new_scored") - opponent_value("new_scored"))) / 2
    same_margin = F.col("extra") == opponent_value("extra")
    return (
        build_team_results(finished_matchups(scores, regular_only=True))
        .join(extra_points, TEAM_WEEK_KEY, "left")
        .withColumn("extra", or_zero("extra"))
        .withColumn("new_scored", exact_plus("scored", "extra"))
        .withColumn(
            "new_outcome", F.when(same_margin, F.col("outcome")).otherwise(rescored)
        )
        .groupBy(TEAM_KEY)
        .agg(
            F.sum("outcome").alias("wins"),
            total("scored").alias("points_for"),
            F.sum("new_outcome").alias("new_wins"),
            total("new_scored").alias("new_points_for"),
            F.expr("count_if(outcome != new_outcome) AS changed_games"),
        )
        .select(
            *TEAM_KEY,
            "wins",
            "points_for",
            rank_by("wins", "points_for").alias("rank"),
            "new_wins",
            "new_points_for",
            rank_by("new_wins", "new_points_for").alias("new_rank"),
            "changed_games",
        )
    )
