"""Team and owner performance metrics computed from completed matchups and standings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.analytics.windows import with_run_number
from scorebook.functions.keys import game_id, league_id, owner_identity
from scorebook.functions.numbers import exact_minus, exact_sum, mean, or_zero, total
from scorebook.operators.matchups import (
    finished_matchups,
    build_owner_results,
    build_team_results,
)
from scorebook.sources.schemas import TEAM_KEY, TEAM_WEEK_KEY

_OUTCOMES = {"wins": 1.0, "losses": 0.0, "ties": 0.5}


def _record_aggregates() -> list[Column]:
    """Return aggregate expressions that count wins, losses and ties."""
    return [
        F.count_if(F.col("outcome") == value).alias(name)
        for name, value in _OUTCOMES.items()
    ]


def compute_weekly_standings(scores: DataFrame) -> DataFrame:
    """Compute each team's cumulative regular-season record and rank per week its league played."""
    results = build_team_results(finished_matchups(scores, regular_only=True))
    weekly_totals = results.groupBy(TEAM_WEEK_KEY).agg(
        *_record_aggregates(),
        exact_sum("scored").alias("points_for"),
        exact_sum("conceded").alias("points_against"),
    )
    league_weeks = results.groupBy("league_key").agg(
        F.collect_set("week").alias("weeks")
    )
    team_weeks = (
        results.select(TEAM_KEY)
        .distinct()
        .join(league_weeks, "league_key")
        .select(*TEAM_KEY, F.explode("weeks").alias("week"))
    )
    team_window = Window.partitionBy(TEAM_KEY).orderBy("week")
    running_totals = team_weeks.join(weekly_totals, TEAM_WEEK_KEY, "left").withColumns(
        {name: or_zero(F.sum(name).over(team_window)) for name in _OUTCOMES}
        | {
            name: or_zero(exact_sum(name, team_window))
            for name in ("points_for", "points_against")
        }
    )
    rank_window = Window.partitionBy("league_key", "week").orderBy(
        (2 * F.col("wins") + F.col("ties")).desc(), F.desc("points_for"), "team_key"
    )
    return running_totals.withColumn("rank", F.row_number().over(rank_window)).select(
        "league_key",
        "week",
        "team_key",
        *_OUTCOMES,
        "points_for",
        "points_against",
        "rank",
    )


def compute_all_play_luck(scores: DataFrame) -> DataFrame:
    """Compare actual wins with the wins expected from playing every team every week.

    A score's weekly rank gives the number of teams it beats, which avoids a self-join.
    """
    week_window = Window.partitionBy("league_key", "week")
    score_window = week_window.orderBy("scored")
    ranked = build_team_results(
        finished_matchups(scores, regular_only=True)
    ).withColumns(
        {
            "below": F.rank().over(score_window) - 1,
            "up_to": F.count("*").over(score_window),
            "sides": F.count("*").over(week_window),
        }
    )
    records = ranked.groupBy(TEAM_KEY).agg(
        F.count("*").alias("games"),
        F.expr("sum(below) AS all_play_wins"),
        F.expr("sum(up_to - below - 1) AS all_play_ties"),
        F.expr("sum(sides - up_to) AS all_play_losses"),
        F.expr("sum((below + (up_to - below - 1) / 2) / (sides - 1)) AS expected_wins"),
        F.sum("outcome").alias("actual_wins"),
    )
    return records.withColumn("luck", F.expr("round(actual_wins - expected_wins, 6)"))


def compute_head_to_head(scores: DataFrame, standings: DataFrame) -> DataFrame:
    """Compute each owner's record against each opponent played, across a league's seasons."""
    return (
        build_owner_results(finished_matchups(scores), standings)
        .groupBy("league_id", "owner", "opponent")
        .agg(
            F.count_distinct("league_key").alias("seasons"),
            *_record_aggregates(),
            total("scored").alias("points_for"),
            total("conceded").alias("points_against"),
        )
    )


def compute_win_streaks(scores: DataFrame) -> DataFrame:
    """Compute each team's longest winning streak, longest losing streak and current streak."""
    result = F.expr("CASE outcome WHEN 1 THEN 'W' WHEN 0 THEN 'L' ELSE 'T' END")
    games = build_team_results(finished_matchups(scores)).withColumn("result", result)
    streaks = (
        with_run_number(games, TEAM_KEY, ["week", "matchup_pos"], "result")
        .groupBy(*TEAM_KEY, "run", "result")
        .agg(F.count("*").alias("length"), F.min("week").alias("first_week"))
    )
    is_win = F.col("result") == "W"
    is_loss = F.col("result") == "L"
    longest_then_earliest = F.when(is_win, F.struct("length", -F.col("run")))
    return streaks.groupBy(TEAM_KEY).agg(
        or_zero(F.max(F.when(is_win, F.col("length")))).alias("longest_wins"),
        F.max_by("first_week", longest_then_earliest).alias("longest_wins_from"),
        or_zero(F.max(F.when(is_loss, F.col("length")))).alias("longest_losses"),
        F.max_by("result", "run").alias("last_result"),
        F.max_by("length", "run").alias("last_length"),
    )


def compute_projection_accuracy(scores: DataFrame) -> DataFrame:
    """Compute projection bias, MAE, RMSE and the favourite's win rate per season and week."""
    errors = {
        f"miss_{n}": exact_minus(f"team_{n}_act", f"team_{n}_proj") for n in (1, 2)
    }
    error_1, error_2 = map(F.col, errors)
    favourite_won = F.when(
        (F.col("team_1_proj") != F.col("team_2_proj")) & (F.col("outcome") != 0.5),
        (F.col("team_1_proj") > F.col("team_2_proj")) == (F.col("outcome") == 1),
    )

    def mean_per_team(matchup_total: Column) -> Column:
        return exact_sum(matchup_total) / (2 * F.count("*"))

    return (
        finished_matchups(scores)
        .dropna(subset=["team_1_proj", "team_2_proj"])
        .withColumns(errors)
        .groupBy(game_id().alias("game_id"), "week")
        .agg(
            F.count("*").alias("matchups"),
            mean_per_team(error_1 + error_2).alias("bias"),
            mean_per_team(F.abs(error_1) + F.abs(error_2)).alias("mae"),
            F.sqrt(mean_per_team(F.pow(error_1, 2) + F.pow(error_2, 2))).alias("rmse"),
            F.avg(favourite_won.cast("int")).alias("favourite_win_rate"),
        )
    )


def summarize_owner_careers(standings: DataFrame) -> DataFrame:
    """Aggregate each owner's totals and team names across all seasons of a league."""
    return (
        standings.withColumns({"league_id": league_id(), "owner": owner_identity()})
        .where(F.col("owner").isNotNull())
        .groupBy("league_id", "owner")
        .agg(
            F.count_distinct("league_key").alias("seasons"),
            F.count("*").alias("teams"),
            F.count_if(F.col("rank") == 1).alias("first_places"),
            F.count("playoff_seed").alias("playoff_places"),
            exact_sum("points_for").alias("points_for"),
            F.sum("moves").alias("moves"),
            F.sum("trades").alias("trades"),
            mean("percentage").alias("mean_percentage"),
            F.sort_array(F.collect_set("name")).alias("team_names"),
        )
    )
