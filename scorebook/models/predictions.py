"""Predictive models trained on a season's early weeks and applied to its later weeks.

Features are point-in-time correct: they never use future data from any league.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.defaults import INJURED_SLOT
from scorebook.functions.lineups import is_starter, own_position
from scorebook.functions.numbers import exact_sum, or_zero
from scorebook.models.fitting import fit_linear_regression, fit_logistic_regression
from scorebook.operators.matchups import finished_matchups, build_team_results
from scorebook.operators.rosters import get_rostered_team_weeks, scored_rosters
from scorebook.operators.rows import lookup_join
from scorebook.sources.folders import materialize
from scorebook.sources.schemas import PLAYER_KEY, TEAM_KEY, TEAM_WEEK_KEY


def _stage(
    df: DataFrame, passthrough_cols: list[str], features: dict[str, Column], name: str
) -> DataFrame:
    """Materialise the feature table, since fitting and scoring scan it several times."""
    feature_cols = [
        or_zero(value.cast("double")).alias(column)
        for column, value in features.items()
    ]
    return materialize(df.select(*passthrough_cols, *feature_cols), name)


def predict_win_probability(scores: DataFrame, train_through: int = 10) -> DataFrame:
    """Predict the probability that team 1 wins each matchup after week `train_through`.

    The features are the differences between the teams in projected points and in form (past points
    above projection). There is no intercept, so swapping the teams turns `p` into `1 - p`.
    """
    prior_weeks = (
        Window.partitionBy(TEAM_KEY)
        .orderBy("week")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    # Shrink form towards zero with a pseudo-count of four games to limit the effect of one outlier.
    form = F.sum(F.col("scored") - F.col("projected")).over(prior_weeks) / (
        F.count("*").over(prior_weeks) + 4
    )
    completed_games = finished_matchups(scores).dropna(
        subset=["team_1_proj", "team_2_proj"]
    )
    sign = F.when(F.col("side") == 1, 1).otherwise(-1)
    matchup_key = ["league_key", "week", "matchup_pos"]
    matchup_diffs = (
        build_team_results(completed_games)
        .withColumn("form", or_zero(form))
        .groupBy(matchup_key)
        .agg(
            F.min_by("outcome", "side").alias("outcome"),
            *(F.sum(sign * F.col(name)).alias(name) for name in ("projected", "form")),
        )
    )
    features = {"projection_gap": F.col("projected"), "form_gap": F.col("form")}
    dataset = _stage(
        matchup_diffs, [*matchup_key, "outcome"], features, "matchup-cases"
    )
    is_train = F.col("week") <= train_through
    probability = fit_logistic_regression(
        dataset.where(is_train), list(features), "outcome", intercept=False
    )
    return dataset.where(~is_train).select(
        *matchup_key, "outcome", probability.alias("probability")
    )


def forecast_points(
    player_weeks: DataFrame,
    rosters: DataFrame,
    train_through: int = 10,
    min_history: int = 3,
) -> DataFrame:
    """Return a forecast and a historical mean baseline for each player-week after `train_through`.

    The model predicts the residual from that baseline, using the player's history and their roster
    status across all leagues that week: on a bye, injured, or in a starting lineup.
    """
    is_sidelined = F.col("bye_week") | F.col("pos").eqNullSafe(INJURED_SLOT)
    game_key = F.struct("player_key", "week").alias("real_game")
    usage = rosters.groupBy(game_key).agg(
        F.avg(is_sidelined.cast("int")).alias("sidelined_share"),
        F.avg(is_starter().cast("int")).alias("started_share"),
    )
    player_window = Window.partitionBy(PLAYER_KEY).orderBy("week")
    prior_weeks = player_window.rowsBetween(Window.unboundedPreceding, -1)
    history = (
        player_weeks.where(F.col("points").isNotNull())
        .withColumns(
            {
                "so_far": exact_sum("points", over=prior_weeks),
                "weeks": F.count("*").over(prior_weeks),
                "weeks_played": F.count_if(F.col("points") != 0).over(prior_weeks),
                "last_points": F.lag("points").over(player_window),
            }
        )
        .where(F.col("weeks") >= min_history)
        .withColumn("baseline", F.col("so_far") / F.col("weeks"))
        .withColumn("surprise", F.col("points") - F.col("baseline"))
        .select("*", game_key)
    )
    history = lookup_join(
        history, materialize(usage, "usage"), "real_game", "league_key"
    )
    availability = 1 - or_zero("sidelined_share")
    expected_points = availability * F.try_divide("so_far", "weeks_played")
    features = {
        "level": F.col("baseline"),
        "available": availability,
        "usual": expected_points,
        "usual_if_started": expected_points * F.col("started_share"),
        "usual_if_unrostered": F.when(F.col("started_share").isNull(), expected_points),
        "usual_after_blank": F.when(F.col("last_points") == 0, expected_points),
        "last_week": availability * F.col("last_points"),
    }
    output_cols = [*PLAYER_KEY, "week", "points", "baseline"]
    dataset = _stage(history, [*output_cols, "surprise"], features, "forecast-cases")
    is_train = F.col("week") <= train_through
    forecast = F.col("baseline") + fit_linear_regression(
        dataset.where(is_train), list(features), "surprise"
    )
    return dataset.where(~is_train).select(*output_cols, forecast.alias("forecast"))


def predict_drop_risk(
    rosters: DataFrame, player_weeks: DataFrame, train_through: int = 9
) -> DataFrame:
    """Predict the next-week drop probability for each roster row after week `train_through`.

    Teams without a roster for the next week are excluded because their labels are unknown.
    """
    player_window = Window.partitionBy(*TEAM_KEY, "player_key").orderBy("week")
    lineup_window = Window.partitionBy(TEAM_WEEK_KEY)
    weeks_with_next_roster = get_rostered_team_weeks(rosters).withColumn(
        "week", F.try_subtract("week", F.lit(1))
    )
    weeks_to_next = F.lead("week").over(player_window).cast("bigint") - F.col("week")
    # Repartition by team so the per-player and per-week windows share one shuffle.
    history = (
        scored_rosters(rosters, player_weeks)
        .withColumns({"points": or_zero("points"), "position": own_position()})
        .repartition(*TEAM_KEY)
        .withColumns(
            {
                "dropped": ~weeks_to_next.eqNullSafe(1),
                "recent": F.avg("points").over(player_window.rowsBetween(-2, 0)),
                "average": F.avg("points").over(player_window),
            }
        )
        .withColumns(
            {
                "standing": F.percent_rank().over(lineup_window.orderBy("points")),
                "depth": F.count("*").over(
                    Window.partitionBy(*TEAM_WEEK_KEY, "position")
                ),
            }
        )
        .join(weeks_with_next_roster, TEAM_WEEK_KEY)
        .withColumn("label", F.col("dropped").cast("double"))
    )
    features = {
        "this_week": F.col("points"),
        "last_three": F.col("recent"),
        "on_this_team": F.col("average"),
        "place_in_team": F.col("standing"),
        "irreplaceable": F.col("depth") == 1,
        "started": F.col("starter"),
        "injured": F.col("pos") == INJURED_SLOT,
        "on_bye": F.col("bye_week"),
    }
    output_cols = [*TEAM_WEEK_KEY, "player_key", "dropped"]
    dataset = _stage(history, [*output_cols, "label"], features, "drop-cases")
    is_train = F.col("week") <= train_through
    risk = fit_logistic_regression(dataset.where(is_train), list(features), "label")
    return dataset.where(~is_train).select(*output_cols, risk.alias("risk"))
