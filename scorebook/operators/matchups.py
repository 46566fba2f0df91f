"""Number matchups and reshape them into per-team rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.keys import league_id, owner_identity
from scorebook.operators.rosters import get_rostered_team_weeks
from scorebook.sources.schemas import TEAM_KEY, TEAM_WEEK_KEY


def number_games(scores: DataFrame) -> DataFrame:
    """Add `game_reference`, a zero-based matchup index per league, ordered by week and position.

    `scores` has one row per matchup, so each window partition holds at most one season's schedule.
    """
    league_window = Window.partitionBy("league_key").orderBy("week", "matchup_pos")
    return scores.withColumn(
        "game_reference", F.row_number().over(league_window).cast("long") - 1
    )


def with_max_scores(scores: DataFrame) -> DataFrame:
    """Add each matchup's maximum actual and projected scores, ignoring nulls."""
    return scores.withColumns(
        {
            f"max_{kind}": F.greatest(f"team_1_{kind}", f"team_2_{kind}")
            for kind in ("act", "proj")
        }
    )


def game_result() -> Column:
    """Return `W` for the recorded winner and `L` otherwise, including ties and games in progress."""
    return F.when(F.col("team_key") == F.col("winner_key"), "W").otherwise("L")


def explode_team_games(scores: DataFrame) -> DataFrame:
    """Explode each matchup into two rows, one per team, in a single pass."""
    team_structs = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(f"team_{side}_key").alias("team_key"),
            F.col(f"team_{side}_name").alias("team_name"),
            F.col(f"team_{side}_act").alias("actual_points"),
            F.col(f"team_{side}_proj").alias("proj_points"),
        )
        for side in (1, 2)
    ]
    team_games = number_games(scores).select("*", F.inline(F.array(*team_structs)))
    return team_games.select(
        "league_key",
        "game_reference",
        "side",
        "week",
        "team_key",
        "team_name",
        "actual_points",
        "proj_points",
        "is_playoffs",
        "is_consolation",
        "is_tied",
        "winner_key",
        game_result().alias("game_result"),
    )


def get_team_owners(standings: DataFrame) -> DataFrame:
    """Return the owner's nickname for each team."""
    return standings.select(*TEAM_KEY, "owner")


def with_opponents(
    team_games: DataFrame, game_col: str = "game_reference", owner_col: str = "owner"
) -> DataFrame:
    """Add `owner_opponent`, the other owner among rows with the same league and `game_col`.

    Owners are identified by nickname, so the result is null if both teams share a nickname, or if
    either team has no nickname or is missing from the input.
    """
    owner_over_game = f"({owner_col}) OVER (PARTITION BY {game_col}, league_key)"
    opponent = f"""CASE WHEN {game_col} IS NULL THEN NULL
        WHEN {owner_col} < _last THEN _last WHEN {owner_col} > _first THEN _first END"""
    with_owners = team_games.selectExpr(
        "*", f"min{owner_over_game} AS _first", f"max{owner_over_game} AS _last"
    )
    return with_owners.selectExpr(
        "* EXCEPT (_first, _last)", f"{opponent} AS owner_opponent"
    )


def get_games_with_rosters(
    scores: DataFrame, standings: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Return team games with both owners, for teams in the standings with a roster that week."""
    rostered_games = explode_team_games(scores).join(
        get_rostered_team_weeks(rosters), TEAM_WEEK_KEY
    )
    return with_opponents(rostered_games.join(get_team_owners(standings), TEAM_KEY))


def finished_matchups(scores: DataFrame, regular_only: bool = False) -> DataFrame:
    """Return matchups between distinct teams that have both scores and a winner or a tie.

    Adds `outcome` for team 1: 1 for a win, 0 for a loss and 0.5 for a tie. It uses the recorded
    winner rather than the points, because commissioners can override a result.
    """
    winner = F.col("winner_key")
    team_1 = F.col("team_1_key")
    team_2 = F.col("team_2_key")
    outcome = (
        F.when(winner == team_1, 1.0)
        .when(winner == team_2, 0.0)
        .when(F.col("is_tied"), 0.5)
    )
    finished = (
        scores.where(team_1 != team_2)
        .withColumn("outcome", outcome)
        .dropna(subset=["team_1_act", "team_2_act", "outcome"])
    )
    return finished.where("is_playoffs IS NOT TRUE") if regular_only else finished


def build_team_results(finished: DataFrame) -> DataFrame:
    """Return one row per team and finished matchup, with the opponent, scores and `outcome`."""

    def build_result_struct(side: int, opponent_side: int, outcome: Column) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.col(f"team_{side}_key").alias("team_key"),
            F.col(f"team_{opponent_side}_key").alias("opponent_key"),
            F.col(f"team_{side}_act").alias("scored"),
            F.col(f"team_{opponent_side}_act").alias("conceded"),
            F.col(f"team_{side}_proj").alias("projected"),
            outcome.alias("outcome"),
        )

    team_structs = F.array(
        build_result_struct(1, 2, F.col("outcome")),
        build_result_struct(2, 1, 1 - F.col("outcome")),
    )
    return finished.select("league_key", "week", "matchup_pos", F.inline(team_structs))


def build_owner_results(finished: DataFrame, standings: DataFrame) -> DataFrame:
    """Return team results between distinct known owners, with `league_id`, `owner` and `opponent`."""
    owners = standings.select(*TEAM_KEY, owner_identity().alias("owner"))
    opponents = owners.withColumnsRenamed(
        {"team_key": "opponent_key", "owner": "opponent"}
    )
    return (
        build_team_results(finished)
        .join(owners, TEAM_KEY)
        .join(opponents, ["league_key", "opponent_key"])
        .where("owner != opponent")
        .withColumn("league_id", league_id())
    )
