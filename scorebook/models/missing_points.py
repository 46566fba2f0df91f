"""Impute points missing from the ingested data without refetching it.

A player's stat line is the same in every league, and a league's other rows reveal its scoring rules.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.players import consensus_stat_lines
from scorebook.models.scoring_rules import learn_scoring_rules
from scorebook.operators.rows import lookup_join
from scorebook.sources.folders import Scratch
from scorebook.sources.schemas import PLAYER_WEEK_KEY


def repaired_points(
    rosters: DataFrame, player_weeks: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return every player-week in either table with its reported or imputed `points`.

    Rows with missing points get `is_estimate`, a `reason` (`no_row` or `bad_points`) and a
    `stats_used` count. If that count is zero, `points` stays null. The result reads from `scratch`.
    """
    reported = player_weeks.selectExpr(
        *PLAYER_WEEK_KEY, "points", "'bad_points' AS reason"
    )
    all_weeks = scratch.hold(
        rosters.select(PLAYER_WEEK_KEY)
        .distinct()
        .join(reported, PLAYER_WEEK_KEY, "full")
    )

    game_key = F.struct("player_key", "week").alias("real_game")
    stat_line = F.sort_array(F.collect_list(F.struct("stat_id", "value"))).alias("line")
    stat_lines = scratch.hold(
        consensus_stat_lines(player_weeks).groupBy(game_key).agg(stat_line)
    )
    weights = F.map_from_entries(F.collect_list(F.struct("stat_id", "weight"))).alias(
        "weights"
    )
    rules = learn_scoring_rules(player_weeks).groupBy("league_key").agg(weights)

    missing = all_weeks.where("points IS NULL").select("*", game_key)
    terms = F.expr(
        "array_compact(transform(line, stat -> stat.value * weights[stat.stat_id]))"
    )
    imputed = (
        lookup_join(missing, stat_lines, "real_game", "league_key")
        .join(rules, "league_key", "left")
        .withColumn("terms", terms)
        .selectExpr(
            *PLAYER_WEEK_KEY,
            "aggregate(terms, double(NULL), (sum, term) -> coalesce(sum, 0) + term) AS points",
            "true AS is_estimate",
            "coalesce(reason, 'no_row') AS reason",
            "bigint(coalesce(array_size(terms), 0)) AS stats_used",
        )
    )
    observed = (
        all_weeks.where("points IS NOT NULL")
        .drop("reason")
        .withColumn("is_estimate", F.lit(False))
    )
    return imputed.unionByName(observed, allowMissingColumns=True)
