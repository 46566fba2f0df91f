"""Waiver recommendations based on how pickups performed for similar teams in other leagues."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.analytics.ownership import moves
from scorebook.functions.lineups import own_position
from scorebook.functions.numbers import or_zero
from scorebook.operators.rosters import scored_rosters
from scorebook.operators.rows import salted_join, top_n_per_group
from scorebook.sources.folders import Scratch, materialize
from scorebook.sources.schemas import PLAYER_KEY, PLAYER_WEEK_KEY, TEAM_KEY

_TEAM_PLAYER_KEY = [*TEAM_KEY, "player_key"]

# Weight of a week of evidence from a team with a different positional need.
_DISSIMILAR_WEIGHT = 0.25
# Cap the evidence weight, because pickups across leagues reflect the same few real games.
_MAX_EVIDENCE_WEIGHT = 0.3
# Weeks of evidence needed to reach half of the maximum weight.
_HALF_WEIGHT_WEEKS = 2.0
# Round means to this many decimals so that summation order cannot affect tie-breaking.
_DECIMALS = 6


def waiver_recommendations(
    rosters: DataFrame,
    player_weeks: DataFrame,
    count: int = 3,
    through_week: int | None = None,
) -> DataFrame:
    """Recommend up to `count` swaps per team: a free agent to add and the player to drop.

    Results are as of each league's last roster week, or its last up to `through_week`. Candidates
    are free agents that teams in other leagues had picked up by then. `expected_points` is their
    weekly mean in this league, adjusted towards what they scored for those teams. Teams get more
    weight if they share the same `need`, the position where their starters fall furthest below
    the league average. `expected_gain` is the difference from the team's weakest player at the
    position, and only positive gains are returned. Use it to rank swaps: as a forecast it is
    biased upwards, since both the best and the weakest players tend to regress to the mean.
    """
    if through_week is not None:
        rosters = rosters.where(F.col("week") <= through_week)
    with Scratch("waivers") as scratch:
        return materialize(
            _rank_waiver_swaps(rosters, player_weeks, count, scratch), "waivers"
        )


def _rank_waiver_swaps(
    rosters: DataFrame, player_weeks: DataFrame, count: int, scratch: Scratch
) -> DataFrame:
    rostered = scratch.hold(
        scored_rosters(rosters, player_weeks).select(
            *_TEAM_PLAYER_KEY,
            "week",
            "starter",
            own_position().alias("position"),
            or_zero("points").alias("points"),
        )
    )
    last_weeks = rostered.groupBy("league_key").agg(F.max("week").alias("last_week"))
    players = scratch.hold(_compute_player_form(player_weeks, rostered, last_weeks))
    needs = scratch.hold(_find_position_needs(rostered))
    # One scoreless week may be a bye; after two, a player was probably dropped for an injury.
    available = players.where("team_key IS NULL AND last_scored >= week - 1")
    free_agents = available.select(*PLAYER_WEEK_KEY, "form")
    candidates = top_n_per_group(
        _estimate_free_agent_points(
            free_agents, _get_pickup_weeks(rostered).join(needs, TEAM_KEY), needs
        ),
        ["league_key", "need", "position"],
        [F.desc("expected_points"), "player_key"],
        count,
    )
    swaps = (
        _find_weakest_players(players)
        .join(needs, TEAM_KEY)
        .join(candidates.drop("place"), ["league_key", "need", "position"])
        .withColumn(
            "expected_gain",
            F.round(F.col("expected_points") - F.col("form"), _DECIMALS),
        )
        .where("expected_gain > 0")
    )
    return top_n_per_group(
        swaps, TEAM_KEY, [F.desc("expected_gain"), "player_key"], count
    ).select(
        *TEAM_KEY,
        "week",
        "place",
        "need",
        "player_key",
        "position",
        "replaces_key",
        "expected_points",
        "expected_gain",
        "evidence_weeks",
    )


def _compute_player_form(
    player_weeks: DataFrame, rostered: DataFrame, last_weeks: DataFrame
) -> DataFrame:
    """Return each player's weekly mean (`form`) and team, if any, as of the league's last week.

    Scoreless weeks are excluded: they are mostly byes and injuries, with little predictive value.
    """
    form = (
        player_weeks.join(last_weeks, "league_key")
        .where("week <= last_week AND points != 0")
        .groupBy(*PLAYER_KEY, F.col("last_week").alias("week"))
        .agg(
            F.round(F.avg("points"), _DECIMALS).alias("form"),
            F.max("week").alias("last_scored"),
        )
    )
    current_rosters = rostered.join(last_weeks, "league_key").where("week = last_week")
    return form.join(
        current_rosters.select(*_TEAM_PLAYER_KEY, "position"), PLAYER_KEY, "left"
    )


def _find_position_needs(rostered: DataFrame) -> DataFrame:
    """Find each team's `need`: the position where its starters trail the league average most."""
    position_means = (
        rostered.where("starter AND position IS NOT NULL")
        .groupBy(*TEAM_KEY, "position")
        .agg(F.avg("points").alias("level"))
    )
    league_mean = F.avg("level").over(Window.partitionBy("league_key", "position"))
    return (
        position_means.withColumn(
            "lead", F.round(F.col("level") - league_mean, _DECIMALS)
        )
        .groupBy(TEAM_KEY)
        .agg(F.min(F.struct("lead", "position")).position.alias("need"))
    )


def _get_pickup_weeks(rostered: DataFrame) -> DataFrame:
    """Return roster rows on or after the week a team first added the player as a free agent."""
    pickups = (
        moves(rostered)
        .where("direction = 'in' AND other_team_key IS NULL")
        .groupBy(_TEAM_PLAYER_KEY)
        .agg(F.min("week").alias("picked_up"))
    )
    return rostered.join(pickups, _TEAM_PLAYER_KEY).where(
        "week >= picked_up AND position IS NOT NULL"
    )


def _estimate_free_agent_points(
    free_agents: DataFrame, pickups: DataFrame, needs: DataFrame
) -> DataFrame:
    """Estimate each free agent's points for each positional need in their league.

    Evidence is aggregated across all leagues once per recommendation week and joined to each free
    agent as one small array. The league's own contribution is then subtracted.
    """
    observations = pickups.selectExpr(
        *PLAYER_KEY, "position", "need AS their_need", "week AS seen_in", "points"
    )
    global_totals = observations.groupBy(
        "player_key", "position", "their_need", "seen_in"
    ).agg(F.sum("points").alias("points"), F.count("*").alias("weeks"))
    negated = observations.withColumns({"points": -F.col("points"), "weeks": F.lit(-1)})
    candidates = free_agents.withColumn("advice", F.struct("player_key", "week"))
    cumulative_totals = (
        global_totals.join(
            candidates.select("player_key", "advice").distinct(), "player_key"
        )
        .where("seen_in <= advice.week")
        .groupBy("advice", "position", "their_need")
        .agg(F.sum("points").alias("points"), F.sum("weeks").alias("weeks"))
        .groupBy("advice")
        .agg(
            F.collect_list(F.struct("position", "their_need", "points", "weeks")).alias(
                "totals"
            )
        )
    )
    evidence = (
        salted_join(candidates, cumulative_totals, "advice", "league_key")
        .select(*free_agents.columns, F.inline("totals"))
        .unionByName(
            free_agents.join(negated, PLAYER_KEY)
            .where("seen_in <= week")
            .drop("seen_in")
        )
        .groupBy(*PLAYER_WEEK_KEY, "form", "position", "their_need")
        .agg(F.sum("points").alias("points"), F.sum("weeks").alias("weeks"))
        .where("weeks > 0")
    )
    weight = F.when(F.col("need") == F.col("their_need"), 1.0).otherwise(
        _DISSIMILAR_WEIGHT
    )
    residual = F.sum(weight * (F.col("points") - F.col("weeks") * F.col("form")))
    adjustment = (
        _MAX_EVIDENCE_WEIGHT
        * residual
        / (F.sum(weight * F.col("weeks")) + _HALF_WEIGHT_WEEKS)
    )
    league_needs = needs.groupBy("league_key").agg(F.collect_set("need").alias("needs"))
    return (
        evidence.join(league_needs, "league_key")
        .withColumn("need", F.explode("needs"))
        .groupBy(*PLAYER_WEEK_KEY, "form", "need")
        .agg(
            F.min("position").alias("position"),
            F.round(F.col("form") + adjustment, _DECIMALS).alias("expected_points"),
            F.sum("weeks").alias("evidence_weeks"),
        )
        .drop("form")
    )


def _find_weakest_players(players: DataFrame) -> DataFrame:
    """Find the rostered player with the lowest `form` for each team and position."""
    weakest = F.min(F.struct("form", F.col("player_key").alias("replaces_key")))
    return (
        players.where("team_key IS NOT NULL")
        .groupBy(*TEAM_KEY, "position")
        .agg(weakest.alias("weakest"))
        .select(*TEAM_KEY, "position", "weakest.*")
    )
