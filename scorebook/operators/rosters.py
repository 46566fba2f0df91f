"""Rosters: who held whom, and what those players scored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.lineups import is_starter
from scorebook.sources.schemas import PLAYER_WEEK_KEY, TEAM_KEY, TEAM_WEEK_KEY


def normalize_team_key(rosters: DataFrame) -> DataFrame:
    """Roster rows with the fantasy team under `team_key`, its name in all other tables."""
    return rosters.withColumnRenamed("manager_key", "team_key")


def get_rostered_team_weeks(rosters: DataFrame) -> DataFrame:
    """Every week in which a team has at least one roster row."""
    return normalize_team_key(rosters).select(TEAM_WEEK_KEY).distinct()


def scored_rosters(rosters: DataFrame, player_weeks: DataFrame) -> DataFrame:
    """Roster rows keyed by team, with `starter` and that week's `points`, null if unknown."""
    # Both sides grow with the data. Their compressed files look small enough to broadcast long
    # after the rows have stopped being so.
    points = player_weeks.select(*PLAYER_WEEK_KEY, "points").hint("merge")
    lineups = normalize_team_key(rosters).withColumn("starter", is_starter())
    return lineups.join(points, PLAYER_WEEK_KEY, "left")


def count_weeks_owned(rosters: DataFrame, standings: DataFrame) -> DataFrame:
    """Per league and player name: the roster rows held by a known owner, over all teams.

    Counting by name pools namesakes; `players` tells how many share the name.
    """
    owners = standings.select(*TEAM_KEY, "owner")
    per_team = (
        normalize_team_key(rosters)
        .where(F.col("player_name").isNotNull())
        .groupBy(*TEAM_KEY, "player_name", "player_key")
        .count()
    )
    return (
        per_team.join(owners, TEAM_KEY, "left")
        .groupBy("league_key", "player_name")
        .agg(
            F.expr("sum(if(owner IS NULL, 0, count)) AS total_weeks_owned"),
            F.count_distinct("player_key").alias("players"),
        )
    )
