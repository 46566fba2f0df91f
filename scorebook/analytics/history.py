"""Change history across pulls.

These reports read every pull, not just the latest, and the number of pulls is unbounded: a league
can be fetched continuously, and a player appears in every league. To limit skew, each ordered
window is split into blocks that are processed in parallel and then merged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.analytics.windows import with_run_number
from scorebook.functions.keys import player_id
from scorebook.functions.numbers import number, or_zero
from scorebook.functions.stat_lists import effective_stats, numeric_stats
from scorebook.operators.league_filter import MAX_BROADCAST_LEAGUES, LeagueFilter
from scorebook.operators.rows import lookup_join, with_columns_evaluated_once
from scorebook.sources.folders import materialize
from scorebook.sources.schemas import PLAYER_WEEK_KEY

_SECONDS_PER_DAY = 86_400


def _pair_consecutive_versions(pulls: DataFrame, rows_per_block: int) -> DataFrame:
    """Pair each version of a player-week (`new`) with the previously pulled version (`old`)."""
    repulled_leagues = materialize(
        pulls.groupBy("league_key")
        .agg(
            F.min("pull_id").alias("first_pull"),
            F.max("pull_id").alias("last_pull"),
            F.ceil(F.count("*") / rows_per_block).alias("blocks"),
        )
        .where("first_pull < last_pull"),
        "repulled-leagues",
    )
    # These leagues each exceed `rows_per_block` rows, so there are few even at ten trillion rows.
    oversized_leagues = repulled_leagues.where("blocks > 1")
    oversized_count = oversized_leagues.count()
    if oversized_count <= MAX_BROADCAST_LEAGUES:
        oversized_leagues = F.broadcast(oversized_leagues)
    block = F.width_bucket("pull_id", "first_pull", "last_pull", "blocks")
    versions = (
        LeagueFilter(repulled_leagues.select("league_key"))
        .early(pulls)
        .join(oversized_leagues, "league_key", "left")
        .groupBy(*PLAYER_WEEK_KEY, "pull_id", "blocks", block.alias("block"))
        .agg(F.any_value(F.struct("pull_id", "points", "stats")).alias("new"))
    )
    block_window = Window.partitionBy(*PLAYER_WEEK_KEY, "block").orderBy("pull_id")
    within_block_pairs = versions.select(
        *PLAYER_WEEK_KEY, "new", F.lag("new").over(block_window).alias("old")
    )
    if not oversized_count:
        return within_block_pairs.where("old IS NOT NULL")
    cross_block_window = Window.partitionBy(PLAYER_WEEK_KEY).orderBy("block")
    cross_block_pairs = (
        versions.where("blocks > 1")
        .groupBy(*PLAYER_WEEK_KEY, "block")
        .agg(
            F.min_by("new", "pull_id").alias("new"),
            F.max_by("new", "pull_id").alias("last"),
        )
        .select(
            *PLAYER_WEEK_KEY, "new", F.lag("last").over(cross_block_window).alias("old")
        )
    )
    return within_block_pairs.unionByName(cross_block_pairs).where("old IS NOT NULL")


def stat_corrections(pulls: DataFrame, rows_per_block: int = 10_000_000) -> DataFrame:
    """Return every change to a player-week's points or stats between consecutive pulls.

    `pulls` contains raw `player_weeks` rows. Values are compared numerically and missing values
    count as zero, so `7` equals `7.00` and a name change is not a correction.
    """
    candidate_changes = _pair_consecutive_versions(pulls, rows_per_block).where(
        "NOT (old.points <=> new.points AND old.stats <=> new.stats)"
    )
    versions = ("old", "new")
    typed = with_columns_evaluated_once(
        candidate_changes,
        {
            **{
                f"{version}_points": or_zero(number(f"{version}.points"))
                for version in versions
            },
            **{
                f"{version}_stats": numeric_stats(F.nvl(f"{version}.stats", F.array()))
                for version in versions
            },
        },
    )
    old_stats, new_stats = (effective_stats(f"{version}_stats") for version in versions)
    symmetric_diff = F.array_except(
        F.array_union(old_stats, new_stats), F.array_intersect(old_stats, new_stats)
    )
    changed_stats = F.sort_array(F.array_distinct(symmetric_diff.stat_id))
    return (
        with_columns_evaluated_once(typed, {"changed_stats": changed_stats})
        .where("old_points != new_points OR size(changed_stats) > 0")
        .selectExpr(
            *PLAYER_WEEK_KEY,
            "new.pull_id",
            "old.pull_id AS previous_pull_id",
            "old_points",
            "new_points",
            "changed_stats",
        )
    )


def _merge_periods(periods: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge consecutive periods with the same team within each group."""
    return (
        with_run_number(periods, group_cols, ["valid_from"], "team_name")
        .groupBy(*group_cols, "run", "team_name")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.sum("observations").alias("observations"),
        )
    )


def build_pro_team_history(pulls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each player's professional team from raw `rosters` rows.

    A pull reports the player's team as of the pull time, regardless of the week requested, so
    pull timestamps are used as effective dates.
    """
    observations = (
        pulls.where(F.col("team_name").isNotNull())
        .select(player_id().alias("player_id"), "pulled_at", "team_name")
        .groupBy("player_id", "pulled_at")
        .agg(F.min("team_name").alias("team_name"))
        .selectExpr(
            "player_id",
            "team_name",
            f"unix_seconds(pulled_at) div {_SECONDS_PER_DAY} AS day",
            "pulled_at AS valid_from",
            "pulled_at AS last_seen",
            "1 AS observations",
        )
    )
    periods = _merge_periods(
        _merge_periods(observations, ["player_id", "day"]), ["player_id"]
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("player_id").orderBy("valid_from")
    )
    return periods.withColumn("valid_to", valid_to).select(
        "player_id", "valid_from", "valid_to", "last_seen", "team_name", "observations"
    )


def repair_pro_teams(rosters: DataFrame, pulls: DataFrame) -> DataFrame:
    """Set each roster row's `team_name` to the earliest value reported for that player and week.

    The earliest pull of a week, across all leagues, is closest in time to that week. The original
    value is preserved in `reported_team`, and `evidence_at` is the earliest pull's timestamp.
    """
    join_key = F.struct("player_key", "week").alias("real_game")
    earliest_teams = materialize(
        pulls.where(F.col("team_name").isNotNull())
        .groupBy(join_key)
        .agg(F.min(F.struct("pulled_at", "team_name")).alias("earliest")),
        "earliest-teams",
    )
    joined = lookup_join(
        rosters.select("*", join_key), earliest_teams, "real_game", "league_key"
    )
    repaired = joined.withColumns(
        {
            "reported_team": F.col("team_name"),
            "team_name": F.coalesce("earliest.team_name", "team_name"),
            "evidence_at": F.col("earliest.pulled_at"),
        }
    )
    return repaired.select(*rosters.columns, "reported_team", "evidence_at")
