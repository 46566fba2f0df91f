"""Report jobs for rosters, lineups and roster moves."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.analytics import history, lineups, ownership
from scorebook.models import predictions, waivers
from scorebook.operators import rosters
from scorebook.sources.folders import resolve_output_folder
from scorebook.sources.schemas import STORED_KEYS
from scorebook.sources.store import LeagueStore
from scorebook.sources.written import WrittenTable


def weeks_owned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weeks owned per league and player name, and the players sharing that name."""
    store = LeagueStore(spark, data_dir)
    return rosters.count_weeks_owned(store.rosters, store.standings)


def ownership_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration, starts and points of each player's stints with each owner."""
    store = LeagueStore(spark, data_dir)
    return ownership.compute_roster_stints(
        store.rosters, store.standings, store.player_weeks
    )


def roster_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive adds, drops and transfers from consecutive weekly rosters."""
    return ownership.moves(LeagueStore(spark, data_dir).rosters)


def trade_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trade and which side gained more starter points from it."""
    store = LeagueStore(spark, data_dir)
    return ownership.compute_trade_outcomes(store.rosters, store.player_weeks)


def points_by_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each team's starter points by source: own picks, other teams' picks or undrafted."""
    store = LeagueStore(spark, data_dir)
    return ownership.sum_points_by_acquisition(
        store.rosters, store.draft_results, store.player_weeks
    )


def player_ownership_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly share of leagues in which each player is rostered and started."""
    return ownership.compute_ownership_rates(LeagueStore(spark, data_dir).rosters)


def approx_player_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write weekly `reach_sketches` and use them to estimate each player's distinct team count."""
    sketches = ownership.build_weekly_reach_sketches(
        LeagueStore(spark, data_dir).table("rosters")
    )
    table = WrittenTable(
        resolve_output_folder(spark, out_dir, "reach") / "reach_sketches"
    )
    return ownership.estimate_player_reach(table.replace(sketches).read())


def lineup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each weekly lineup: starter and bench points, byes and best bench player."""
    store = LeagueStore(spark, data_dir)
    return lineups.build_lineup_report(store.rosters, store.player_weeks)


def optimal_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's optimal weekly lineup and its points margin over the actual lineup."""
    store = LeagueStore(spark, data_dir)
    return lineups.compute_optimal_lineups(store.rosters, store.player_weeks)


def frequent_starter_pairs(
    spark: SparkSession, data_dir: str, support_denominator: int = 100
) -> DataFrame:
    """Find the pairs of players most often started together in a season."""
    return lineups.find_frequent_starter_pairs(
        LeagueStore(spark, data_dir).rosters, support_denominator
    )


def pro_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dated history of each player's professional team."""
    return history.build_pro_team_history(LeagueStore(spark, data_dir).table("rosters"))


def repair_pro_teams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `repaired_rosters` with the pro team as of each week, and return the changed rows."""
    store = LeagueStore(spark, data_dir)
    table = WrittenTable(
        resolve_output_folder(spark, out_dir, "repair") / "repaired_rosters"
    )
    table.replace(history.repair_pro_teams(store.rosters, store.table("rosters")))
    changed_rows = table.read().where("team_name IS DISTINCT FROM reported_team")
    return changed_rows.selectExpr(
        *STORED_KEYS["rosters"],
        "reported_team",
        "team_name AS repaired_team",
        "evidence_at"
    )


def drop_risk_model(
    spark: SparkSession, data_dir: str, train_through: int = 9
) -> DataFrame:
    """Predict the probability that each rostered player leaves their team by the next week."""
    store = LeagueStore(spark, data_dir)
    return predictions.predict_drop_risk(
        store.rosters, store.player_weeks, train_through
    )


def waiver_recommendations(
    spark: SparkSession, data_dir: str, count: int = 3, through_week: int | None = None
) -> DataFrame:
    """Recommend free agents for each team based on similar teams' pickups in other leagues."""
    store = LeagueStore(spark, data_dir)
    return waivers.waiver_recommendations(
        store.rosters, store.player_weeks, count, through_week
    )
