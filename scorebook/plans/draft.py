"""Draft report jobs."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.analytics import draft as analytics
from scorebook.models import similar_drafts as similarity
from scorebook.operators import draft
from scorebook.sources.store import LeagueStore


def draft_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every draft pick with its owner and player name."""
    store = LeagueStore(spark, data_dir)
    return draft.build_draft_board(
        store.draft_results, store.standings, store.player_weeks
    )


def points_by_draft_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly points for every pick, sorted by draft order."""
    store = LeagueStore(spark, data_dir)
    return draft.sort_by_draft_order(
        draft.build_draft_slot_points(store.draft_results, store.player_weeks)
    )


def top_draft_slots(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first `count` rows of the draft-slot report for each league."""
    store = LeagueStore(spark, data_dir)
    slot_points = draft.build_draft_slot_points(store.draft_results, store.player_weeks)
    return draft.get_first_draft_slots(slot_points, count)


def draft_slot_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of each pick number per season, across all leagues."""
    store = LeagueStore(spark, data_dir)
    return analytics.compute_draft_slot_value(store.draft_results, store.player_weeks)


def average_draft_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's average draft position per season, across all leagues."""
    return analytics.compute_average_draft_position(
        LeagueStore(spark, data_dir).draft_results
    )


def draft_steals_and_busts(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Find the picks in each league that most outperformed or underperformed their draft slot."""
    store = LeagueStore(spark, data_dir)
    return analytics.find_steals_and_busts(
        store.draft_results, store.player_weeks, count
    )


def draft_grade_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize win rates, playoff appearances and titles by draft grade."""
    return analytics.summarize_draft_grade_outcomes(
        LeagueStore(spark, data_dir).standings
    )


def similar_drafts(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.2,
    orderings: int = 32,
    neighbours: int = 32,
) -> DataFrame:
    """Match each team to a team in another league with a similar draft."""
    picks = LeagueStore(spark, data_dir).draft_results
    return similarity.similar_drafts(picks, min_similarity, orderings, neighbours)
