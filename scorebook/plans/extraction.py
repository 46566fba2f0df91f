"""Jobs that validate, extract and archive saved API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.defaults import MAX_WEEK
from scorebook.operators import archive, extract, requests
from scorebook.operators.census import profile_fields, flatten_record_fields
from scorebook.operators.players import explode_stats
from scorebook.operators.responses import (
    decode_responses,
    judge_responses,
    build_recovery_report,
    get_invalid_responses,
)
from scorebook.sources.folders import Location, resolve_output_folder, staged
from scorebook.sources.response_files import ResponseArchive, write_response_files
from scorebook.sources.store import LeagueStore
from scorebook.sources.written import WrittenTable


def load_decoded_responses(
    spark: SparkSession, data_dir: str, *resources: str
) -> DataFrame:
    """Load, validate and decode the saved responses for the given resources."""
    return decode_responses(LeagueStore(spark, data_dir).responses, *resources)


def validate_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate all responses, write `verdicts` and `quarantine`, and return a recovery report."""
    out = resolve_output_folder(spark, out_dir, "validation")
    responses = LeagueStore(spark, data_dir).responses
    validated = (
        WrittenTable(out / "verdicts").replace(judge_responses(responses)).read()
    )
    WrittenTable(out / "quarantine").replace(get_invalid_responses(validated))
    return build_recovery_report(validated)


def extract_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the teams from each league's latest team list."""
    return extract.teams(load_decoded_responses(spark, data_dir, "teams"))


def extract_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each league's latest standings: owner, activity, draft grade and record per team."""
    return extract.standings(load_decoded_responses(spark, data_dir, "standings"))


def extract_scores(
    spark: SparkSession, data_dir: str, max_week: int = MAX_WEEK
) -> DataFrame:
    """Extract weekly matchups, stopping at each league's first missing or invalid scoreboard."""
    return extract.scores(
        load_decoded_responses(spark, data_dir, "scoreboard"), max_week
    )


def extract_rosters(
    spark: SparkSession,
    data_dir: str,
    max_week: int = MAX_WEEK,
    teams: extract.Selection = None,
) -> DataFrame:
    """Extract weekly rosters for one team, a list of teams or, by default, every listed team."""
    return extract.rosters(
        load_decoded_responses(spark, data_dir, "teams", "roster"), max_week, teams
    )


def selected_team_rosters(
    spark: SparkSession, data_dir: str, max_week: int = MAX_WEEK, rank: int = 1
) -> DataFrame:
    """Extract weekly rosters for the teams with the given `rank` in their league's standings."""
    selected_teams = extract_standings(spark, data_dir).where(F.col("rank") == rank)
    return extract.rosters(
        load_decoded_responses(spark, data_dir, "roster"), max_week, selected_teams
    )


def extract_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the picks from each league's latest draft results."""
    return extract.draft_results(
        load_decoded_responses(spark, data_dir, "draftresults")
    )


def extract_stat_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the stat IDs and names from each league's latest settings."""
    return extract.stat_categories(load_decoded_responses(spark, data_dir, "settings"))


def extract_player_points(
    spark: SparkSession, data_dir: str, max_week: int = MAX_WEEK
) -> DataFrame:
    """Extract weekly fantasy points from the latest response containing each player."""
    return extract.player_weeks(
        load_decoded_responses(spark, data_dir, "players"), max_week
    ).drop("stats")


def extract_stat_values(
    spark: SparkSession, data_dir: str, max_week: int = MAX_WEEK
) -> DataFrame:
    """Extract weekly player stats, with one row per entry in the latest stat list."""
    return explode_stats(
        extract.player_weeks(
            load_decoded_responses(spark, data_dir, "players"), max_week
        )
    )


def lost_score_weeks(
    spark: SparkSession, data_dir: str, max_week: int = MAX_WEEK
) -> DataFrame:
    """Find leagues whose score extraction stops early, with the reason and resulting data loss."""
    return requests.find_score_gaps(
        load_decoded_responses(spark, data_dir, "scoreboard"), max_week
    )


def response_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every element path in the valid responses to identify unused and optional fields."""
    return profile_fields(LeagueStore(spark, data_dir).responses)


def flatten_response_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten teams, matchups, picks, players and stat categories to one row per field value."""
    return flatten_record_fields(LeagueStore(spark, data_dir).responses)


def prune_response_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy only the responses needed for extraction and return each response's pruning action.

    The input is not modified. `out_dir` can then be used as the `data_dir` of the extraction jobs.
    """
    store = LeagueStore(spark, data_dir)
    out = resolve_output_folder(spark, out_dir, "pruned")
    with staged(archive.extract_response_subjects(store.responses)) as subjects:
        actions = (
            WrittenTable(out / "actions")
            .replace(archive.assign_pruning_actions(subjects))
            .read()
        )
    retained_responses = archive.filter_retained_responses(
        store.table("api_responses"), actions
    )
    WrittenTable(out / "api_responses.parquet").replace(retained_responses)
    return actions


def compact_response_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the small response files under `data_dir` into one table and return its manifest.

    `out_dir` can then be used as the `data_dir` of batch jobs that read responses.
    """
    out = resolve_output_folder(spark, out_dir, "response-archive")
    compacted = ResponseArchive(out / "api_responses.parquet").pack(
        Location(spark, data_dir)
    )
    return compacted.read().select(
        "response_id",
        "resource",
        "league_key",
        "week",
        "body_bytes",
        "body_sha256",
        "verdict",
    )


def response_file_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each saved response to its own file, then compact the files into an archive.

    Returns each file's size, checksum and validation result as read back, to verify the export.
    """
    out = resolve_output_folder(spark, out_dir, "response-files")
    export_folder = out.new_folder("files")
    write_response_files(LeagueStore(spark, data_dir).responses, export_folder)
    return compact_response_files(spark, export_folder.path, out.path)
