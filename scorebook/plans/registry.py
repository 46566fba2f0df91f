"""Jobs that determine which leagues to pull and which API requests to make."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from scorebook.defaults import MAX_WEEK, PLAYERS_PER_REQUEST, SEASON_YEARS
from scorebook.models import networks
from scorebook.operators import extract, registry, requests
from scorebook.operators.league_filter import LeagueFilter
from scorebook.operators.responses import (
    decode_responses,
    find_leagues_without_ok_response,
)
from scorebook.sources.folders import Scratch, resolve_output_folder
from scorebook.sources.schemas import LEAGUE_RESOURCES, PLAYER_RESOURCES
from scorebook.sources.store import LeagueStore
from scorebook.sources.written import WrittenTable


def find_game_ids(
    spark: SparkSession, data_dir: str, season_years: Mapping[str, str] = SEASON_YEARS
) -> DataFrame:
    """Extract game IDs from saved season descriptors and flag whether each is in `season_years`."""
    games = extract.games(
        decode_responses(LeagueStore(spark, data_dir).responses, "game")
    )
    return registry.extract_game_ids(games, season_years)


def resolve_league_keys(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Resolve the league key for each account and year from the registry."""
    return registry.resolve_league_keys(LeagueStore(spark, data_dir).registry, years)


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every registry entry, with a reason for each one that yields no data."""
    store = LeagueStore(spark, data_dir)
    games = extract.games(decode_responses(store.responses, "game"))
    stored_leagues = store.table("teams").select("league_key").distinct()
    missing_leagues = registry.get_registered_leagues(store.registry).join(
        stored_leagues, "league_key", "left_anti"
    )
    never_pulled = find_leagues_without_ok_response(missing_leagues, store.responses)
    return registry.audit_registry(store.registry, games, never_pulled)


def league_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by shared leagues so their pulls can be planned together."""
    return networks.league_networks(LeagueStore(spark, data_dir).registry)


def player_request_batches(
    spark: SparkSession, data_dir: str, batch_size: int = PLAYERS_PER_REQUEST
) -> DataFrame:
    """Group all players ever rostered in each league into batches for stat requests."""
    return requests.build_player_batches(
        LeagueStore(spark, data_dir).table("rosters"), batch_size
    )


def resume_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_week: int = MAX_WEEK,
) -> DataFrame:
    """Write the pending API requests for every registered league to `outstanding_requests`."""
    store = LeagueStore(spark, data_dir)
    table = WrittenTable(
        resolve_output_folder(spark, out_dir, "resume") / "outstanding_requests"
    )
    with Scratch("resume") as scratch:
        leagues = scratch.hold(registry.get_registered_leagues(store.registry))
        responses = LeagueFilter(leagues).early(store.responses)
        decoded = scratch.hold(
            decode_responses(responses, *LEAGUE_RESOURCES, *PLAYER_RESOURCES)
        )
        return table.replace(
            requests.outstanding_requests(leagues, decoded, max_week)
        ).read()
