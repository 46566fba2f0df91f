"""Column expressions for league keys, player keys and owner identity.

A league key is `<game id>.l.<league id>` and a player key is `<game id>.p.<player id>`. The game id
identifies a season; league ids and player ids are stable across seasons.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorebook.defaults import HIDDEN_OWNER, SEASON_YEARS
from scorebook.functions.columns import ColumnOrName, as_column

_LEAGUE_SEPARATOR = ".l."
_PLAYER_SEPARATOR = ".p."


def make_league_key(game: ColumnOrName, league: ColumnOrName) -> Column:
    """Build a league key from a game id and a league id; null if either is null."""
    return F.concat(game, F.lit(_LEAGUE_SEPARATOR), league)


def game_id(league_key: ColumnOrName = "league_key") -> Column:
    """Extract the game id (season) from a league key."""
    return F.substring_index(league_key, _LEAGUE_SEPARATOR, 1)


def league_id(league_key: ColumnOrName = "league_key") -> Column:
    """Extract the season-independent league id from a league key."""
    return F.substring_index(league_key, _LEAGUE_SEPARATOR, -1)


def player_game_id(player_key: ColumnOrName = "player_key") -> Column:
    """Extract the game id (season) from a player key."""
    return F.substring_index(player_key, _PLAYER_SEPARATOR, 1)


def player_id(player_key: ColumnOrName = "player_key") -> Column:
    """Extract the season-independent player id from a player key."""
    return F.substring_index(player_key, _PLAYER_SEPARATOR, -1)


def in_season(game: str) -> Column:
    """Check whether a row's league is in a season. The prefix filter is pushed down to Parquet."""
    return F.col("league_key").startswith(game) & (game_id() == game)


def league_year(
    game: ColumnOrName, season_years: Mapping[str, str] = SEASON_YEARS
) -> Column:
    """Map a game id to its season year, falling back to the id itself if it is unknown."""
    game = as_column(game)
    if not season_years:
        return game
    year_map = F.map_from_arrays(
        F.lit(list(season_years)), F.lit(list(season_years.values()))
    )
    return F.coalesce(F.try_element_at(year_map, game), game)


def owner_identity(nickname: ColumnOrName = "owner") -> Column:
    """Normalize a nickname to lowercase for matching across seasons; null if it is hidden."""
    return F.nullif(F.lower(nickname), F.lit(HIDDEN_OWNER))
