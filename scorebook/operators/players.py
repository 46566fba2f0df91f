"""Player stats: from each league's own stat ids to named, zero-filled columns.

Between operators the named stats travel as one array column, `stats`, in the order of a list of
display names. They become separate columns only where a table is written or returned.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.defaults import MASTER_STATS
from scorebook.functions.columns import let, quoted
from scorebook.functions.lookups import build_league_lookups, look_up
from scorebook.functions.numbers import or_zero, total
from scorebook.functions.stat_lists import stat_column_names
from scorebook.sources.schemas import PLAYER_KEY, PLAYER_WEEK_KEY

MASTER_STAT_COLUMNS = tuple(stat_column_names(MASTER_STATS))


def rostered_players(rosters: DataFrame) -> DataFrame:
    """Every player who was ever on a roster, once per league."""
    return rosters.select(PLAYER_KEY).distinct()


def season_points(player_weeks: DataFrame) -> DataFrame:
    """Each player's points over all weeks in a league."""
    return player_weeks.groupBy(PLAYER_KEY).agg(total("points").alias("season_points"))


def explode_stats(player_weeks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per entry of each stat list, with its position and the columns in `keep`."""
    entries = player_weeks.select("*", F.posexplode("stats").alias("stat_pos", "stat"))
    return entries.select(
        *PLAYER_WEEK_KEY, "stat_pos", "stat.stat_id", "stat.value", *keep
    )


def named_stat_values(player_weeks: DataFrame, categories: DataFrame) -> DataFrame:
    """Every stat value with its league's name for it. Unknown ids stay, without a name."""
    names = build_league_lookups(categories, "stat_id", "name", "names")
    values = explode_stats(
        player_weeks.join(names, "league_key", "left"), keep=["names"]
    )
    name = look_up("names", "stat_id").alias("name")
    return values.select(*PLAYER_WEEK_KEY, "stat_pos", "stat_id", name, "value")


def stat_names(categories: DataFrame) -> list[str]:
    """Every stat name that any league defines, sorted. Runs a job over the categories."""
    return sorted(
        name for (name,) in categories.select("name").dropna().distinct().collect()
    )


def pivot_stats(
    player_weeks: DataFrame,
    categories: DataFrame,
    names: Sequence[str] = MASTER_STATS,
    missing: float | None = None,
) -> DataFrame:
    """Replace each stat list by one value per name in `names`, `missing` where there is none.

    The last entry whose id carries a name in the row's league gives that name's value. The pivot
    happens within each row, so stats are never unnested or shuffled one by one.
    """
    if len(set(names)) < len(names):
        raise ValueError("stat names must be distinct")
    wanted = F.from_json(F.lit(json.dumps(list(names))), "array<string>")
    # Where ids share a name, the first stands for the others, which are its aliases.
    first_id = "get(named.stat_id, int(array_position(named.name, {})) - 1)".format
    paired = f"transform(named, stat -> struct(stat.stat_id, {first_id('stat.name')} AS first))"
    leagues = (
        categories.groupBy("league_key")
        .agg(
            F.expr("collect_list(struct(stat_id, name)) AS named"),
            wanted.alias("wanted"),
        )
        .selectExpr(
            "league_key",
            f"transform(wanted, name -> hex({first_id('name')})) AS ids",
            f"map_from_entries(filter({paired}, id -> id.stat_id != id.first)) AS aliases",
        )
    )
    # Searching the reversed lists finds the last entry of a name first. One text of ids, in hex so
    # that they hold no commas, is searched several times faster than an array.
    entry_ids = (
        "transform(reverse(stats.stat_id), id -> hex(coalesce(aliases[id], id)))"
    )
    backwards = f"struct(array_join({entry_ids}, ',', '-') AS ids, reverse(stats.value) AS values)"
    league_ids = F.expr(f"coalesce(ids, array_repeat(string(NULL), {len(names)}))")

    def one_value_per_name(entries: Column) -> Column:
        def value_of(stat_id: Column) -> Column:
            value = F.get(entries["values"], F.find_in_set(stat_id, entries["ids"]) - 1)
            return F.coalesce(value, F.lit(missing))

        return F.transform(league_ids, value_of)

    stats = let(F.expr(backwards), one_value_per_name).alias("stats")
    named = player_weeks.join(leagues, "league_key", "left")
    return named.select(*PLAYER_KEY, "week", "player_name", "points", stats)


def build_player_table(
    player_weeks: DataFrame, categories: DataFrame, names: Sequence[str] = MASTER_STATS
) -> DataFrame:
    """One row per player and week, with zero for missing points and for each missing stat."""
    pivoted = pivot_stats(player_weeks, categories, names, missing=0.0)
    return pivoted.withColumn("points", or_zero("points"))


def spread_stats(
    rows: DataFrame, columns: Sequence[str] = MASTER_STAT_COLUMNS
) -> DataFrame:
    """Put one column per element in place of the `stats` array."""
    spread = [
        f"get(stats, {index}) AS {quoted(name)}" for index, name in enumerate(columns)
    ]
    kept = [quoted(name) for name in rows.columns]
    at = rows.columns.index("stats")
    return rows.selectExpr(*kept[:at], *spread, *kept[at + 1 :])


def gather_stats(
    rows: DataFrame, columns: Sequence[str] = MASTER_STAT_COLUMNS
) -> DataFrame:
    """Undo `spread_stats` on zero-filled rows, which have either all their stats or none."""
    values = ", ".join(map(quoted, columns))
    stats = f"if({quoted(columns[0])} IS NULL, NULL, array({values})) AS stats"
    kept = [quoted(name) for name in rows.columns if name not in columns]
    at = rows.columns.index(columns[0])
    return rows.selectExpr(*kept[:at], stats, *kept[at:])
