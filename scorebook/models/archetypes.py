"""Identify player archetypes by clustering average stat lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.players import build_player_table
from scorebook.sources.folders import materialize

# One defining stat per archetype: passer, runner, deep and short receiver, kicker, defence.
ARCHETYPE_STATS = (
    "Passing Yards",
    "Rushing Yards",
    "Receiving Yards",
    "Receptions",
    "Point After Attempt Made",
    "Sack",
)
_AXES = range(len(ARCHETYPE_STATS))

Centres = dict[int, list[float]]


def cluster_player_archetypes(
    player_weeks: DataFrame, categories: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return each player's stat line count (`lines`), `cluster` and `distance` from its centre.

    Runs k-means, initially assigning players by their highest standardised stat. This makes the
    result deterministic and aligns cluster ids with `ARCHETYPE_STATS`. Each iteration improves the
    assignment, until the fraction of players that would be reassigned is at most `tolerance`.
    """
    players = _build_standardised_profiles(player_weeks, categories)
    cluster = (F.array_position("profile", F.array_max("profile")) - 1).cast("int")
    centres, _ = _compute_cluster_means(players, cluster, cluster)
    while centres:
        new_cluster = _nearest_cluster(centres)
        new_centres, reassigned_fraction = _compute_cluster_means(
            players, new_cluster, cluster
        )
        if reassigned_fraction <= tolerance:
            break
        cluster, centres = new_cluster, new_centres
    return players.withColumn("cluster", cluster).select(
        "player_key",
        "lines",
        "cluster",
        F.get(_centre_distances(centres), "cluster").alias("distance"),
    )


def _build_standardised_profiles(
    player_weeks: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each player's mean stats as a `profile` array of z-scores across all players."""
    means = materialize(
        build_player_table(player_weeks, categories, ARCHETYPE_STATS)
        .groupBy("player_key")
        .agg(
            F.count("*").alias("lines"),
            F.array(*(F.avg(F.col("stats")[axis]) for axis in _AXES)).alias("means"),
        ),
        "player-means",
    )
    stats = [F.col("means")[axis] for axis in _AXES]
    scaling_params = means.agg(
        *(F.struct(F.avg(stat), F.stddev_pop(stat)) for stat in stats)
    ).first()
    profile = [
        # Treat a stat as constant if its standard deviation is only floating-point error.
        (stat - mean) / stddev if stddev and stddev > 1e-12 * abs(mean) else F.lit(0.0)
        for stat, (mean, stddev) in zip(stats, scaling_params)
    ]
    return means.select("player_key", "lines", F.array(*profile).alias("profile"))


def _compute_cluster_means(
    players: DataFrame, cluster: Column, prev_cluster: Column
) -> tuple[Centres, float]:
    """Return the centre of each non-empty cluster and the fraction of players reassigned."""
    clusters = (
        players.select(
            "profile", cluster.alias("cluster"), prev_cluster.alias("earlier")
        )
        .groupBy("cluster")
        .agg(
            F.array(*(F.avg(F.col("profile")[axis]) for axis in _AXES)).alias("centre"),
            F.count("*").alias("players"),
            F.count_if(F.col("cluster") != F.col("earlier")).alias("moved"),
        )
        .collect()
    )
    n_reassigned, n_players = (
        sum(row[name] for row in clusters) for name in ("moved", "players")
    )
    return {row.cluster: row.centre for row in clusters}, n_reassigned / max(
        n_players, 1
    )


def _centre_distances(centres: Centres) -> Column:
    """Return a player's Euclidean distance to each cluster centre, or null for an empty cluster."""

    def distance(centre: Column) -> Column:
        squared_diffs = F.zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    centres_col = F.lit([centres.get(cluster) for cluster in _AXES]).cast(
        "array<array<double>>"
    )
    return F.transform(centres_col, distance)


def _nearest_cluster(centres: Centres) -> Column:
    distances = _centre_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
