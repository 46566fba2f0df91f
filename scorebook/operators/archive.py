"""Archive pruning: identify the saved responses that extraction still needs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.responses import is_ok, judge_responses
from scorebook.sources.schemas import WEEKLY_RESOURCES


def extract_response_subjects(responses: DataFrame) -> DataFrame:
    """Return each response's metadata and, if it is usable, the `subjects` it covers.

    Within a league, resource and week, a subject is a roster's team or one of the players in a
    stats batch. Each season descriptor is a distinct subject; other resources have just one.
    """
    resource = F.col("resource")
    subjects = (
        F.when(resource == "players", F.array_compact("players.player_key"))
        .when(resource == "roster", F.array("team_key"))
        .when(resource == "game", F.array(F.col("response_id").cast("string")))
        .otherwise(F.array(resource))
    )
    with_size = responses.withColumn(
        "body_bytes", F.expr("bigint(coalesce(octet_length(body), 0))")
    )
    return judge_responses(with_size, ["players"]).select(
        "response_id",
        "resource",
        "league_key",
        F.when(resource.isin(WEEKLY_RESOURCES), F.col("week")).alias("week"),
        is_ok().alias("usable"),
        F.when(is_ok(), subjects).alias("subjects"),
        "body_bytes",
    )


def assign_pruning_actions(response_subjects: DataFrame) -> DataFrame:
    """Label each distinct response `kept` (latest for some subject), `superseded` or `unusable`."""
    latest_ids = (
        response_subjects.withColumn("subject", F.explode("subjects"))
        .groupBy("league_key", "resource", "week", "subject")
        .agg(F.max("response_id").alias("response_id"))
        .select("response_id", F.lit(True).alias("needed"))
        .distinct()
    )
    action = (
        "CASE WHEN needed THEN 'kept' WHEN usable THEN 'superseded' ELSE 'unusable' END"
    )
    return (
        response_subjects.drop("subjects")
        .distinct()
        .join(latest_ids, "response_id", "left")
        .selectExpr(
            "response_id", "resource", "league_key", f"{action} AS action", "body_bytes"
        )
    )


def filter_retained_responses(responses: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the deduplicated responses that `assign_pruning_actions` labels `kept`."""
    # Deduplicate first so the join reuses that shuffle and has no hot keys.
    deduped = responses.dropDuplicates(["response_id"])
    return deduped.join(
        actions.where("action = 'kept'").select("response_id"), "response_id"
    )
