"""Validate and decode saved responses. Each body is parsed once, in the task that reads it."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.defaults import STATUS_OK, STATUS_RATE_LIMITED, STATUS_SERVER_ERROR
from scorebook.functions.xml import (
    BODY_ERROR_TYPES,
    strip_leading_whitespace,
    classify_document,
    parse_document,
    is_parsed_successfully,
)
from scorebook.operators.league_filter import LeagueFilter
from scorebook.operators.league_split import LeagueSplit, estimate_response_rows
from scorebook.operators.rows import salted_join, with_columns_evaluated_once
from scorebook.sources.folders import materialize
from scorebook.sources.schemas import REQUEST_KEY, RESOURCES, WEEKLY_RESOURCES


def is_ok() -> Column:
    """Return whether a response passed validation."""
    return F.col("verdict") == "ok"


def is_rate_limited() -> Column:
    """Return whether an attempt was rate limited."""
    return F.col("status") == STATUS_RATE_LIMITED


def is_server_error() -> Column:
    """Return whether an attempt failed with a server error other than rate limiting."""
    return (F.col("status") >= STATUS_SERVER_ERROR) & ~is_rate_limited()


def is_bad_request() -> Column:
    """Return whether a request has an unknown resource or is missing a required parameter."""
    resource = F.col("resource")
    return (
        ~resource.isin(*RESOURCES)
        | (F.col("league_key").isNull() & (resource != "game"))
        | (F.col("week").isNull() & resource.isin(*WEEKLY_RESOURCES))
        | (F.col("team_key").isNull() & (resource == "roster"))
    )


def with_attempt_verdict(responses: DataFrame) -> DataFrame:
    """Add a `verdict` for invalid requests and failure statuses, leaving it null otherwise."""
    verdict = (
        F.when(is_bad_request(), "bad_request")
        .when(is_rate_limited(), "rate_limited")
        .when(is_server_error(), "server_error")
        .when(~F.col("status").eqNullSafe(STATUS_OK), "failed")
    )
    return responses.withColumn("verdict", verdict)


def validate_bodies(df: DataFrame, decode_resources: Sequence[str] = ()) -> DataFrame:
    """Fill each null `verdict` by validating the row's `body` against its `resource`.

    Adds a column of parsed content for each of `decode_resources`, named after the resource.
    Bodies of other resources are only validated, which takes less than half the time.
    """
    resource, text = F.col("resource"), F.col("_text")
    pending_body = F.when(
        F.col("verdict").isNull(), strip_leading_whitespace(F.col("body"))
    )
    parsed_columns = {
        f"_{name}": F.when(
            resource == name, parse_document(text, RESOURCES[name].fields)
        )
        for name in decode_resources
    }
    is_decoded = reduce(
        or_,
        (is_parsed_successfully(F.col(name)) for name in parsed_columns),
        F.lit(False),
    )
    section = F.coalesce(
        *(F.when(resource == name, spec.section) for name, spec in RESOURCES.items())
    )
    output_columns = {
        "verdict": F.coalesce("_earlier", classify_document(text, section, is_decoded)),
        **{name: F.col(f"_{name}.{RESOURCES[name].path}") for name in decode_resources},
    }
    parsed = df.withColumn("_text", pending_body).withColumns(parsed_columns)
    validated = with_columns_evaluated_once(
        parsed.withColumnRenamed("verdict", "_earlier"), output_columns
    )
    return validated.drop("_text", "_earlier", *parsed_columns)


def judge_responses(
    responses: DataFrame, decode_resources: Sequence[str] = ()
) -> DataFrame:
    """Validate each response and add its `verdict`. Only invalid responses retain their `body`.

    The verdict is the first match among `bad_request`, `rate_limited`, `server_error`,
    `failed` (any other non-200 status), `empty`, `malformed`, `error_document` and `ok`.
    """
    validated = validate_bodies(with_attempt_verdict(responses), decode_resources)
    return validated.withColumn("body", F.when(~is_ok(), F.col("body")))


def decode_responses(responses: DataFrame, *resources: str) -> DataFrame:
    """Validate the responses for `resources` and decode each into a column named after its resource."""
    return judge_responses(
        responses.where(F.col("resource").isin(*resources)), resources
    )


def decode_by_league(responses: DataFrame, *resources: str) -> DataFrame:
    """Decode responses and partition them by league. Triggers a sizing job that parses no bodies."""
    sizes = estimate_response_rows(responses.where(F.col("resource").isin(*resources)))
    return LeagueSplit.measure(sizes).gather(decode_responses(responses, *resources))


def find_leagues_without_ok_response(
    leagues: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the leagues with no `ok` response. `leagues` must contain distinct league keys.

    Team lists are checked first because they are small and eliminate nearly every league. Other
    response bodies are parsed only for the remaining leagues.
    """
    is_team_list = F.col("resource") == "teams"
    for attempts in (responses.where(is_team_list), responses.where(~is_team_list)):
        leagues = materialize(leagues, "unanswered")
        ok_responses = judge_responses(LeagueFilter(leagues).early(attempts)).where(
            is_ok()
        )
        leagues = leagues.join(
            ok_responses.select("league_key").distinct(), "league_key", "left_anti"
        )
    return leagues


def get_invalid_responses(validated: DataFrame) -> DataFrame:
    """Return the distinct invalid responses to quarantine, with their body and verdict."""
    columns = ["response_id", "fetched_at", *REQUEST_KEY, "status", "body", "verdict"]
    return validated.where(~is_ok()).select(columns).distinct()


def get_failed_attempts(responses: DataFrame) -> DataFrame:
    """Return responses with an invalid request or a failure status, without parsing bodies."""
    return get_invalid_responses(with_attempt_verdict(responses))


def get_invalid_body_responses(validated: DataFrame) -> DataFrame:
    """Return responses that passed the request and status checks but failed body validation."""
    return get_invalid_responses(
        validated.where(F.col("verdict").isin(*BODY_ERROR_TYPES))
    )


def build_recovery_report(validated: DataFrame) -> DataFrame:
    """Return one row per response with its verdict and, for failures, whether a retry succeeded."""
    # Wrap the request key in a struct for null-safe comparison.
    attempts = validated.select(
        "response_id", "verdict", F.struct(*REQUEST_KEY).alias("request")
    )
    attempts = attempts.distinct()
    successes = attempts.where(is_ok())
    latest_successes = successes.groupBy("request").agg(
        F.max("response_id").alias("last_ok_id")
    )
    failures = salted_join(
        attempts.where(~is_ok()), latest_successes, "request", "response_id"
    )
    failures = failures.withColumn(
        "recovered", F.expr("coalesce(last_ok_id > response_id, false)")
    )
    return failures.unionByName(successes, allowMissingColumns=True).select(
        "response_id", "request.resource", "request.league_key", "verdict", "recovered"
    )
