"""Build the JSON replies returned to callers of the window and summary loaders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.times import utc_day
from auditlake.loads.audit import summarize_snapshots
from auditlake.operators.joins import skew_join
from auditlake.sources.envelopes import (
    SNAPSHOT,
    WINDOW,
    Feed,
    is_valid_response,
    validate_responses,
)
from auditlake.validation.requests import request_rule
from auditlake.validation.rules import with_parsed_documents

# Error message prefix for each loader. Callers match on these strings.
ERROR_PREFIXES = {
    WINDOW.name: "Observation details processing failed: ",
    SNAPSHOT.name: "Observation summary processing failed: ",
}
NO_RESPONSE = "no response"


def error_text(feed: Feed, reason: Column) -> Column:
    """Return the caller-facing error message, or null if ``reason`` is null."""
    return F.concat(F.lit(ERROR_PREFIXES[feed.name]), reason).alias("error")


def reply_json(feed: Feed, reason: Column) -> Column:
    """``{"success":true}``, or ``false`` with an ``error`` if there is a reason."""
    reply = F.struct(reason.isNull().alias("success"), error_text(feed, reason))
    return F.to_json(reply, {"ignoreNullFields": "true"})


def validate_requests(requests: DataFrame, feed: Feed) -> DataFrame:
    """Validate a feed's requests, adding any validation error as ``refusal`` and dropping the bodies."""
    return (
        with_parsed_documents(requests.where(F.col("feed") == feed.name))
        .withColumn("refusal", F.expr(request_rule())["message"])
        .drop("body", "document")
    )


def window_replies(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Build replies to window requests, which succeed if the latest response for each site is valid.

    Otherwise the reply reports the error from the failed site with the lowest ID.
    """
    outcomes = (
        validate_responses(responses, WINDOW)
        .groupBy("request_id", "site_id")
        .agg(F.max_by("fault", F.struct("fetched_at", "response_id")).alias("fault"))
        .groupBy("request_id")
        .agg(
            F.min_by("fault", F.when(~is_valid_response(), F.col("site_id"))).alias(
                "fault"
            )
        )
    )
    return _build_replies(requests, WINDOW, outcomes, "request_id")


def snapshot_replies(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Build replies to summary requests, which succeed if the latest snapshot for their UTC day is valid.

    A snapshot's day is the ``snapshot_day`` it was fetched for or, if the responses lack that column,
    the day of its earliest ``fetched_at``.
    """
    day = F.min(
        "snapshot_day" if "snapshot_day" in responses.columns else utc_day("fetched_at")
    )
    outcomes = (
        summarize_snapshots(validate_responses(responses, SNAPSHOT), day.alias("day"))
        .groupBy("day")
        .agg(F.max_by("fault", "snapshot_id").alias("fault"))
    )
    return _build_replies(
        requests.withColumn("day", utc_day("received_at")), SNAPSHOT, outcomes, "day"
    )


def _build_replies(
    requests: DataFrame, feed: Feed, outcomes: DataFrame, join_key: str
) -> DataFrame:
    validated = validate_requests(requests, feed)
    reason = F.coalesce(
        "refusal", F.when(F.col("answered").isNull(), NO_RESPONSE), "fault"
    )
    return skew_join(
        validated, outcomes.withColumn("answered", F.lit(True)), join_key, "left"
    ).select(
        "request_id",
        reason.isNull().alias("success"),
        reason.alias("reason"),
        reply_json(feed, reason).alias("reply"),
    )
