"""Fetch and persist the raw responses for loader requests.

Spark would call the service again for every action on the responses, and could get different results.
They are therefore written once, without credentials, and all downstream steps read that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.json_values import string_at, value_at
from auditlake.functions.times import utc_day
from auditlake.schemas import SUMMARY_RESPONSES, WINDOW_RESPONSES
from auditlake.scratch import write_and_reload
from auditlake.sources.envelopes import SNAPSHOT, WINDOW, Feed
from auditlake.sources.service import Service
from auditlake.validation.requests import AUTH_HEADERS, request_rule
from auditlake.validation.rules import with_parsed_documents

_SITE_ID_PATTERN = r"\A[0-9]{1,18}\z"


def window_calls(requests: DataFrame) -> DataFrame:
    """Return one call per accepted window request and distinct numeric site ID in its list.

    The service interprets the dates, so they pass through unchanged. The range is never split,
    since that could drop or duplicate a day at the boundary.
    """
    request_params = _accepted_requests(requests, WINDOW).select(
        "request_id",
        AUTH_HEADERS,
        *[
            F.expr(string_at(key)).alias(key)
            for key in ("site_ids", "from_date", "thru_date")
        ],
    )
    tokens = F.transform(F.split("site_ids", ","), lambda token: F.trim(token))
    site_ids = F.filter(tokens, lambda token: token.rlike(_SITE_ID_PATTERN)).cast(
        "array<bigint>"
    )
    return (
        request_params.dropna()
        .withColumn("site_id", F.explode(F.array_distinct(site_ids)))
        .drop("site_ids")
    )


def snapshot_calls(requests: DataFrame) -> DataFrame:
    """Return one call for the latest accepted summary request of each UTC day."""
    latest_request = F.max(F.struct("received_at", "request_id", AUTH_HEADERS))
    return (
        _accepted_requests(requests, SNAPSHOT)
        .groupBy(utc_day("received_at").alias("snapshot_day"))
        .agg(latest_request.alias("last"))
        .select("snapshot_day", "last.request_id", f"last.{AUTH_HEADERS}")
    )


def fetch_windows(requests: DataFrame, service: Service, path: str) -> DataFrame:
    """Call the service for the window requests and write the responses to a new directory."""
    responses = service.answer_windows(window_calls(requests))
    return write_and_reload(responses.select(WINDOW_RESPONSES.columns), path)


def fetch_snapshots(requests: DataFrame, service: Service, path: str) -> DataFrame:
    """Call the service for the summary requests and write the responses to a new directory."""
    responses = service.answer_snapshots(snapshot_calls(requests))
    return write_and_reload(
        responses.select("request_id", "snapshot_day", *SUMMARY_RESPONSES.columns), path
    )


def _accepted_requests(requests: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's requests that pass validation. A request without auth headers never triggers a call."""
    return (
        with_parsed_documents(requests.where(F.col("feed") == feed.name))
        .where(f"{request_rule()} IS NULL")
        .withColumn(AUTH_HEADERS, F.to_json(F.expr(value_at(AUTH_HEADERS))))
    )
