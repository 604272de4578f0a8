"""Audit service clients: live over HTTP, or replayed from recorded responses.

A service maps a DataFrame of calls to a DataFrame of responses, so calls run on the executors and
are never collected to the driver.
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.times import utc_day
from auditlake.operators.joins import skew_join

_RESPONSE_COLUMNS = ("fetched_at", "response_id", "http_status", "body")


class Service(Protocol):
    """Client interface. Responses include ``response_id``, ``fetched_at``, ``http_status`` and ``body``."""

    def answer_windows(self, calls: DataFrame) -> DataFrame:
        """Add the response columns to each call for a request, site and date range."""

    def answer_snapshots(self, calls: DataFrame) -> DataFrame:
        """Return the responses, with ``snapshot_id`` and ``hco_id``, for one call per ``snapshot_day``."""


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded responses, for reruns and for use without access to the live service."""

    responses: DataFrame

    def answer_windows(self, calls: DataFrame) -> DataFrame:
        """Join each call to its earliest recorded attempt, or nulls if there is none."""
        join_keys = ["request_id", "site_id"]
        first_attempts = self.responses.groupBy(*join_keys).agg(
            F.min(F.struct(*_RESPONSE_COLUMNS)).alias("answer")
        )
        return calls.join(
            first_attempts.select(*join_keys, "answer.*"), join_keys, "left"
        )

    def answer_snapshots(self, calls: DataFrame) -> DataFrame:
        """Join each call to the latest snapshot started that day (including rows past midnight), or nulls."""
        latest_per_day = (
            self.responses.groupBy("snapshot_id")
            .agg(utc_day(F.min("fetched_at")).alias("snapshot_day"))
            .groupBy("snapshot_day")
            .agg(F.max("snapshot_id").alias("snapshot_id"))
        )
        joined_calls = calls.join(latest_per_day, "snapshot_day", "left")
        unmatched_calls = joined_calls.where(F.col("snapshot_id").isNull())
        return skew_join(self.responses, joined_calls, "snapshot_id").unionByName(
            unmatched_calls, allowMissingColumns=True
        )


@dataclass(frozen=True)
class HttpService:
    """HTTP client for one feed of the live service. Failed calls produce a response row and are not retried.

    Attributes:
        url: The feed's endpoint. Windows are requested with POST, the summary with GET.
        connections: Maximum number of concurrent calls across the cluster.
        timeout_seconds: Socket timeout, after which a call is recorded as having no response.
        open_url: Sends a request; override it to use a proxy or another transport.
    """

    url: str
    connections: int = 32
    timeout_seconds: float = 60
    open_url: Callable = urllib.request.urlopen

    def answer_windows(self, calls: DataFrame) -> DataFrame:
        payload = F.struct(
            F.col("site_id").cast("string").alias("site_id"), "from_date", "thru_date"
        )
        responses = self._send(calls, F.to_json(payload))
        return responses.withColumn(
            "response_id", F.xxhash64("request_id", "site_id", "fetched_at")
        )

    def answer_snapshots(self, calls: DataFrame) -> DataFrame:
        """Fetch the summary as one response for all organizations, using the fetch time as its snapshot ID."""
        return self._send(calls, F.lit(None).cast("string")).withColumns(
            {
                "response_id": F.xxhash64("request_id", "fetched_at"),
                "snapshot_id": F.unix_micros("fetched_at"),
                "hco_id": F.lit(None).cast("bigint"),
            }
        )

    def _send(self, calls: DataFrame, payload: Column) -> DataFrame:
        url = self.url
        open_url = self.open_url
        timeout = self.timeout_seconds

        def send_request(
            auth_headers: str, body: str | None
        ) -> tuple[int | None, str | None]:
            request = urllib.request.Request(url, body.encode() if body else None)
            request.add_header("Content-Type", "application/json")
            headers = json.loads(auth_headers)
            # Credentials are for this URL only and must not be forwarded on a redirect.
            for name, value in headers.items() if isinstance(headers, dict) else ():
                request.add_unredirected_header(name, str(value))
            try:
                with open_url(request, timeout=timeout) as response:
                    return response.status, response.read().decode(errors="replace")
            except urllib.error.HTTPError as error:
                return error.code, None
            except (OSError, ValueError, http.client.HTTPException):
                return None, None

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Process one row at a time so a task never holds more than one response body in memory.
            for call in (
                batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
            ):
                status, body = send_request(
                    call["auth_headers"][0].as_py(), call["payload"][0].as_py()
                )
                fetched_at = pa.array(
                    [time.time_ns() // 1000], pa.timestamp("us", "UTC")
                )
                yield (
                    call.append_column("fetched_at", fetched_at)
                    .append_column("http_status", pa.array([status], pa.int32()))
                    .append_column("body", pa.array([body], pa.string()))
                )

        prepared_calls = calls.withColumn("payload", payload).repartition(
            self.connections
        )
        schema = f"{prepared_calls.schema.toDDL()}, fetched_at timestamp, http_status int, body string"
        return prepared_calls.mapInArrow(fetch_partition, schema).drop("payload")
