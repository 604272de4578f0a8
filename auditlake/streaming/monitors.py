"""Streaming monitors for feed health, outages and unanswered requests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.functions.times import (
    DAY,
    day_order,
    timestamp_or_now,
    shift_timestamp,
    utc_week,
)
from auditlake.operators.joins import skew_join
from auditlake.operators.runs import merge_slot_segments, build_slot_segments
from auditlake.quality.feeds import feed_health_daily
from auditlake.schemas import (
    Field,
    Partitioning,
    TableSpec,
    id_block_partitioning,
    required,
)
from auditlake.sources.envelopes import ERROR_TYPES, MASTER, SNAPSHOT, WINDOW, http_ok
from auditlake.streaming.runner import start_stream
from auditlake.warehouse.catalog import Warehouse
from auditlake.warehouse.commits import LoadId
from auditlake.warehouse.table import StoredTable

FEED_HEALTH = TableSpec(
    "feed_health",
    (
        required("feed", "string"),
        required("fetch_day", "date"),
        required("responses", "bigint"),
        required("sound_responses", "bigint"),
        *(required(f"{error_type}_faults", "bigint") for error_type in ERROR_TYPES),
        required("body_bytes", "bigint"),
    ),
)

FETCH_ATTEMPTS = TableSpec(
    "fetch_attempts",
    (
        required("site_id", "bigint"),
        required("response_id", "bigint"),
        required("fetched_at", "timestamp"),
        required("failed", "boolean"),
    ),
    Partitioning("week", "date", "fetched_at", utc_week),
)

FETCH_SEGMENTS = TableSpec(
    "fetch_segments",
    (
        required("site_id", "bigint"),
        required("started_at", "timestamp"),
        required("first_id", "bigint"),
        required("failures", "bigint"),
        Field("last_failed_at", "timestamp"),
        Field("closed_at", "timestamp"),
        required("at_edge", "boolean"),
    ),
    Partitioning("week", "date", "started_at", utc_week),
)

# Runs of consecutive failures of any length, partitioned by recovery week. Open runs use a max-date sentinel.
FAILURE_RUNS = TableSpec(
    "feed_outages",
    (
        required("site_id", "bigint"),
        required("first_response_id", "bigint"),
        required("started_at", "timestamp"),
        required("last_failed_at", "timestamp"),
        required("failures", "bigint"),
        Field("recovered_at", "timestamp"),
    ),
    Partitioning(
        "week",
        "date",
        "recovered_at",
        lambda ts: utc_week(F.coalesce(ts, timestamp_or_now(datetime.max))),
    ),
)

# Each row is either a request, with ``received_at`` set, or a response to one.
REQUEST_EVENTS = TableSpec(
    "request_events",
    (
        required("request_id", "bigint"),
        Field("received_at", "timestamp"),
        Field("fetched_at", "timestamp"),
        Field("ok", "boolean"),
    ),
    id_block_partitioning("request_id"),
)

UNANSWERED_REQUESTS = TableSpec(
    "unanswered_requests",
    (
        required("request_id", "bigint"),
        required("received_at", "timestamp"),
        required("failed_attempts", "bigint"),
        required("deadline", "timestamp"),
    ),
    id_block_partitioning("request_id"),
)


def track_feed_health(
    window: DataFrame,
    summary: DataFrame,
    master: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the daily feed health report. Spark's state store holds one row per feed and day."""

    def process_batch(full_report: DataFrame, load_id: LoadId) -> None:
        # Spark commits its state only when the rows are consumed, so even a replayed batch must be written.
        warehouse.table(FEED_HEALTH).replace(full_report)

    report = feed_health_daily({WINDOW: window, SNAPSHOT: summary, MASTER: master})
    return start_stream(
        report,
        warehouse,
        "feed_health",
        process_batch,
        interval,
        "complete",
        cache_batches=False,
    )


def track_outages(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each site's runs of consecutive failed fetches, including open ones. Read them with :func:`outages`.

    A late response can extend or split an old run, so attempts are retained and aggregated into daily
    segments. A batch cannot affect runs that ended before its earliest week, so only later runs are
    recomputed, using the segments since the earliest of them started.
    """
    attempts_table, segments_table, runs_table = map(
        warehouse.table, (FETCH_ATTEMPTS, FETCH_SEGMENTS, FAILURE_RUNS)
    )

    def list_partitions_since(table: StoredTable, start_week: str) -> list[str]:
        return [
            week
            for week in table.partitions()
            if day_order(week) >= day_order(start_week)
        ]

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        attempts_table.append(batch, load_id)
        if not (batch_weeks := attempts_table.partitions_of(batch)):
            return
        daily_segments = build_slot_segments(
            attempts_table.rows(batch_weeks),
            ["site_id"],
            "fetched_at",
            "response_id",
            F.col("failed"),
            DAY,
        )
        segments_table.replace(daily_segments, batch_weeks)

        sites = batch.select("site_id").distinct()
        first_week = min(batch_weeks, key=day_order)
        affected_weeks = list_partitions_since(runs_table, first_week)
        affected_runs = skew_join(
            runs_table.rows(affected_weeks), sites, "site_id", "semi"
        )
        recompute_from = min(
            segments_table.partitions_of(affected_runs) | batch_weeks, key=day_order
        )
        recomputed_runs = (
            merge_slot_segments(
                skew_join(
                    segments_table.rows(
                        list_partitions_since(segments_table, recompute_from)
                    ),
                    sites,
                    "site_id",
                    "semi",
                ),
                ["site_id"],
            )
            .withColumnsRenamed(
                {"first_id": "first_response_id", "closed_at": "recovered_at"}
            )
            .where(FAILURE_RUNS.partitioning.value >= F.lit(first_week).cast("date"))
        )
        staged_write = runs_table.draft(
            skew_join(
                runs_table.rows(affected_weeks), sites, "site_id", "anti"
            ).unionByName(recomputed_runs)
        )
        runs_table.commit_replace(
            staged_write,
            runs_table.partitions_of(runs_table.read_draft(staged_write)).union(
                affected_weeks
            ),
        )

    stream = responses.withColumn("failed", ~http_ok()).select(FETCH_ATTEMPTS.columns)
    return start_stream(stream, warehouse, "feed_outages", process_batch, interval)


def outages(warehouse: Warehouse, min_failures: int = 2) -> DataFrame:
    """Return the runs with at least ``min_failures`` consecutive failed fetches."""
    return warehouse.read(FAILURE_RUNS).where(F.col("failures") >= min_failures)


def track_unanswered_requests(
    requests: DataFrame,
    responses: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    patience: timedelta = timedelta(minutes=15),
) -> StreamingQuery:
    """Maintain the table of window requests with no successful response within the ``patience`` timeout.

    Only event time is used, so a late-arriving response that was fetched by the deadline still clears
    its request. Read the table with :func:`timed_out_requests`.
    """
    events_table = warehouse.table(REQUEST_EVENTS)
    unanswered_table = warehouse.table(UNANSWERED_REQUESTS)

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        events_table.append(batch, load_id)
        events = events_table.matching(batch)
        partitions = unanswered_table.partitions_of(batch)
        affected_requests = events.where(F.col("received_at").isNotNull()).select(
            "request_id",
            "received_at",
            shift_timestamp("received_at", patience).alias("deadline"),
        )
        outcomes = (
            skew_join(events.drop("received_at"), affected_requests, "request_id")
            .where(F.col("fetched_at").between(F.col("received_at"), F.col("deadline")))
            .groupBy("request_id")
            .agg(
                F.bool_or("ok").alias("answered"), F.count("*").alias("failed_attempts")
            )
        )
        pending_requests = affected_requests.join(outcomes, "request_id", "left").where(
            "answered IS NOT TRUE"
        )
        unchanged_requests = skew_join(
            unanswered_table.rows(partitions), affected_requests, "request_id", "anti"
        )
        unanswered_table.replace(
            unchanged_requests.unionByName(
                pending_requests.drop("answered").fillna({"failed_attempts": 0})
            ),
            partitions,
        )

    stream = (
        requests.where(F.col("feed") == WINDOW.name)
        .select("request_id", "received_at")
        .unionByName(
            responses.select("request_id", "fetched_at", http_ok().alias("ok")),
            allowMissingColumns=True,
        )
    )
    return start_stream(
        stream, warehouse, "unanswered_requests", process_batch, interval
    )


def timed_out_requests(
    warehouse: Warehouse, clock: datetime | None = None
) -> DataFrame:
    """Return unanswered requests past their deadline. Evaluated at read time, so no new batch is needed."""
    return (
        warehouse.read(UNANSWERED_REQUESTS)
        .where(F.col("deadline") < timestamp_or_now(clock))
        .drop("deadline")
    )
