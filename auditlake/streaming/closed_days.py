"""Daily observation counts that are published once and never revised.

A day closes when the watermark reaches its end plus a grace period. The watermark is the latest
``last_updated`` seen so far, which is the header's entry time rather than its observation date, so a
mistyped observation date cannot close days early.

Days are closed only after all pending files have been read, so the results do not depend on file
order or batch size.
"""

from __future__ import annotations

import time
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.functions.text import sql_string
from auditlake.functions.times import (
    DAY,
    WEEK,
    timestamp_or_now,
    shift_timestamp,
    utc_day,
    utc_midnight,
)
from auditlake.schemas import HEADERS, Field, TableSpec, required
from auditlake.streaming.runner import start_stream
from auditlake.warehouse.catalog import Warehouse
from auditlake.warehouse.commits import LoadId, Progress

_SITE_DAY = (required("site_id", "bigint"), required("observation_day", "date"))

CLOSED_DAY_COUNTS = TableSpec(
    "closed_day_counts",
    (
        *_SITE_DAY,
        required("closed_at", "timestamp"),
        required("observations", "bigint"),
    ),
)
LATE_HEADERS = TableSpec("late_headers", HEADERS.fields)
OPEN_OBSERVATIONS = TableSpec(
    "open_day_observations", (*_SITE_DAY, required("observation_id", "bigint"))
)
# The latest entry time seen, and the watermark up to which days have been closed, in microseconds.
WATERMARK_STATE = TableSpec(
    "closed_day_time", (Field("seen", "bigint"), Field("closed", "bigint"))
)


def publish_closed_days(
    headers: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    grace: timedelta = WEEK,
    clock: datetime | None = None,
) -> StreamingQuery:
    """Append the distinct observation count per site and day once the day has closed.

    Headers entered after their day closed, or arriving after it was published, are routed to the
    late headers table. State is retained only for open days. Entry times later than ``clock`` do
    not advance the watermark.

    Blocks while processing the available data, then closes the days that are due. If ``interval``
    is set, this repeats indefinitely.
    """
    spark = warehouse.spark
    open_table = warehouse.table(OPEN_OBSERVATIONS)
    watermark_table = warehouse.table(WATERMARK_STATE)
    entered_at = F.col("last_updated")
    closes_at = _closing_time(grace)

    def read_watermark() -> int | None:
        return watermark_table.rows().agg(F.max("closed")).head()[0]

    def is_closed(watermark: int | None) -> Column:
        return (
            F.lit(False) if watermark is None else F.unix_micros(closes_at) <= watermark
        )

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        is_late = is_closed(read_watermark()) | (closes_at <= entered_at)
        on_time = batch.where(~is_late).select(OPEN_OBSERVATIONS.columns).distinct()
        max_entry_time = batch.where(entered_at <= timestamp_or_now(clock)).agg(
            F.unix_micros(F.max(entered_at)).alias("seen")
        )
        late_headers = batch.where(is_late)
        warehouse.append_all(
            {
                LATE_HEADERS: late_headers,
                OPEN_OBSERVATIONS: on_time,
                WATERMARK_STATE: max_entry_time,
            },
            load_id,
        )

    def publish_counts() -> None:
        if (watermark := read_watermark()) is not None:
            observations = open_table.rows().distinct()
            progress = Progress("closed_until", watermark)
            by_site_day = observations.where(is_closed(watermark)).groupBy(
                "site_id", "observation_day"
            )
            totals = by_site_day.agg(
                closes_at.alias("closed_at"), F.count("*").alias("observations")
            )
            warehouse.table(CLOSED_DAY_COUNTS).append(totals, progress)
            open_table.replace(
                observations.where(~is_closed(watermark)), load_id=progress
            )

    stream = headers.where(
        (F.col("environment") == warehouse.settings.environment)
        & F.col("site_id").isNotNull()
    ).withColumn("observation_day", utc_day("observation_date"))
    # The watermark advances before publishing, so recover any run that stopped between the two steps.
    publish_counts()
    while True:
        query = start_stream(stream, warehouse, "closed_days", process_batch)
        query.awaitTermination()
        watermark_table.replace(
            watermark_table.rows().selectExpr(
                "max(seen) AS seen", "max(seen) AS closed"
            )
        )
        publish_counts()
        if not interval:
            return query
        time.sleep(
            spark.sql(
                f"SELECT unix_seconds(timestamp_seconds(0) + INTERVAL {sql_string(interval)})"
            ).head()[0]
        )


def published_days(warehouse: Warehouse, grace: timedelta = WEEK) -> DataFrame:
    """Return the published counts with the number of late headers per site and day.

    A site and day with only late headers is included with zero observations.
    """
    late_counts = (
        warehouse.read(LATE_HEADERS)
        .groupBy("site_id", utc_day("observation_date").alias("observation_day"))
        .agg(F.count("*").alias("late_headers"))
    )
    published = warehouse.read(CLOSED_DAY_COUNTS).join(
        late_counts, ["site_id", "observation_day"], "full"
    )
    return published.withColumn(
        "closed_at", F.coalesce("closed_at", _closing_time(grace))
    ).fillna(0)


def _closing_time(grace: timedelta) -> Column:
    return shift_timestamp(utc_midnight("observation_day"), DAY + grace)
