"""Streaming ingestion of window responses and current headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.loads.backfill import build_window_rows_by_table
from auditlake.loads.merge import upsert_headers
from auditlake.loads.quarantine import REJECTED_RESPONSES
from auditlake.operators.columns import repartition_small_scan
from auditlake.scratch import staged
from auditlake.sources.envelopes import WINDOW, is_valid_response, validate_responses
from auditlake.streaming.runner import start_stream
from auditlake.warehouse.catalog import Warehouse
from auditlake.warehouse.commits import LoadId


def ingest_windows(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append records from valid responses, quarantine invalid responses, and log every response."""

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        parsed = validate_responses(
            repartition_small_scan(batch), WINDOW, warehouse.settings.environment
        )
        with staged(
            parsed.withColumn("body", F.when(~is_valid_response(), F.col("body")))
        ) as validated:
            rejected = {REJECTED_RESPONSES: validated.where(~is_valid_response())}
            warehouse.append_all(
                rejected | build_window_rows_by_table(validated), load_id
            )

    return start_stream(
        responses,
        warehouse,
        "window_ingest",
        process_batch,
        interval,
        cache_batches=False,
    )


def keep_current_headers(
    headers: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of headers. The merge is idempotent, so a replayed batch needs no load ID."""
    return start_stream(
        headers,
        warehouse,
        "current_headers",
        lambda batch, _: upsert_headers(batch, warehouse),
        interval,
    )
