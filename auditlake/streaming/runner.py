"""Run streaming queries that apply each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from auditlake.warehouse.catalog import Warehouse
from auditlake.warehouse.commits import Progress


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, Progress], None],
    interval: str | None = None,
    output_mode: str = "append",
    cache_batches: bool = True,
) -> StreamingQuery:
    """Call ``apply_batch(batch_df, load_id)`` for each micro-batch, resuming from the checkpoint.

    The query triggers every ``interval``, such as ``"1 minute"``; without one it processes the
    available data and stops. An interrupted batch is replayed with the same rows and load ID, so
    tables that already committed it skip it. The checkpoint is stored inside the warehouse to keep
    it consistent with the tables.

    Batches are cached to avoid rereading their files on every action. Set ``cache_batches=False``
    for jobs that use each batch only once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Cleanup of folders replaced by the previous batch is deferred until now for in-flight readers.
        warehouse.remove_own_retired_folders()
        try:
            apply_batch(
                batch_df.persist() if cache_batches else batch_df,
                Progress(name, batch_id),
            )
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.folder.path}/stream_progress/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
