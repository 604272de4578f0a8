"""Generate alerts for failed questions by joining the header and detail streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.audits import is_finding, is_scorable
from auditlake.schemas import Field, TableSpec, id_block_partitioning, required
from auditlake.scratch import staged
from auditlake.streaming.runner import start_stream
from auditlake.warehouse.catalog import Warehouse
from auditlake.warehouse.commits import LoadId

FINDING_ALERTS = TableSpec(
    "finding_alerts",
    tuple(
        required(name, "bigint")
        for name in ("site_id", "tracer_id", "observation_id", "question_id")
    ),
)

# Each row holds one side of the join: a header's site and checklist, or a failed question.
ALERT_JOIN_STATE = TableSpec(
    "finding_alert_halves",
    (
        required("observation_id", "bigint"),
        Field("site_id", "bigint"),
        Field("tracer_id", "bigint"),
        Field("question_id", "bigint"),
    ),
    id_block_partitioning("observation_id"),
)


def raise_finding_alerts(
    headers: DataFrame,
    details: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per failed question as soon as both its detail row and its header have arrived.

    They may arrive in either order, with any delay. An alert is emitted only in the batch that
    first completes the join, so there is no need to deduplicate against past alerts.
    """
    state_table = warehouse.table(ALERT_JOIN_STATE)

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        merged = (
            batch.withColumn("is_new", F.lit(True))
            .unionByName(state_table.matching(batch).withColumn("is_new", F.lit(False)))
            .groupBy(ALERT_JOIN_STATE.columns)
            .agg(F.bool_and("is_new").alias("is_new"))
        )
        with staged(merged) as join_state:
            header_rows = join_state.where(F.col("site_id").isNotNull()).drop(
                "question_id"
            )
            finding_rows = join_state.where(F.col("question_id").isNotNull()).select(
                "observation_id", "question_id", F.col("is_new").alias("newly_failed")
            )
            alerts = finding_rows.join(header_rows, "observation_id").where(
                "is_new OR newly_failed"
            )
            # Commit alerts first: once the join state is stored, a replay would not see its rows as new.
            warehouse.append_all(
                {FINDING_ALERTS: alerts, ALERT_JOIN_STATE: join_state.where("is_new")},
                load_id,
            )

    in_environment = F.col("environment") == warehouse.settings.environment
    headers_with_site = headers.where(in_environment & F.col("site_id").isNotNull())
    findings = details.where(in_environment & is_scorable() & is_finding())
    stream = headers_with_site.select(
        "observation_id", "site_id", "tracer_id"
    ).unionByName(
        findings.select("observation_id", "question_id"), allowMissingColumns=True
    )
    return start_stream(stream, warehouse, "finding_alerts", process_batch, interval)
