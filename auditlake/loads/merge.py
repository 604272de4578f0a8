"""Merge (upsert) loads for tables that store only the current version of each entity.

A merge recomputes the affected partitions and replaces them in a single commit. It is idempotent
and safe to interrupt at any point.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.operators.joins import fits_broadcast, skew_join
from auditlake.operators.shares import SHUFFLE_KEY, BucketRangePartitioner
from auditlake.operators.versions import get_latest_records, version_sort_key
from auditlake.schemas import (
    DETAILS,
    HEADERS,
    TRACERS,
    Field,
    TableSpec,
    id_block_partitioning,
)
from auditlake.scratch import materialize, staged
from auditlake.session import task_per_file
from auditlake.sources.envelopes import (
    MASTER,
    WINDOW,
    Feed,
    validate_responses,
    extract_valid_rows,
)
from auditlake.warehouse.catalog import Warehouse
from auditlake.warehouse.commits import Progress
from auditlake.warehouse.table import FEW_PARTITIONS, StoredTable

CURRENT_HEADERS = HEADERS.named("current_headers")
CURRENT_TRACERS = TRACERS.named("current_tracers")
# Store fetch metadata with each answer so that a late-arriving older fetch cannot overwrite it.
CURRENT_ANSWERS = replace(
    DETAILS.named("current_answers").extended(
        Field("fetched_at", "timestamp"), Field("response_id", "bigint")
    ),
    partitioning=id_block_partitioning("observation_id"),
)

OBSERVATION_KEY = ("observation_id", "environment")
TRACER_KEY = ("site_id", "tracer_id", "environment")

# Answer files below this size are compacted during a merge so that small files do not accumulate.
_SMALL_FILE_BYTES = 1 << 20

# Hash buckets per ID block when distributing answers across tasks. An observation never spans buckets.
_SPLITS_PER_BLOCK = 64


@contextmanager
def fetched_rows(
    responses: DataFrame, feed: Feed, spec: TableSpec, warehouse: Warehouse
) -> Iterator[DataFrame]:
    """Yield a table's rows from valid responses, staged so that a multi-pass merge parses them only once."""
    validated_df = validate_responses(responses, feed, warehouse.settings.environment)
    with staged(
        extract_valid_rows(validated_df, spec, "fetched_at", "response_id")
    ) as staged_df:
        yield staged_df


def merge_stored_headers(warehouse: Warehouse) -> None:
    """Upsert all appended headers into the current headers table and record the merged source version."""
    current_table = warehouse.table(CURRENT_HEADERS)
    source_progress = _get_headers_progress(warehouse)
    if not current_table.has_taken(source_progress):
        upsert_headers(warehouse.read(HEADERS), warehouse)
        current_table.note_load(source_progress)


def read_current_headers(warehouse: Warehouse) -> DataFrame:
    """Read the current headers table, raising ``ValueError`` if it is missing or behind the appended headers."""
    required_progress = _get_headers_progress(warehouse)
    if not (
        warehouse.has_table(CURRENT_HEADERS)
        and warehouse.table(CURRENT_HEADERS).has_taken(required_progress)
    ):
        raise ValueError(
            f"{CURRENT_HEADERS.name} is absent or behind {HEADERS.name}; build it first"
        )
    return warehouse.read(CURRENT_HEADERS)


def merge_fetched_headers(window_responses: DataFrame, warehouse: Warehouse) -> None:
    """Apply :func:`upsert_headers` to the headers from valid responses."""
    with fetched_rows(window_responses, WINDOW, HEADERS, warehouse) as headers:
        upsert_headers(headers, warehouse)


def merge_fetched_answers(window_responses: DataFrame, warehouse: Warehouse) -> None:
    """Apply :func:`replace_answers` to the answers from valid responses."""
    with fetched_rows(window_responses, WINDOW, DETAILS, warehouse) as answers:
        replace_answers(answers, warehouse)


def merge_fetched_tracers(
    master_responses: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Apply :func:`upsert_tracers` to the tracers (checklists) from valid responses."""
    with fetched_rows(master_responses, MASTER, TRACERS, warehouse) as tracers:
        return upsert_tracers(tracers, warehouse)


def upsert_headers(headers: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the latest version of each observation, rewriting only the affected daily partitions.

    An update can change an observation's date, so it affects both its own partition and that of the version
    it replaces. Stale versions are ignored. Finding these partitions scans four narrow columns from the
    files that overlap the incoming ID range, and shuffles them only if there are many incoming IDs.
    """
    table = warehouse.table(CURRENT_HEADERS)
    headers = headers.select(table.spec.columns)
    if not table.partitions():
        table.replace(get_latest_records(headers, *OBSERVATION_KEY))
        return
    in_id_range = F.col("observation_id").between(
        *headers.agg(F.min("observation_id"), F.max("observation_id")).head()
    )
    stored_df = skew_join(
        table.rows().where(in_id_range),
        headers.select(*OBSERVATION_KEY).distinct(),
        OBSERVATION_KEY,
    )
    version = F.struct("last_updated", "observation_date").alias("stored")
    with staged(stored_df.select(*OBSERVATION_KEY, version)) as stored_versions_df:
        candidates_df = skew_join(
            headers, stored_versions_df, OBSERVATION_KEY, "left"
        ).where("stored IS NULL OR last_updated >= stored.last_updated")
        affected_dates = F.explode(
            F.array("observation_date", "stored.observation_date")
        )
        if days := table.partitions_of(
            candidates_df.select(affected_dates.alias("observation_date")).dropna()
        ):
            table.replace(
                get_latest_records(
                    table.rows(days).unionByName(candidates_df.drop("stored")),
                    *OBSERVATION_KEY,
                ),
                days,
            )


def replace_answers(answers: DataFrame, warehouse: Warehouse) -> None:
    """Replace each observation's stored answers with the deduplicated answers from its latest fetch.

    ``answers`` must include the source response's ``fetched_at`` and ``response_id``. Questions missing
    from the latest fetch are deleted. Answers with a null ``observation_id`` are ignored.

    A default write to more than a few ID blocks would needlessly reshuffle all their rows, so larger
    merges handle their own output partitioning.
    """
    table = warehouse.table(CURRENT_ANSWERS)
    answers = answers.select(table.spec.columns).where(
        F.col("observation_id").isNotNull()
    )
    blocks = table.partitions_of(answers)
    if not blocks:
        return
    stored_df = table.rows(blocks).withColumn("is_stored", F.lit(True))
    incoming_df = answers.withColumn("is_stored", F.lit(False))

    fetched_df = incoming_df.union(stored_df.where("response_id IS NOT NULL"))
    with staged(
        fetched_df.groupBy(*OBSERVATION_KEY).agg(
            F.max(_fetch_order_key()).alias("winner")
        )
    ) as latest_fetches_df:
        if len(blocks) <= FEW_PARTITIONS:
            table.replace(
                _filter_latest_answers(
                    stored_df.union(incoming_df.distinct()), latest_fetches_df
                ),
                blocks,
            )
        elif fits_broadcast(latest_fetches_df):
            _rewrite_by_file(
                table, blocks, stored_df, incoming_df, F.broadcast(latest_fetches_df)
            )
        else:
            _rewrite_with_shuffle(
                table, blocks, stored_df, incoming_df, latest_fetches_df
            )


def upsert_tracers(tracers: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert one row per tracer (checklist) and site, and return the merged table with each row's ``action``.

    A new tracer is ``inserted``. A strictly newer version is ``updated`` but preserves the stored
    ``created_at``, since the source often omits it. All other rows are unchanged and marked ``kept``.
    """
    table = warehouse.table(CURRENT_TRACERS)
    columns = table.spec.columns
    version = version_sort_key(columns, TRACER_KEY)
    is_stored = F.col("is_stored")
    versions_df = (
        table.rows()
        .withColumn("is_stored", F.lit(True))
        .union(tracers.select(*columns, F.lit(False)))
        .groupBy(*TRACER_KEY)
        .agg(
            F.max(F.when(is_stored, version)).alias("stored"),
            F.max(F.when(~is_stored, version)).alias("incoming"),
        )
    )
    stored = F.col("stored")
    incoming = F.col("incoming")
    is_insert = stored.isNull()
    is_update = incoming["last_updated"] > stored["last_updated"]
    updated = incoming.withField("created_at", stored["created_at"])
    merged_record = (
        F.when(is_insert, incoming).when(is_update, updated).otherwise(stored)
    )
    action = F.when(is_insert, "inserted").when(is_update, "updated").otherwise("kept")
    merged_df = materialize(
        versions_df.withColumn("winner", merged_record).select(
            *[c if c in TRACER_KEY else f"winner.{c}" for c in columns],
            action.alias("action"),
        )
    )
    table.replace(merged_df)
    return merged_df


def _get_headers_progress(warehouse: Warehouse) -> Progress:
    return Progress(HEADERS.name, warehouse.table(HEADERS).version)


def _fetch_order_key() -> Column:
    """Return the sort key for fetches. Ties favor stored rows, so replaying a fetch is a no-op."""
    return F.struct("fetched_at", "response_id", "is_stored")


def _filter_latest_answers(
    answers: DataFrame,
    latest_fetches_df: DataFrame,
    keys: Sequence[str] = OBSERVATION_KEY,
) -> DataFrame:
    """Keep the answers from each observation's latest fetch, or all its answers if it has no recorded fetch."""
    return skew_join(answers, latest_fetches_df, keys, "left").where(
        F.col("winner").isNull() | (_fetch_order_key() == F.col("winner"))
    )


def _rewrite_by_file(
    table: StoredTable,
    blocks: set[str],
    stored_df: DataFrame,
    incoming_df: DataFrame,
    latest_fetches_df: DataFrame,
) -> None:
    """Merge by broadcast join: rewrite each large file in the task that reads it, and shuffle only the rest."""
    partitioning = table.spec.partitioning
    is_small_file = F.col("_metadata.file_size") < _SMALL_FILE_BYTES
    large_files_df = _filter_latest_answers(
        stored_df.where(~is_small_file), latest_fetches_df
    ).select(*table.spec.columns, partitioning.value.alias(partitioning.column))
    to_shuffle_df = _filter_latest_answers(
        stored_df.where(is_small_file).union(incoming_df.distinct()), latest_fetches_df
    )
    # Each task sorts its output. With one file per task, that sort is no larger than when the file was written.
    with task_per_file(table.spark):
        table.replace(
            large_files_df.union(table.arrange(to_shuffle_df)), blocks, arranged=True
        )


def _rewrite_with_shuffle(
    table: StoredTable,
    blocks: set[str],
    stored_df: DataFrame,
    incoming_df: DataFrame,
    latest_fetches_df: DataFrame,
) -> None:
    """Merge inputs of any size: repartition by block first so that the join and the write share one shuffle."""
    partitioning = table.spec.partitioning
    hash_bucket = F.pmod(F.hash("observation_id"), F.lit(_SPLITS_PER_BLOCK))
    partitioner = BucketRangePartitioner(
        stored_df.union(incoming_df),
        partitioning.value * _SPLITS_PER_BLOCK + hash_bucket,
    )
    answers = partitioner.deal(stored_df.union(incoming_df.distinct())).withColumn(
        partitioning.column, partitioning.value
    )
    latest_fetches_df = partitioner.replicate(latest_fetches_df).withColumn(
        partitioning.column, partitioning.value
    )
    # The join sorts by its keys. Putting the partition column first avoids another sort on write.
    merged_df = _filter_latest_answers(
        answers, latest_fetches_df, [partitioning.column, *OBSERVATION_KEY, SHUFFLE_KEY]
    )
    table.replace(
        merged_df.select(*table.spec.columns, partitioning.column),
        blocks,
        arranged=True,
    )
