"""Parquet tables in the Spark catalog, with crash-safe writes that can be retried.

A plain overwrite deletes the old files before the new ones exist, and retrying a plain append
duplicates its rows. To avoid both, every write takes three steps:

1. Spark writes the rows to a new staging folder, the *draft*, which is invisible to readers.
2. A small numbered file in ``commits`` records which folders make up the new table version.
3. The catalog is pointed at those folders with ``ALTER TABLE``.

A failure before step 2 leaves the table unchanged, and an interrupted step 3 is completed the next time
the table is opened. That also restores the table in a session whose catalog is not persistent.

Data files are never moved. Each write's folder is registered as its own catalog partition, under the
helper column ``load_slot``, so an append is one statement regardless of its file count.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from auditlake.folders import Folder
from auditlake.functions.text import sql_string
from auditlake.functions.times import timestamp_or_now, shift_timestamp
from auditlake.operators.joins import skew_join
from auditlake.schemas import Field, TableSpec
from auditlake.session import run_concurrently
from auditlake.warehouse.commits import DRAFT_LABEL, Commit, Commits, LoadId, Part
from auditlake.warehouse.constraints import null_counts, assert_no_nulls, with_defaults

SLOT = "load_slot"

# An unpartitioned table is recorded as a single partition with this value.
_UNPARTITIONED = ""

# Up to this many partitions, every task can write a file to each one without producing small files.
FEW_PARTITIONS = 4

# Maximum number of id ranges that a lookup pushes down to the scan.
_MAX_PUSHDOWN_RANGES = 32

# Committed folders written by this process, keyed by table and path. No others are ever deleted.
_written_here: dict[str, dict[str, Folder]] = {}

_log = logging.getLogger(__name__)


class StoredTable:
    """A warehouse table that supports one writer at a time.

    Partition values are passed as strings, such as ``2024-01-30``. Passing a ``load_id`` makes a write
    idempotent: it is skipped if that load has already been committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        name: str,
        folder: Folder,
        environment: str,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.name = name
        self.folder = folder
        self.environment = environment
        self._commits = Commits(folder)
        self._published = Commit()
        self._own_folders = _written_here.setdefault(folder.path, {})
        self._empty_drafts: set[str] = set()

    def create(self) -> None:
        """Create the table if it does not exist, and publish any write that was interrupted after its commit."""
        columns = [self._column_ddl(field) for field in self.spec.fields]
        partitioning = self.spec.partitioning
        partition_ddl = (
            [f"{partitioning.column} {partitioning.type}"] if partitioning else []
        )
        empty_folder = self.folder / "empty"
        empty_folder.make()
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} ({", ".join(columns)}) USING parquet
            PARTITIONED BY ({", ".join([*partition_ddl, f"{SLOT} int"])})
            LOCATION {sql_string(empty_folder.path)}
            TBLPROPERTIES ('required_columns' = '{",".join(self.spec.required_columns)}',
                           'clustered_by' = '{",".join(self.spec.cluster_by)}',
                           'commits' = '0')
        """)
        if self._commits.last.number:
            self._published = self._commits.numbered(
                int(self.catalog_property("commits"))
            )
            self._publish()

    def catalog_property(self, key: str) -> str:
        """Read a table property from the catalog."""
        return self.spark.sql(
            f"SHOW TBLPROPERTIES {self.name} ({sql_string(key)})"
        ).head()["value"]

    @property
    def version(self) -> int:
        """The number of writes committed to the table."""
        return self._current().number

    def rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions, without the helper columns."""
        table_df = self._stored()
        if partitions is not None and self.spec.partitioning:
            table_df = table_df.where(self.spec.partitioning.is_one_of(partitions))
        return self._without_helpers(table_df)

    def between(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read rows from ``start`` (inclusive) to ``end`` (exclusive), pruning partitions outside that range.

        At least one bound is required, to prevent accidental full scans of a long history.
        """
        if start is None and end is None:
            raise ValueError(f"a read of {self.spec.name} needs a start or an end")
        partitioning = self.spec.partitioning
        time_col = F.col(partitioning.source)
        partition_col = F.col(partitioning.column)
        table_df = self.spark.table(self.name)
        if start is not None:
            lower_bound = timestamp_or_now(start)
            table_df = table_df.where(
                (time_col >= lower_bound)
                & (partition_col >= partitioning.derive(lower_bound))
            )
        if end is not None:
            upper_bound = shift_timestamp(timestamp_or_now(end), -timedelta.resolution)
            table_df = table_df.where(
                (time_col <= upper_bound)
                & (partition_col <= partitioning.derive(upper_bound))
            )
        return self._without_helpers(table_df)

    def partitions(self) -> list[str]:
        """List the values of the non-empty partitions."""
        return sorted({part.partition for part in self._commits.last.parts})

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``: days, or id blocks from a fixed-size set."""
        values_df = rows.select(self.spec.partitioning.value.cast("string")).distinct()
        return {value for (value,) in values_df.collect()}

    def matching(self, rows: DataFrame) -> DataFrame:
        """Look up the stored rows whose id appears in ``rows``, for a table partitioned by blocks of that id.

        Only the blocks containing those ids are read. Their files are sorted by id, and the id ranges are
        pushed down to the scan, so it also skips unrelated data within each block.
        """
        partitioning = self.spec.partitioning
        key = partitioning.source
        block = partitioning.value.cast("string")
        block_bounds = (
            rows.dropna(subset=key).groupBy(block).agg(F.min(key), F.max(key)).collect()
        )
        ranges = _covering_ranges(
            [(low, high) for _, low, high in block_bounds], _MAX_PUSHDOWN_RANGES
        )
        range_predicate = (
            " OR ".join(f"{key} >= {low}L AND {key} <= {high}L" for low, high in ranges)
            or "false"
        )
        candidates_df = self.rows([value for value, _, _ in block_bounds]).where(
            range_predicate
        )
        return skew_join(candidates_df, rows.select(key).distinct(), key, "semi")

    def loads(self) -> set[str]:
        """Return the names of the loads committed to the table."""
        return set(self._current().loads)

    def has_taken(self, load_id: LoadId | None) -> bool:
        """Return whether the load has already been committed. Always false if ``load_id`` is ``None``."""
        return load_id is not None and self._current().has_taken(load_id)

    def append(self, rows: DataFrame, load_id: LoadId | None = None) -> None:
        """Append rows, unless the load has already been committed."""
        if not self.has_taken(load_id):
            self.commit_append(self.draft(rows), load_id)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        load_id: LoadId | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the whole table, or only the given partitions. ``rows`` may read from this table."""
        if not self.has_taken(load_id):
            self.commit_replace(
                self.draft(rows, partitions, arranged=arranged), partitions, load_id
            )

    def delete_matching(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Delete the stored rows that match ``rows`` on ``keys``. Only loads containing a match are rewritten."""
        matched_slots_df = (
            skew_join(self._stored(), rows, keys, "semi").select(SLOT).distinct()
        )
        if slots := {slot for (slot,) in matched_slots_df.collect()}:
            remaining_df = skew_join(
                self._stored().where(F.col(SLOT).isin(slots)), rows, keys, "anti"
            )
            self._commit(self.draft(remaining_df), lambda part: part.slot in slots)

    def drop_partitions(self, partitions: Collection[str]) -> None:
        """Drop the given partitions, leaving the others unchanged."""
        self._commit(None, lambda part: part.partition in partitions)

    def note_load(self, load_id: LoadId) -> None:
        """Mark a load as committed without changing any data."""
        self._commit(None, lambda part: False, [load_id])

    def arrange(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        by_range: bool = False,
    ) -> DataFrame:
        """Fill defaults, add the partition column, and distribute rows across write tasks.

        Rows are shuffled by partition, unless ``partitions`` shows that they span only a few.
        ``by_range`` range-partitions the output files on the clustering columns, at the cost of a
        sampling pass.
        """
        rows = with_defaults(rows, self.spec, self.environment)
        partition_cols = []
        if partitioning := self.spec.partitioning:
            rows = rows.withColumn(partitioning.column, partitioning.value)
            partition_cols.append(partitioning.column)
        if by_range:
            # The Spark partition id breaks ties, so a hot key can be split across several files.
            rows = rows.repartitionByRange(
                *partition_cols, *self.spec.sort_columns, F.spark_partition_id()
            )
        elif partitioning and (partitions is None or len(partitions) > FEW_PARTITIONS):
            # Unlike a repartition, a rebalance splits skewed days and coalesces small ones.
            sliced_df = rows.withColumn("slice", F.expr(partitioning.slice))
            rows = sliced_df.hint("rebalance", *partition_cols, "slice").drop("slice")
        return rows

    def draft(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        by_range: bool = False,
        arranged: bool = False,
    ) -> Folder:
        """Write rows to a staging folder in the table's layout, without making them visible.

        Rows go through :meth:`arrange` unless ``arranged`` is set, meaning they already have exactly its output
        columns and each task holds only a few partitions. A null in a required column raises
        :class:`~auditlake.warehouse.constraints.NullValuesError`.
        """
        if not arranged:
            rows = self.arrange(rows, partitions, by_range)
        partition_cols = (
            [self.spec.partitioning.column] if self.spec.partitioning else []
        )
        if sort_cols := [*partition_cols, *self.spec.sort_columns]:
            rows = rows.sortWithinPartitions(*sort_cols)

        draft = self.folder.fresh(DRAFT_LABEL)
        metrics = Observation()
        try:
            rows.observe(metrics, *null_counts(self.spec)).write.partitionBy(
                *partition_cols
            ).parquet(draft.path)
            assert_no_nulls(self.spec, metrics.get)
        except Exception:
            draft.remove()
            raise
        if not metrics.get["total_rows"]:
            self._empty_drafts.add(draft.path)
        _log.info(
            "%s: wrote %d rows to %s",
            self.spec.name,
            metrics.get["total_rows"],
            draft.path,
        )
        return draft

    def read_draft(self, draft: Folder) -> DataFrame:
        """Read a draft's rows, so that a job can derive other outputs from them before committing."""
        return self.spark.read.schema(self.spec.schema).parquet(
            draft.path, recursiveFileLookup=True
        )

    def rows_in_storage(self) -> DataFrame:
        """Read every data file in the table's folder, including files that the table no longer references."""
        reader = self.spark.read.schema(self.spec.schema)
        return reader.parquet(
            self.folder.path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )

    def commit_append(self, draft: Folder, *load_ids: LoadId | None) -> None:
        """Commit a draft as an append."""
        self._commits.catch_up()
        self._commit(draft, lambda part: False, load_ids)

    def commit_replace(
        self,
        draft: Folder,
        partitions: Collection[str] | None,
        *load_ids: LoadId | None,
    ) -> None:
        """Commit a draft as an overwrite of the given partitions, or of the whole table.

        If another job has written since the table was opened, its changes would be lost, so this raises
        :class:`~auditlake.warehouse.commits.ConcurrentWriteError`.
        """
        if partitions is not None and (
            unexpected := sorted(set(self._folders_of(draft)) - set(partitions))
        ):
            raise ValueError(
                f"rows for {self.spec.name} lie outside the replaced partitions: {unexpected}"
            )
        self._commit(
            draft,
            lambda part: partitions is None or part.partition in partitions,
            load_ids,
        )

    def remove_own_retired_folders(self) -> None:
        """Delete the folders written by this process that the table no longer references."""
        for path in set(self._own_folders) - {
            part.path for part in self._current().parts
        }:
            self._own_folders.pop(path).remove()

    def _stored(self) -> DataFrame:
        # Spark estimates a partitioned table's size from its files only if there is a partition filter.
        return self.spark.table(self.name).where(f"{SLOT} > 0")

    def _without_helpers(self, df: DataFrame) -> DataFrame:
        return df.drop(
            SLOT, *([self.spec.partitioning.column] if self.spec.partitioning else [])
        )

    def _column_ddl(self, field: Field) -> str:
        not_null = " NOT NULL" if field.required else ""
        default = (
            f" DEFAULT {field.default.sql(self.environment)}" if field.default else ""
        )
        return f"{field.name} {field.type}{not_null}{default}"

    def _folders_of(self, draft: Folder) -> dict[str, Folder]:
        if self.spec.partitioning:
            return {name.partition("=")[2]: draft / name for name in draft.names()}
        return {} if draft.path in self._empty_drafts else {_UNPARTITIONED: draft}

    def _current(self) -> Commit:
        """Pick up commits from other jobs, sync the catalog, and return the latest commit."""
        self._commits.catch_up()
        self._publish()
        return self._commits.last

    def _commit(
        self,
        draft: Folder | None,
        is_replaced: Callable[[Part], bool],
        load_ids: Collection[LoadId | None] = (),
    ) -> None:
        """Write and publish a commit. A new part reuses the slot of one it replaces, making that swap atomic."""
        self._publish()
        latest = self._commits.last
        folders = self._folders_of(draft) if draft else {}
        freed_slots = {
            part.partition: part.slot for part in latest.parts if is_replaced(part)
        }
        added = [
            Part(
                value,
                freed_slots.get(value, latest.number + 1),
                folder.path.removeprefix(f"{self.folder.path}/"),
            )
            for value, folder in folders.items()
        ]
        self._commits.add(
            [p for p in latest.parts if not is_replaced(p)] + added,
            list(filter(None, load_ids)),
        )
        self._own_folders.update({part.path: folders[part.partition] for part in added})
        if draft and not folders:
            self._empty_drafts.discard(draft.path)
            draft.remove()
        self._publish()
        _log.info("%s: published commit %d", self.spec.name, self._commits.last.number)

    def _publish(self) -> None:
        """Sync the catalog with the latest commit. Every step is idempotent."""
        latest = self._commits.last
        if latest.number == self._published.number:
            return
        old, new = (
            {self._partition_sql(p): p.path for p in commit.parts}
            for commit in (self._published, latest)
        )

        def location(partition: str) -> str:
            return "LOCATION " + sql_string(f"{self.folder.path}/{new[partition]}")

        if added := [partition for partition in new if partition not in old]:
            self._alter(
                "ADD IF NOT EXISTS "
                + " ".join(f"{partition} {location(partition)}" for partition in added)
            )
        moved = [
            partition
            for partition, path in new.items()
            if old.get(partition, path) != path
        ]
        run_concurrently(
            self.spark,
            self._alter,
            [f"{partition} SET {location(partition)}" for partition in moved],
        )
        if dropped := [partition for partition in old if partition not in new]:
            self._alter("DROP IF EXISTS " + ", ".join(dropped))
        self._alter(f"SET TBLPROPERTIES ('commits' = '{latest.number}')")
        self.spark.catalog.refreshTable(self.name)
        self._published = latest

    def _partition_sql(self, part: Part) -> str:
        prefix = (
            f"{self.spec.partitioning.column} = {sql_string(part.partition)}, "
            if self.spec.partitioning
            else ""
        )
        return f"PARTITION ({prefix}{SLOT} = {part.slot})"

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def _covering_ranges(
    spans: list[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge ``spans`` into at most ``max_ranges`` covering ranges, splitting at the widest gaps."""
    lows = sorted(low for low, _ in spans)
    highs = sorted(high for _, high in spans)
    gaps = [(high, low) for high, low in zip(highs, lows[1:]) if low > high + 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    return list(
        zip(
            lows[:1] + [low for _, low in widest_gaps],
            [high for high, _ in widest_gaps] + highs[-1:],
        )
    )
