"""Materialize intermediate results to shared storage so they survive executor loss.

Results are written as Parquet rather than cached or checkpointed, so Spark has accurate size
statistics when choosing a join strategy and can prune columns in downstream reads.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from auditlake.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch root folders created by this process, keyed by (application ID, shared path).
_own_folders: dict[tuple[str, str], Folder] = {}


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """A new folder under ``spark.checkpoint.dir``.

    Where that is unset, a session on a single machine falls back to a temporary folder. A cluster
    cannot, because its executors would each see their own.
    """
    sc = spark.sparkContext
    shared_path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_path = Path(tempfile.gettempdir()).as_uri()
    key = (sc.applicationId, shared_path)
    scratch_root = _own_folders.get(key) or _own_folders.setdefault(
        key, Folder(spark, shared_path).fresh("auditlake")
    )
    return scratch_root.fresh(label)


def clear_scratch() -> None:
    """Delete all scratch folders created by this process, invalidating any DataFrames that read from them."""
    while _own_folders:
        _own_folders.popitem()[1].remove()


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. ``path`` must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. Files are kept until :func:`clear_scratch`."""
    return write_and_reload(
        rows, create_scratch_folder(rows.sparkSession, "result").path
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for reuse within a ``with`` block and delete its files on exit."""
    folder = create_scratch_folder(rows.sparkSession, "stage")
    try:
        yield write_and_reload(rows, folder.path)
    finally:
        folder.remove()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also collect aggregate metrics over all rows in the same pass."""
    return IterationState().advance(rows, **metrics)


class IterationState:
    """Materialized state passed between the steps of an iterative job."""

    def __init__(self) -> None:
        self._folder: Folder | None = None

    def advance(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Materialize the next state, collecting metrics in the same pass, then delete the previous state."""
        folder = create_scratch_folder(rows.sparkSession, "step")
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        state_df = write_and_reload(
            rows.observe(observation, *metric_columns), folder.path
        )
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return state_df, observation.get
