"""Reader for a folder that stores each table as ``<name>.parquet``, either a single file or a directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from auditlake.operators.columns import repartition_small_scan
from auditlake.schemas import TableSpec

DEFAULT_BATCH_BYTES = 256 << 30


@dataclass(frozen=True)
class DataFolder:
    """Reads tables with their declared schemas. The path may be a glob that matches multiple folders."""

    spark: SparkSession
    path: str

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(
            f"{self.path}/{spec.name}.parquet"
        )

    def read_spread(self, spec: TableSpec) -> DataFrame:
        """Read a table, repartitioning small scans to parallelize expensive per-row work such as JSON parsing."""
        return repartition_small_scan(self.read(spec))

    def stream(
        self, spec: TableSpec, batch_bytes: int = DEFAULT_BATCH_BYTES
    ) -> DataFrame:
        """Stream a table's files as they arrive, splitting any backlog into micro-batches of bounded size."""
        # The streaming file source requires a directory or a glob, so wrap the name in glob braces.
        return (
            self.spark.readStream.schema(spec.schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{self.path}/{{{spec.name}.parquet}}")
        )
