"""Warehouse-backed report inputs that take advantage of the physical table layout."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from auditlake.audits import Audits
from auditlake.loads.merge import read_current_headers
from auditlake.schemas import HEADERS
from auditlake.warehouse.catalog import Warehouse


class StoredAudits(Audits):
    """Audit records read from a warehouse and filtered to its configured environment.

    Selecting the current headers requires a shuffle in most reports. If the current headers table is
    kept up to date, pass ``merged=True`` to read from it instead. A stale table is rejected.
    """

    def __init__(self, warehouse: Warehouse, merged: bool = False) -> None:
        super().__init__(warehouse.read, warehouse.settings.environment)
        self._warehouse = warehouse
        self._merged = merged

    def headers_since(self, start: datetime) -> DataFrame:
        """Return headers dated ``start`` or later, pruning earlier daily partitions."""
        return self.in_environment(
            self._warehouse.table(HEADERS).between(start).select(HEADERS.columns)
        )

    def current_headers(self, *columns: str) -> DataFrame:
        if self._merged:
            return self.in_environment(read_current_headers(self._warehouse)).select(
                "observation_id", *columns
            )
        return super().current_headers(*columns)
