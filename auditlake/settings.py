"""Warehouse settings and their validation."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from auditlake.schemas import DETAILS, HEADERS, STORED_TABLES, Field, TableSpec

PRODUCTION = "production"

# Allowed row environments, and the bounds on header retention in days.
ENVIRONMENTS = (PRODUCTION, "development", "testing")
MIN_RETENTION_DAYS = 1
MAX_RETENTION_DAYS = 365


def validate_environment(environment: str) -> None:
    """Raise ``ValueError`` unless the environment is one of ``ENVIRONMENTS``."""
    if environment not in ENVIRONMENTS:
        raise ValueError(
            f"unknown environment {environment!r}; use one of {ENVIRONMENTS}"
        )


def validate_retention(days: int) -> None:
    """Raise ``ValueError`` unless ``days`` is an integer within the allowed retention range."""
    if (
        not isinstance(days, int)
        or not MIN_RETENTION_DAYS <= days <= MAX_RETENTION_DAYS
    ):
        raise ValueError(
            f"retention must be {MIN_RETENTION_DAYS} to {MAX_RETENTION_DAYS} days, not {days!r}"
        )


@dataclass(frozen=True)
class Settings:
    """Warehouse settings, validated on construction so a misconfigured job fails before creating anything.

    Attributes:
        project_id: First part of the catalog database name.
        dataset_id: Second part of the catalog database name.
        environment: Default environment for loaded rows, and the one exposed by the published views.
        retention_days: Number of days to retain daily header partitions.
        clustering: Clustering column overrides, keyed by table name.
        track_origin: Whether headers and details record the ID of their source response.
    """

    project_id: str
    dataset_id: str
    environment: str = PRODUCTION
    retention_days: int = 90
    clustering: Mapping[str, Sequence[str]] = field(default_factory=dict)
    track_origin: bool = False

    def __post_init__(self) -> None:
        required_fields = ("project_id", "dataset_id", "environment")
        if empty_fields := [
            name for name in required_fields if not getattr(self, name)
        ]:
            raise ValueError(f"settings may not be empty: {', '.join(empty_fields)}")
        validate_environment(self.environment)
        validate_retention(self.retention_days)
        if unknown_tables := set(self.clustering) - {
            spec.name for spec in STORED_TABLES
        }:
            raise ValueError(
                f"clustering names no table: {', '.join(sorted(unknown_tables))}"
            )
        for spec in STORED_TABLES:
            self.adapt(spec)

    @property
    def database(self) -> str:
        return re.sub(r"[^a-z0-9]", "_", f"{self.project_id}_{self.dataset_id}".lower())

    def adapt(self, spec: TableSpec) -> TableSpec:
        """Return the table spec with this warehouse's origin tracking and clustering overrides applied."""
        if self.track_origin and spec in (HEADERS, DETAILS):
            spec = spec.extended(Field("response_id", "bigint"))
        if spec.name in self.clustering:
            spec = spec.clustered_by(self.clustering[spec.name])
        return spec
