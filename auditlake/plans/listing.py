"""Plan discovery by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from auditlake.loads import plans as loads
from auditlake.models import plans as models
from auditlake.plans import steps
from auditlake.quality import plans as quality
from auditlake.reports import plans as reports
from auditlake.sources import plans as sources
from auditlake.streaming import plans as streaming
from auditlake.validation import plans as validation
from auditlake.warehouse import plans as warehouse


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in (
            sources,
            validation,
            loads,
            warehouse,
            reports,
            quality,
            streaming,
            models,
            steps,
        )
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
