"""A Spark warehouse for healthcare accreditation audits: ingestion, validation, reports and models."""

from auditlake.audits import Audits
from auditlake.reports.stored import StoredAudits
from auditlake.session import build_session
from auditlake.settings import Settings
from auditlake.sources.data_folder import DataFolder
from auditlake.warehouse.catalog import Warehouse

__all__ = [
    "Audits",
    "DataFolder",
    "Settings",
    "StoredAudits",
    "Warehouse",
    "build_session",
]
