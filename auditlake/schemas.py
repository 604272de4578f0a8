"""Table specifications.

Each table is defined once. Its spec drives the DDL, type conversion of incoming JSON, the defaults
and required-column checks applied on every write, and the file layout.

An organization (``hco``) has sites, and sites enrol in accreditation programs. A tracer is an audit
checklist. An observation is one use of a tracer: a header, plus one detail row per answer.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.text import sql_string
from auditlake.functions.times import utc_day

MAX_CLUSTER_COLUMNS = 4


class ColumnDefault(Enum):
    """SQL template for the default value used when a load omits a column."""

    TRUE = "true"
    LOAD_TIME = "{load_time}"
    ENVIRONMENT = "{environment}"

    def sql(self, environment: str, load_time: str = "current_timestamp()") -> str:
        return self.value.format(
            environment=sql_string(environment), load_time=load_time
        )


@dataclass(frozen=True)
class Field:
    """A column definition in a table schema."""

    name: str
    type: str
    required: bool = False
    default: ColumnDefault | None = None


def required(name: str, data_type: str, default: ColumnDefault | None = None) -> Field:
    """Create a non-nullable field."""
    return Field(name, data_type, True, default)


@dataclass(frozen=True)
class Partitioning:
    """Partitions a table by the value that ``derive`` computes from the ``source`` column.

    ``slice`` is a SQL salt expression that spreads rows across tasks when a write is skewed to one partition.
    """

    column: str
    type: str
    source: str
    derive: Callable[[Column], Column] = lambda source: source
    slice: str = "0"

    @property
    def value(self) -> Column:
        return self.derive(F.col(self.source))

    def is_one_of(self, values: Collection[str]) -> str:
        """Return a SQL predicate on the partition column that selects the given partitions."""
        literals = [
            f"CAST({sql_string(value)} AS {self.type})" for value in sorted(values)
        ]
        return f"{self.column} IN ({', '.join(literals)})" if literals else "false"

    def only(self, df: DataFrame, values: Collection[str]) -> DataFrame:
        """Filter unwritten rows to the given partitions by deriving their partition value."""
        return (
            df.withColumn(self.column, self.value)
            .where(self.is_one_of(values))
            .drop(self.column)
        )


def id_block_partitioning(
    source: str, ids_per_block: int = 1 << 14, num_blocks: int = 1024
) -> Partitioning:
    """Partition a table with no date column by ID range, wrapping around after ``num_blocks`` ranges.

    IDs issued around the same time share a partition, so an update touches few partitions, while
    scattered IDs can never produce more than ``num_blocks`` partitions. Null IDs go to block 0.
    """

    def derive_block(id_column: Column) -> Column:
        range_index = F.floor(F.coalesce(id_column, F.lit(0)) / ids_per_block)
        return F.pmod(range_index, F.lit(num_blocks)).cast("int")

    return Partitioning(
        "id_block",
        "int",
        source,
        derive_block,
        f"pmod({source} div {ids_per_block * num_blocks}, 64)",
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and physical layout."""

    name: str
    fields: tuple[Field, ...]
    partitioning: Partitioning | None = None
    cluster_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def sort_columns(self) -> tuple[str, ...]:
        """Sort columns within each file: the clustering columns, falling back to the partition source column."""
        return self.cluster_by or (
            (self.partitioning.source,) if self.partitioning else ()
        )

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def named(self, name: str) -> TableSpec:
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)

    def extended(self, *fields: Field) -> TableSpec:
        """Return a copy of this spec with the given fields appended."""
        return replace(self, fields=self.fields + fields)

    def requiring(self, *columns: str) -> TableSpec:
        """Return a copy of this spec with the given columns also marked as required."""
        self._check_known(columns)
        updated_fields = (
            replace(f, required=f.required or f.name in columns) for f in self.fields
        )
        return replace(self, fields=tuple(updated_fields))

    def clustered_by(self, columns: Sequence[str]) -> TableSpec:
        """Return a copy of this spec with the given clustering columns."""
        if not 1 <= len(columns) <= MAX_CLUSTER_COLUMNS or len(set(columns)) < len(
            columns
        ):
            raise ValueError(
                f"{self.name} must be clustered by 1 to {MAX_CLUSTER_COLUMNS} different columns"
            )
        self._check_known(columns)
        return replace(self, cluster_by=tuple(columns))

    def _check_known(self, columns: Sequence[str]) -> None:
        if unknown_columns := [
            column for column in columns if column not in self.columns
        ]:
            raise ValueError(
                f"{self.name} has no column {', '.join(map(str, unknown_columns))}"
            )


_CREATED_AT = required("created_at", "timestamp", ColumnDefault.LOAD_TIME)
_LAST_UPDATED = required("last_updated", "timestamp", ColumnDefault.LOAD_TIME)
_ENVIRONMENT = required("environment", "string", ColumnDefault.ENVIRONMENT)

# The six stored tables. Column names and order match the audit service.

PROGRAMS = TableSpec(
    "programs",
    (
        required("program_id", "bigint"),
        required("program_name", "string"),
        Field("program_description", "string"),
        required("is_active", "boolean", ColumnDefault.TRUE),
        _CREATED_AT,
        _LAST_UPDATED,
        _ENVIRONMENT,
    ),
    cluster_by=("program_id",),
)

SITES = TableSpec(
    "hco_details",
    (
        required("hco_id", "bigint"),
        required("site_id", "bigint"),
        required("site_name", "string"),
        Field("zip", "string"),
        Field("state", "string"),
        Field("city", "string"),
        Field("address", "string"),
        Field("organization_type", "string"),
        Field("accreditation_status", "string"),
        _CREATED_AT,
        _LAST_UPDATED,
        _ENVIRONMENT,
    ),
    cluster_by=("site_id", "hco_id"),
)

TRACERS = TableSpec(
    "tracer_details",
    (
        required("site_id", "bigint"),
        required("program_id", "bigint"),
        required("tracer_id", "bigint"),
        required("category_name", "string"),
        required("tracer_name", "string"),
        required("tracer_status", "string"),
        required("tracer_type", "string"),
        required("is_locked_system_tracer", "boolean"),
        Field("tracer_instructions", "string"),
        required("updated_by_fullname", "string"),
        required("updated_by_email", "string"),
        _CREATED_AT,
        _LAST_UPDATED,
        _ENVIRONMENT,
    ),
    cluster_by=("site_id", "program_id"),
)

SUMMARY = TableSpec(
    "observation_summary",
    (
        Field("site_id", "bigint"),
        Field("hco_id", "bigint"),
        Field("program_id", "bigint"),
        Field("site_name", "string"),
        Field("program_name", "string"),
        Field("has_active_license", "boolean"),
        Field("observations_found", "bigint"),
        Field("updated_from", "timestamp"),
        Field("updated_thru", "timestamp"),
        _ENVIRONMENT,
    ),
    cluster_by=("site_id", "program_id"),
)

HEADERS = TableSpec(
    "observation_headers",
    (
        required("tracer_id", "bigint"),
        required("observation_id", "bigint"),
        required("observation_title", "string"),
        Field("contracted_service", "string"),
        Field("survey_team", "string"),
        Field("staff_interviewed", "string"),
        Field("medical_staff_involved", "string"),
        Field("location", "string"),
        Field("equipment_observed", "string"),
        Field("unique_identifier", "string"),
        Field("total_completed_observations", "bigint"),
        Field("observation_note", "string"),
        Field("observation_status", "string"),
        Field("department", "string"),
        Field("department_level_2", "string"),
        Field("department_level_3", "string"),
        required("observation_date", "timestamp"),
        required("last_updated", "timestamp"),
        Field("updated_by_fullname", "string"),
        Field("updated_by_email", "string"),
        _ENVIRONMENT,
        Field("site_id", "bigint"),
    ),
    Partitioning("observation_day", "date", "observation_date", utc_day),
    cluster_by=("site_id", "observation_id"),
)

DETAILS = TableSpec(
    "observation_details",
    (
        Field("observation_id", "bigint"),
        Field("question_id", "bigint"),
        Field("additional_information", "string"),
        Field("multiple_choices", "string"),
        Field("numerator", "bigint"),
        Field("denominator", "bigint"),
        Field("is_not_applicable", "boolean"),
        Field("question_response", "string"),
        _ENVIRONMENT,
    ),
)

STORED_TABLES = (PROGRAMS, SITES, TRACERS, SUMMARY, HEADERS, DETAILS)

# For consumers that cannot accept the incomplete headers that the window feed sometimes sends.
STRICT_HEADERS = HEADERS.named("strict_headers").requiring(
    "total_completed_observations",
    "observation_status",
    "department",
    "updated_by_fullname",
    "updated_by_email",
)

# Raw inputs: JSON payloads as received, before validation and loading.

_RESPONSE_ID = required("response_id", "bigint")
_RESPONSE_FIELDS = (
    required("fetched_at", "timestamp"),
    Field("http_status", "int"),
    Field("body", "string"),
)

LOAD_REQUESTS = TableSpec(
    "load_requests",
    (
        required("request_id", "bigint"),
        required("feed", "string"),
        required("received_at", "timestamp"),
        Field("body", "string"),
    ),
)

WINDOW_RESPONSES = TableSpec(
    "window_responses",
    (
        _RESPONSE_ID,
        required("request_id", "bigint"),
        required("site_id", "bigint"),
        required("from_date", "string"),
        required("thru_date", "string"),
        *_RESPONSE_FIELDS,
    ),
)

SUMMARY_RESPONSES = TableSpec(
    "summary_responses",
    (
        _RESPONSE_ID,
        required("snapshot_id", "bigint"),
        Field("hco_id", "bigint"),
        *_RESPONSE_FIELDS,
    ),
)

MASTER_RESPONSES = TableSpec("master_responses", (_RESPONSE_ID, *_RESPONSE_FIELDS))

CONFIG_DOCUMENTS = TableSpec(
    "config_documents",
    (
        required("config_id", "bigint"),
        required("hco_id", "bigint"),
        required("target", "string"),
        required("submitted_at", "timestamp"),
        Field("body", "string"),
    ),
)
