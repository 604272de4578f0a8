"""Audit tables filtered to one environment, and the cleaned DataFrames that reports build on."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake import schemas
from auditlake.functions.times import timestamp_or_now
from auditlake.operators.joins import skew_join
from auditlake.operators.versions import get_latest_records, get_latest_columns
from auditlake.schemas import TableSpec
from auditlake.settings import PRODUCTION


class Audits:
    """Lazy DataFrames over the six stored tables, each filtered to one environment.

    ``read_table`` loads a table: ``Warehouse.read``, ``DataFolder.read`` or any function that takes
    a ``TableSpec``. The tables have no primary keys. They contain exact duplicates, multiple versions
    of an entity and orphaned ids, so the derived DataFrames handle each of these in one place.
    """

    def __init__(
        self,
        read_table: Callable[[TableSpec], DataFrame],
        environment: str = PRODUCTION,
    ) -> None:
        self._read = read_table
        self.environment = environment

    def in_environment(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose environment matches this one exactly."""
        return df.where(F.col("environment") == self.environment)

    @cached_property
    def programs(self) -> DataFrame:
        return self.in_environment(self._read(schemas.PROGRAMS))

    @cached_property
    def sites(self) -> DataFrame:
        return self.in_environment(self._read(schemas.SITES))

    @cached_property
    def tracers(self) -> DataFrame:
        return self.in_environment(self._read(schemas.TRACERS))

    @cached_property
    def summary(self) -> DataFrame:
        return self.in_environment(self._read(schemas.SUMMARY))

    @cached_property
    def headers(self) -> DataFrame:
        return self.in_environment(self._read(schemas.HEADERS))

    @cached_property
    def details(self) -> DataFrame:
        return self.in_environment(self._read(schemas.DETAILS))

    def headers_since(self, start: datetime) -> DataFrame:
        """Return all header versions with an observation date at or after ``start``."""
        return self.headers.where(F.col("observation_date") >= timestamp_or_now(start))

    @property
    def current_programs(self) -> DataFrame:
        return get_latest_records(self.programs, "program_id")

    @property
    def current_sites(self) -> DataFrame:
        return get_latest_records(self.sites, "site_id")

    @property
    def current_tracers(self) -> DataFrame:
        """The latest record per tracer. System tracers share an id across sites, so the key includes the site."""
        return get_latest_records(self.tracers, "site_id", "tracer_id")

    def current_headers(self, *columns: str) -> DataFrame:
        """Return ``columns`` from the latest header per ``observation_id``. Headers are wide, so select few."""
        return get_latest_columns(self.headers, "observation_id", columns)

    def site_headers(self, *columns: str) -> DataFrame:
        """Return the current headers with a non-null site, selecting ``site_id`` and any extra columns."""
        return self.current_headers("site_id", *columns).where(
            F.col("site_id").isNotNull()
        )

    @property
    def enrolments(self) -> DataFrame:
        """The distinct ``(site_id, program_id)`` pairs in the summary, licensed or not."""
        valid_df = self.summary.where("site_id IS NOT NULL AND program_id IS NOT NULL")
        return valid_df.select("site_id", "program_id").distinct()

    @property
    def scorable_details(self) -> DataFrame:
        """The ids, numerator and denominator of each scorable answer, including duplicates."""
        score_columns = ("observation_id", "question_id", "numerator", "denominator")
        return self.details.where(is_scorable()).select(*score_columns)

    @property
    def scored_answers(self) -> DataFrame:
        """The deduplicated scorable answers. Answers are unversioned, so conflicting ones are all kept."""
        return self.scorable_details.distinct()

    @property
    def checks(self) -> DataFrame:
        """One row per observation and scored question, marked ``failed`` if any answer is a finding."""
        return self.scorable_details.groupBy("observation_id", "question_id").agg(
            F.bool_or(is_finding()).alias("failed")
        )

    @property
    def observation_totals(self) -> DataFrame:
        """Scored answers pre-aggregated per observation, so that joins shuffle a tenth of the rows."""
        return self.scored_answers.groupBy("observation_id").agg(*answer_aggregates())


def is_applicable() -> Column:
    """Return whether an answer is applicable. A null flag is treated as applicable."""
    return ~F.col("is_not_applicable").eqNullSafe(True)


def is_scorable() -> Column:
    """Return whether an answer is applicable, with non-null ids and a valid numerator and denominator."""
    return (
        F.col("observation_id").isNotNull()
        & F.col("question_id").isNotNull()
        & is_applicable()
        & (F.col("denominator") > 0)
        & F.col("numerator").between(0, F.col("denominator"))
    )


def is_finding() -> Column:
    """Return whether an answer has at least one non-compliant case."""
    return F.col("numerator") < F.col("denominator")


def answer_aggregates() -> list[Column]:
    """Return aggregate expressions that count scored answers, findings, and cases met and checked."""
    return [
        F.count("*").alias("scored_answers"),
        F.count_if(is_finding()).alias("findings"),
        F.sum("numerator").alias("met"),
        F.sum("denominator").alias("checked"),
    ]


def join_headers(df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Join header columns on ``observation_id``, dropping rows with no matching header."""
    return skew_join(df, headers_df, "observation_id")
