"""Denormalized fact table of scored answers, so analysts do not have to repeat the joins and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from auditlake.audits import Audits
from auditlake.operators.joins import skew_join
from auditlake.schemas import Field, TableSpec, required
from auditlake.warehouse.catalog import Warehouse

ANSWER_FACTS = TableSpec(
    "answer_facts",
    (
        required("observation_id", "bigint"),
        required("question_id", "bigint"),
        required("numerator", "bigint"),
        required("denominator", "bigint"),
        required("observation_date", "timestamp"),
        Field("site_id", "bigint"),
        required("tracer_id", "bigint"),
        Field("department", "string"),
        Field("category_name", "string"),
        Field("program_id", "bigint"),
        Field("program_name", "string"),
        Field("hco_id", "bigint"),
        Field("state", "string"),
    ),
)


def answer_facts(audits: Audits) -> DataFrame:
    """Enrich each scored answer with its current header, checklist, program and site.

    Unmatched dimension lookups produce nulls. Dimensions are joined at the observation grain, so
    the answers, which have ten times as many rows, are joined only once.
    """
    headers = audits.current_headers(
        "observation_date", "site_id", "tracer_id", "department"
    )
    tracers = audits.current_tracers.select(
        "site_id", "tracer_id", "category_name", "program_id"
    )
    programs = audits.current_programs.select("program_id", "program_name")
    sites = audits.current_sites.select("site_id", "hco_id", "state")

    enriched_tracers = skew_join(tracers, programs, "program_id", "left")
    observations = skew_join(
        headers, enriched_tracers, ["site_id", "tracer_id"], "left"
    )
    observations = skew_join(observations, sites, "site_id", "left")
    return skew_join(audits.scored_answers, observations, "observation_id").select(
        ANSWER_FACTS.columns
    )


def build_answer_facts(audits: Audits, warehouse: Warehouse) -> None:
    """Rebuild the fact table. Readers see the previous version until the new one is complete."""
    warehouse.table(ANSWER_FACTS).replace(answer_facts(audits))
