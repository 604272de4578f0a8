"""Data quality checks for the stored tables, which have no key constraints and are loaded independently."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.audits import Audits, is_applicable
from auditlake.operators.grouping import aggregate_with_bounded_partitions
from auditlake.operators.joins import skew_join
from auditlake.operators.versions import changed_columns, version_sort_key
from auditlake.schemas import (
    DETAILS,
    HEADERS,
    PROGRAMS,
    SITES,
    STORED_TABLES,
    SUMMARY,
    TRACERS,
    Field,
    TableSpec,
)
from auditlake.settings import PRODUCTION


class ForeignKey(NamedTuple):
    """A foreign key: each ``child`` row should match a ``parent`` row on ``columns`` and environment."""

    child: TableSpec
    parent: TableSpec
    columns: tuple[str, ...]


FOREIGN_KEYS = (
    ForeignKey(DETAILS, HEADERS, ("observation_id",)),
    ForeignKey(HEADERS, DETAILS, ("observation_id",)),
    ForeignKey(HEADERS, SITES, ("site_id",)),
    ForeignKey(HEADERS, TRACERS, ("site_id", "tracer_id")),
    ForeignKey(SUMMARY, SITES, ("site_id",)),
    ForeignKey(SUMMARY, PROGRAMS, ("program_id",)),
    ForeignKey(TRACERS, SITES, ("site_id",)),
    ForeignKey(TRACERS, PROGRAMS, ("program_id",)),
)


def referential_integrity_report(
    read_table: Callable[[TableSpec], DataFrame],
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Count child rows with a null or orphaned key, per foreign key and environment.

    Tables that share a key are unioned and counted by that key in a single aggregation. This avoids
    a join, and partial aggregation reduces a hot key to one row per task.
    """

    def count_by_key(columns: tuple[str, ...]) -> DataFrame:
        matching_fks = [fk for fk in foreign_keys if fk.columns == columns]
        tables = dict.fromkeys(
            spec for child, parent, _ in matching_fks for spec in (child, parent)
        )
        key_dfs = [
            read_table(t).select("environment", *columns, F.lit(i).alias("side"))
            for i, t in enumerate(tables)
        ]
        key_counts = (
            reduce(DataFrame.union, key_dfs)
            .groupBy("environment", *columns)
            .agg(
                *[
                    F.count_if(F.col("side") == i).alias(t.name)
                    for i, t in enumerate(tables)
                ]
            )
        )
        fk_structs = [
            F.struct(
                F.lit(child.name).alias("child_table"),
                F.lit(parent.name).alias("parent_table"),
                F.col(child.name).alias("children"),
                F.col(parent.name).alias("parents"),
            )
            for child, parent, _ in matching_fks
        ]
        has_null_key = reduce(
            operator.or_, [F.col(column).isNull() for column in columns]
        )
        return key_counts.select(
            "environment",
            has_null_key.alias("null_key"),
            F.inline(F.array(*fk_structs)),
        )

    child_count = F.col("children")
    is_orphan = ~F.col("null_key") & (F.col("parents") == 0)
    return (
        reduce(
            DataFrame.union,
            map(count_by_key, dict.fromkeys(fk.columns for fk in foreign_keys)),
        )
        .where(child_count > 0)
        .groupBy("child_table", "parent_table", "environment")
        .agg(
            F.sum(child_count).alias("child_rows"),
            F.sum(F.when(F.col("null_key"), child_count).otherwise(0)).alias(
                "null_key_rows"
            ),
            F.sum(F.when(is_orphan, child_count).otherwise(0)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )


def summary_reconciliation(audits: Audits) -> DataFrame:
    """Reconcile source-reported observation counts with loaded counts, per enrolment.

    A header is counted if its checklist belongs to the program and it was updated within the
    summary's period. A null bound leaves that side of the period open.
    """
    enrolment_keys = ["site_id", "program_id"]
    last_updated = F.col("last_updated")
    reported_counts = (
        audits.summary.where(
            F.col("site_id").isNotNull() & F.col("program_id").isNotNull()
        )
        .groupBy(*enrolment_keys)
        .agg(
            F.max("observations_found").alias("reported"),
            F.min("updated_from").alias("updated_from"),
            F.max("updated_thru").alias("updated_thru"),
        )
    )
    periods = skew_join(
        audits.tracers.select(*enrolment_keys, "tracer_id").distinct(),
        reported_counts,
        enrolment_keys,
    )
    loaded_counts = (
        skew_join(audits.headers, periods, ["site_id", "tracer_id"])
        .where(
            last_updated.between(
                F.coalesce("updated_from", last_updated),
                F.coalesce("updated_thru", last_updated),
            )
        )
        .groupBy(*enrolment_keys)
        .agg(F.count_distinct("observation_id").alias("loaded"))
    )
    difference = F.col("loaded") - F.col("reported")
    status = (
        F.when(difference == 0, "match")
        .when(difference < 0, "missing")
        .when(difference > 0, "extra")
        .otherwise("unreported")
    )
    return (
        reported_counts.join(loaded_counts, enrolment_keys, "left")
        .fillna({"loaded": 0})
        .select(
            *enrolment_keys,
            "reported",
            "loaded",
            difference.alias("difference"),
            status.alias("status"),
        )
    )


def environment_drift(
    read_table: Callable[[TableSpec], DataFrame], baseline: str = PRODUCTION
) -> DataFrame:
    """Find programs, sites and checklists in other environments that have drifted from the baseline.

    Test runs against drifted records are not representative. The latest version of each is either
    ``missing`` from the baseline or ``differs`` from the baseline version; load timestamps are ignored.
    """

    def detect_drift(spec: TableSpec, *keys: str) -> DataFrame:
        compare_cols = [
            c
            for c in spec.columns
            if c not in (*keys, "created_at", "last_updated", "environment")
        ]
        latest = (
            read_table(spec)
            .groupBy("environment", *keys)
            .agg(F.max(version_sort_key(spec.columns, keys)).alias("own"))
        )
        is_baseline = F.col("environment") == baseline
        baseline_versions = latest.where(is_baseline).select(
            *keys, F.col("own").alias("usual")
        )
        exists_in_baseline = F.col("usual").isNotNull()
        return skew_join(
            latest.where(~is_baseline), baseline_versions, keys, "left"
        ).select(
            F.lit(spec.name).alias("table_name"),
            "environment",
            F.expr("site_id" if "site_id" in keys else "bigint(NULL)").alias("site_id"),
            F.col(keys[-1]).alias("entity_id"),
            F.when(exists_in_baseline, "differs").otherwise("missing").alias("drift"),
            F.when(
                exists_in_baseline, changed_columns("own", "usual", compare_cols)
            ).alias("changed_columns"),
        )

    drift_dfs = [
        detect_drift(PROGRAMS, "program_id"),
        detect_drift(SITES, "site_id"),
        detect_drift(TRACERS, "site_id", "tracer_id"),
    ]
    return reduce(DataFrame.union, drift_dfs).where(
        "changed_columns IS DISTINCT FROM ''"
    )


def column_profile(
    read_table: Callable[[TableSpec], DataFrame],
    specs: Sequence[TableSpec] = STORED_TABLES,
) -> DataFrame:
    """Profile each column's null, blank and exact distinct counts and max length, in one scan per table.

    Cells are pre-aggregated by value, so a skewed column's dominant value shuffles only one row
    per task. Only string columns are compared as strings; the rest are converted to bigint.
    """
    columns = [(spec.name, field) for spec in specs for field in spec.fields]

    def build_stack_args(column_index: int, field: Field) -> str:
        null_string = "CAST(NULL AS string)"
        null_bigint = "CAST(NULL AS bigint)"
        if field.type == "string":
            return f"{column_index}, {field.name}, {null_bigint}"
        if field.type == "timestamp":
            return f"{column_index}, {null_string}, unix_micros({field.name})"
        return f"{column_index}, {null_string}, CAST({field.name} AS bigint)"

    def unpivot_table(spec: TableSpec) -> DataFrame:
        stack_args = [
            build_stack_args(i, field)
            for i, (table, field) in enumerate(columns)
            if table == spec.name
        ]
        return read_table(spec).selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (number, text, whole)"
        )

    value_counts = (
        reduce(DataFrame.union, map(unpivot_table, specs))
        .groupBy("number", "text", "whole")
        .count()
    )
    row_count = F.col("count")
    is_not_null = F.col("text").isNotNull() | F.col("whole").isNotNull()
    column_stats = value_counts.groupBy("number").agg(
        F.sum(row_count).alias("n_rows"),
        F.sum(F.when(~is_not_null, row_count)).alias("null_rows"),
        F.count_if(is_not_null).alias("distinct_values"),
        F.max(F.when(is_not_null, row_count)).alias("top_value_rows"),
        F.sum(F.when(F.trim("text") == "", row_count)).alias("blank_rows"),
        F.max(F.length("text")).alias("max_length"),
    )
    # Left join from the declared schema so that columns of empty tables are still listed.
    values_sql = ", ".join(
        f"({i}, '{t}', '{f.name}', {f.type == 'string'})"
        for i, (t, f) in enumerate(columns)
    )
    metadata = value_counts.sparkSession.sql(
        f"VALUES {values_sql} AS declared(number, table_name, column_name, is_text)"
    )
    count_cols = ["n_rows", "null_rows", "distinct_values", "top_value_rows"]
    return (
        metadata.join(column_stats, "number", "left")
        .fillna(0, [*count_cols, "blank_rows"])
        .withColumn("blank_rows", F.when(F.col("is_text"), F.col("blank_rows")))
        .select("table_name", "column_name", *count_cols, "blank_rows", "max_length")
    )


def answer_rule_violations(audits: Audits) -> DataFrame:
    """Count the answer rows that violate each rule, per observation and question.

    Answers missing either id are reported only as ``missing_id``. Exact duplicates are not a ``conflict``.
    """
    numerator = F.col("numerator")
    denominator = F.col("denominator")
    row_count = F.count("*")
    violations = {
        "half_score": numerator.isNull() != denominator.isNull(),
        "bad_denominator": numerator.isNotNull() & (denominator <= 0),
        "out_of_range": (denominator > 0) & ~numerator.between(0, denominator),
    }

    def values_differ(column: str) -> Column:
        return (F.min(column) != F.max(column)) | F.count(column).between(
            1, row_count - 1
        )

    has_conflict = (
        values_differ("numerator")
        | values_differ("denominator")
        | values_differ("is_not_applicable")
    )
    has_ids = F.col("observation_id").isNotNull() & F.col("question_id").isNotNull()
    group_keys = ["observation_id", "question_id"]
    violation_aggs = [
        F.count_if(~has_ids).alias("missing_id"),
        *[
            F.count_if(has_ids & is_applicable() & condition).alias(rule)
            for rule, condition in violations.items()
        ],
        F.when(has_ids & has_conflict, row_count).alias("conflict"),
    ]
    violation_counts = aggregate_with_bounded_partitions(
        audits.details, group_keys, violation_aggs
    )
    return violation_counts.unpivot(group_keys, None, "rule", "n_rows").where(
        F.col("n_rows") > 0
    )
