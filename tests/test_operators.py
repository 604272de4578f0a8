"""Tests that compare skew-safe operators with plain Python and check their physical plans."""

from __future__ import annotations

import random
import re
import statistics
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from auditlake import Audits, DataFolder
from auditlake.operators.components import component_roots
from auditlake.operators.grouping import aggregate_with_bounded_partitions
from auditlake.operators.joins import skew_left_join, skew_join
from auditlake.operators.ordered import (
    value_distribution,
    top_n_per_group,
    max_before,
    median_of_distribution,
    min_after,
    sum_before,
    with_cumulative_columns,
    with_value_as_of,
)
from auditlake.operators.runs import failure_runs
from auditlake.operators.versions import get_latest_records, get_latest_columns
from auditlake.plans.statements import get_plan_sql
from auditlake.quality.tables import answer_rule_violations
from auditlake.reports.questions import question_cofailure
from auditlake.schemas import DETAILS, HEADERS
from auditlake.warehouse.constraints import with_defaults
from tests.support import (
    assert_same_as_sql,
    utc_time,
    make_audits,
    multiset,
    bytes_shuffled,
    configured,
    create_duckdb_connection,
    make_df,
    header,
    physical_plan,
    values,
)

# Disable broadcast joins and lower AQE thresholds so Spark treats a few hundred kilobytes as a large table.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def test_get_latest_records_keeps_whole_row_and_breaks_ties_by_greatest_row(spark):
    rows = [
        (1, "z", 1, 1),
        (1, None, 2, None),
        (2, None, 1, 9),
        (2, "～", 1, 5),
        (2, "😀", 1, None),
    ]
    latest_df = get_latest_records(
        spark.createDataFrame(rows, "id int, text string, last_updated int, n int"),
        "id",
    )
    assert values(latest_df) == multiset((1, None, 2, None), (2, "😀", 1, None))
    assert "partial_max" in physical_plan(latest_df)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti", "expanding"])
def test_skew_join_splits_hot_key_between_two_aggregations(spark, how):
    facts_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "xxhash64(id) AS fact"
    )
    lookup_df = spark.range(5_000).groupBy(F.expr("id div 2").alias("key")).count()
    with configured(spark, LARGE_DATA_SETTINGS):
        if how == "expanding":
            joined_df, baseline_df = skew_left_join(
                lookup_df, facts_df, "key"
            ), lookup_df.join(facts_df, "key", "left")
        else:
            joined_df, baseline_df = skew_join(
                facts_df, lookup_df, "key", how
            ), facts_df.join(lookup_df, "key", how)
        checksum = F.sum(F.hash(*sorted(joined_df.columns)))
        split_df, unsplit_df = (
            df.groupBy("key").agg(F.max("fact"), checksum)
            for df in (joined_df, baseline_df)
        )
        assert set(split_df.collect()) == set(unsplit_df.collect())
    assert "skew=true" in physical_plan(split_df)
    assert "skew=true" not in physical_plan(unsplit_df)


def test_cumulative_columns_span_bucket_boundaries(spark):
    rng = random.Random(3)
    groups = {key: sorted(rng.sample(range(-200, 200), 60)) for key in (1, 2, None)}
    df = spark.createDataFrame(
        [(key, n) for key, numbers in groups.items() for n in numbers], "key int, n int"
    )
    n = F.col("n")
    cumulative_df = with_cumulative_columns(
        df,
        ["key"],
        ["n"],
        F.floor(n / 16),
        total=sum_before(n),
        before=max_before(n),
        after=min_after(n),
    )
    expected = [
        (
            key,
            value,
            sum(numbers[:i]),
            max(numbers[:i], default=None),
            min(numbers[i + 1 :], default=None),
        )
        for key, numbers in groups.items()
        for i, value in enumerate(numbers)
    ]
    assert values(cumulative_df) == multiset(*expected)


def test_as_of_join_returns_version_effective_at_event_time(spark):
    rng = random.Random(8)

    def generate_events(count):
        return [
            (
                rng.randint(1, 3),
                utc_time("2024-01-01") + timedelta(hours=9 * rng.randint(0, 30)),
            )
            for _ in range(count)
        ]

    events = generate_events(200)
    versions = [
        (key, time, rng.randint(0, 9)) for key, time in generate_events(40) if key < 3
    ]
    expected = [
        (
            key,
            time,
            max(
                [(t, v) for k, t, v in versions if k == key and t <= time],
                default=(None, None),
            )[1],
        )
        for key, time in events
    ]
    events_df = spark.createDataFrame(events, "key int, time timestamp")
    versions_df = spark.createDataFrame(versions, "key int, time timestamp, value int")
    assert values(
        with_value_as_of(events_df, versions_df, ["key"], "time", "value")
    ) == multiset(*expected)


def test_medians_are_exact_for_odd_even_and_tied_groups(spark):
    rng = random.Random(4)
    groups = {
        size: [rng.randint(-6, 6) / 2 for _ in range(size)] for size in range(1, 30)
    }
    df = spark.createDataFrame(
        [(key, x) for key, xs in groups.items() for x in xs], "key int, x double"
    )
    medians_df = (
        value_distribution(df, ["key"], "x", 1.5)
        .groupBy("key")
        .agg(median_of_distribution("x"))
    )
    assert values(medians_df) == multiset(
        *[(key, statistics.median(xs)) for key, xs in groups.items()]
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_n_df = top_n_per_group(
        spark.range(100).withColumn("key", F.col("id") > 0), ["key"], ["id"], 2, "nth"
    )
    assert values(top_n_df, "id", "nth") == multiset((0, 1), (1, 1), (2, 2))
    assert re.search(r"WindowGroupLimit .*Partial", physical_plan(top_n_df))


def test_failure_runs_merge_across_time_buckets(spark):
    rng = random.Random(5)
    checks = sorted(
        (
            key,
            utc_time("2024-01-01") + timedelta(minutes=20 * rng.randint(0, 60)),
            check_id,
            rng.random() < key / 5,
        )
        for key in range(6)
        for check_id in range(120)
    )
    expected = []
    for key, group_checks in groupby(checks, lambda check: check[0]):
        runs = [list(run) for _, run in groupby(group_checks, lambda check: check[3])]
        for run, next_run in zip(runs, [*runs[1:], None]):
            if run[0][3]:
                expected.append(
                    (key, run[0][2], len(run), run[-1][1], next_run and next_run[0][1])
                )

    checks_df = spark.createDataFrame(
        checks, "key int, time timestamp, number int, failed boolean"
    )
    runs_df = failure_runs(checks_df, ["key"], "time", "number", F.col("failed"))
    assert values(
        runs_df, "key", "first_id", "failures", "last_failed_at", "closed_at"
    ) == multiset(*expected)


def test_connected_components_handle_long_shuffled_chain_and_star_graph(spark):
    chain = random.Random(6).sample(range(1, 400), 399)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, n) for n in range(500, 900)
    ]
    roots_df = component_roots(
        spark.createDataFrame(edges * 2, "high bigint, low bigint")
    )
    assert values(roots_df) == multiset(
        *[(n, 1) for n in range(2, 400)], *[(n, 500) for n in [*range(501, 900), 999]]
    )


@pytest.mark.parametrize("wide", [0, 3])
def test_cofailure_preserves_all_pairs_when_wide_observations_are_processed_separately(
    spark, awkward_dir, wide
):
    pairs_df = question_cofailure(
        Audits(DataFolder(spark, awkward_dir).read), wide=wide
    )
    assert_same_as_sql(
        pairs_df,
        create_duckdb_connection(awkward_dir),
        get_plan_sql("question_cofailure"),
    )


def test_cofailure_counts_wide_observation_without_pair_explosion(spark):
    failures = [(0, question) for question in range(300_000)] + [
        (n, q) for n in (1, 2) for q in (7, 8)
    ]
    answers = [
        {"observation_id": n, "question_id": q, "numerator": 0, "denominator": 1}
        for n, q in failures
    ]
    assert values(
        question_cofailure(make_audits(spark, {DETAILS: answers}))
    ) == multiset((7, 8, 3, 3, 3, 3, 1.0))


def test_get_latest_columns_breaks_ties_using_unselected_columns(spark):
    rows = [
        header(1, site_id=9, observation_note="a"),
        header(1, site_id=3, observation_note="b"),
        header(2, site_id=9),
        header(2, site_id=None, observation_note=""),
        header(3, site_id=9, observation_note="z", last_updated="2020-01-01"),
        *[header(3, site_id=4, observation_note=note) for note in "xyy"],
    ]
    latest_df = get_latest_columns(
        make_df(spark, HEADERS, rows), "observation_id", ["site_id"]
    )
    assert values(latest_df) == multiset((1, 3), (2, None), (3, 4))


def test_get_latest_columns_avoids_shuffling_large_unselected_columns(spark):
    note_expr = (
        "array_join(transform(sequence(1, 30), n -> md5(string(id * 100 + n))), '')"
    )
    headers_df = spark.range(0, 10_000, 1, 4).selectExpr(
        "id % 5000 AS observation_id",
        f"{note_expr} AS observation_note",
        "timestamp_seconds(0) AS last_updated",
        "IF(id < 50, 1, 2) AS site_id",
    )
    baseline_df = get_latest_records(headers_df, "observation_id").select(
        "observation_id", "site_id"
    )
    pruned_df = get_latest_columns(headers_df, "observation_id", ["site_id"])
    assert values(pruned_df) == values(baseline_df)
    assert bytes_shuffled(pruned_df) < bytes_shuffled(baseline_df) / 10


def test_cofailure_pairs_wide_observations_with_recurring_failures_in_blocks(spark):
    answers_df = spark.range(3 * 600).selectExpr(
        "id % 3 AS observation_id",
        "id div 3 AS question_id",
        "0 AS numerator",
        "1 AS denominator",
    )
    pairs_df = question_cofailure(
        Audits(lambda spec: with_defaults(answers_df, spec, "production"))
    )
    assert values(pairs_df.groupBy("both_failed").count()) == multiset(
        (3, 600 * 599 // 2)
    )


def test_answer_validation_repartitions_large_input_splits_before_aggregating(spark):
    answers_df = spark.range(0, 1_200_000, 1, 2).selectExpr(
        "id div 10 AS observation_id", "id % 10 AS question_id", "1 AS numerator"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        violations_df = answer_rule_violations(
            Audits(lambda spec: with_defaults(answers_df, spec, "production"))
        )
        _, exchange, pre_shuffle_plan = physical_plan(violations_df).rpartition(
            "Exchange"
        )
        partition_sizes = list(
            values(
                violations_df.groupBy(F.spark_partition_id()).count(), "count"
            ).elements()
        )
    assert exchange and "Aggregate" not in pre_shuffle_plan
    assert sum(partition_sizes) == 1_200_000 and max(partition_sizes) < 500_000


@pytest.mark.parametrize("size", [20_000, 60_000])
def test_partition_size_stays_bounded_as_row_count_grows(spark, size):
    aggregated_df = aggregate_with_bounded_partitions(
        spark.range(0, size, 1, 1), ["id"], [F.count("*")], rows_per_task=1_000
    )
    partition_sizes = values(aggregated_df.select(F.spark_partition_id()))
    assert partition_sizes.total() == size and max(partition_sizes.values()) < 1_200


@pytest.mark.parametrize("length", [100, 500])
def test_partition_bytes_stay_bounded_as_string_length_grows(
    spark, tiny_shares, length
):
    df = spark.range(0, 10_000, 1, 1).selectExpr(f"lpad(id, {length}, '0') AS text")
    aggregated_df = aggregate_with_bounded_partitions(
        df, ["text"], [F.count("*")], rows_per_task=None
    )
    partition_sizes = values(aggregated_df.select(F.spark_partition_id()))
    assert (
        partition_sizes.total() == 10_000
        and max(partition_sizes.values()) * length < 1.3 * tiny_shares
    )


def test_hot_keys_are_aggregated_before_shuffle_without_losing_rows(spark):
    df = spark.range(0, 200_000, 1, 4).selectExpr(
        "CASE WHEN id % 100 = 0 THEN id WHEN id % 2 = 0 THEN 7 END AS key",
        "xxhash64(id) AS value",
    )
    aggregates = [F.count("*"), F.min("value"), F.bit_xor("value")]
    aggregated_df = aggregate_with_bounded_partitions(
        df, ["key"], aggregates, rows_per_task=1_000
    )
    assert (
        bytes_shuffled(aggregated_df)
        < bytes_shuffled(df.repartition("key").groupBy("key").agg(*aggregates)) / 10
    )
    assert values(aggregated_df) == values(df.groupBy("key").agg(*aggregates))
