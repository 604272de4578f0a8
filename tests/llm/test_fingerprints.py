"""Test fingerprint subtraction against exact set differences."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from auditlake.llm import fingerprints
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_words,
)
from tests.support import multiset, physical_plan, values


def paragraphs(text):
    return {" ".join(split_words(line)) for line in (text or "").split("\n")} - {""}


def numbered_lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def compare_text_pairs(spark, pairs, **kwargs):
    table = pa.table(
        {
            name: pa.array([pair[i] for pair in pairs], pa.string())
            for i, name in enumerate("ab")
        }
    )
    return fingerprints.compare_versions(
        spark.createDataFrame(table), "a", "b", **kwargs
    )


@pytest.mark.parametrize("width", [1, fingerprints.DEFAULT_WIDTH])
def test_peeling_recovers_exact_paragraph_diff(spark, width):
    rng = random.Random(width)
    pairs = [
        (first, second)
        for first in EDGE_CASE_TEXTS[:8]
        for second in EDGE_CASE_TEXTS[:8]
    ]
    pairs += [
        tuple(numbered_lines(rng.choices(range(size), k=size)) for _ in "ab")
        for size in range(1, 200, 7)
    ]
    pairs += [(EDGE_CASE_TEXTS[-1], EDGE_CASE_TEXTS[-2])]
    diff_df = compare_text_pairs(spark, pairs, width=width).withColumns(
        {
            "gone": fingerprints.filter_paragraphs_by_digest("a", "b_change.removed"),
            "new": fingerprints.filter_paragraphs_by_digest("b", "b_change.added"),
        }
    )
    widths = set()
    for row in diff_df.collect():
        old, new = paragraphs(row.a), paragraphs(row.b)
        assert (set(row.gone), set(row.new)) == (old - new, new - old)
        assert (len(row.b_change.removed), len(row.b_change.added)) == (
            len(old - new),
            len(new - old),
        )
        assert row.b_change.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.a_fingerprint == row.b_fingerprint) == (old == new)
        widths.add(row.b_change.width)
    assert min(widths) == width and len(widths) > 2


def test_stored_fingerprints_are_compact_and_decode_only_small_diffs(spark):
    original, edited, unrelated = (
        numbered_lines(range(start, start + 3000)) for start in (0, 5, 9000)
    )
    stored_df = compare_text_pairs(
        spark, [(original, edited), (original, unrelated)]
    ).select("a_fingerprint", "b_fingerprint")
    assert max(map(len, values(stored_df, "a_fingerprint"))) < 3300
    diff = fingerprints.subtract_fingerprints("a_fingerprint", "b_fingerprint")
    actual = values(stored_df.select(F.array_size(diff["added"]), diff["likeness"]))
    assert actual == multiset((5, 2995 / 3005), (None, None))


def test_subtraction_returns_null_for_mismatched_widths_or_null_input(spark):
    df = spark.sql("SELECT '32:' AS old, explode(array('64:', NULL)) AS new")
    assert values(
        df.select(fingerprints.subtract_fingerprints("old", "new").isNull())
    ) == multiset((True,), (True,))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_preserves_rows_and_columns_without_python_udf_or_shuffle(
    spark, tmp_path, rows
):
    make_documents_df(spark, rows).withColumn("c", F.col("text")).write.parquet(
        str(tmp_path / "rows")
    )
    input_df = spark.read.parquet(str(tmp_path / "rows"))
    result_df = fingerprints.compare_versions(input_df, "text", "c")
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Exchange")
        if keyword in physical_plan(result_df)
    ]
    assert values(
        result_df.where("c_change.likeness = 1"), *input_df.columns
    ) == values(input_df)


def test_supports_arbitrary_column_names(spark):
    df = spark.sql(
        r"SELECT 'a\nb' AS `v1.text`, 'a' AS `v2``text`, 7 AS `meta.size`, 0 AS `V1.TEXT_fingerprint`"
    )
    (row,) = fingerprints.compare_versions(df, "v1.text", "v2`text").collect()
    assert (row["v2`text_change"].likeness, row["meta.size"]) == (0.5, 7)
