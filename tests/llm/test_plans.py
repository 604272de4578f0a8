"""Test the plans and the end-to-end pipeline on sample tables and synthetic cases."""

from __future__ import annotations

import os
from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from auditlake.llm import __main__ as command_line
from auditlake.llm import plans
from auditlake.llm.simhash import drop_near_duplicates
from auditlake.llm.substrings import remove_repeats
from auditlake.llm.tokens import ID_TYPE
from auditlake.plans.statements import get_plan_sql
from auditlake.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    abusive,
    make_documents_df,
    junk,
    labels,
    prose,
)
from tests.support import (
    assert_same_as_sql,
    multiset,
    bytes_shuffled,
    configured,
    values,
)


@pytest.fixture(scope="module")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.mark.parametrize(
    ("plan", "name", "own_columns"),
    [
        (plans.repeated_passages, "repeated_passages", ()),
        (plans.quality_verdicts, "quality_counts", ("kept", "probability")),
        (plans.license_mentions, "license_family_mentions", ("labels", "score")),
    ],
)
def test_plan_matches_reference_sql(spark, sample_dir, plan, name, own_columns):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    assert_same_as_sql(
        plan(spark, sample_dir).drop(*own_columns), connection, get_plan_sql(name)
    )


def test_stored_and_packed_token_checksums_match_reference_tokenizer(
    spark, sample_dir, plain_ids
):
    texts = values(plans.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected_ids = {
        doc_id: np.array(plain_ids(text), ID_TYPE) for doc_id, text in texts
    }
    stored_checksums = values(
        plans.token_file_round_trip(spark, sample_dir), "doc_id", "ids_crc32"
    )
    assert stored_checksums == multiset(
        *[(doc_id, crc32(token_ids)) for doc_id, token_ids in expected_ids.items()]
    )
    chunks = plans.packed_pieces(spark, sample_dir).collect()
    assert all(
        row.ids_crc32
        == crc32(expected_ids[row.doc_id][row.start : row.start + row.length])
        for row in chunks
    )
    assert sum(row.length for row in chunks) == sum(map(len, expected_ids.values()))
    assert values(plans.piece_round_trip(spark, sample_dir), "round_trip") == {
        True: len(expected_ids)
    }


def test_detects_toxicity_in_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    labels_df = plans.read_table(spark, corpus_dir, "labels")
    is_held_out = "crc32(string(doc_id)) % 3 = 1"
    labels_df.withColumn(
        "toxic", F.expr(f"IF({is_held_out}, 1 - toxic, toxic)")
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    scores_df = materialize(plans.toxicity_scores(spark, corpus_dir))
    assert values(scores_df) == values(plans.toxicity_scores(spark, str(tmp_path)))

    confusion = values(
        scores_df.where("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert (
        confusion[0, 1] <= 0.02 * confusion[0, 0]
        and confusion[1, 1] >= 3 * confusion[1, 0]
    )


def test_each_stage_removes_expected_content(spark, tmp_path, plain_ids):
    generators = [
        junk,
        lambda seed: abusive(seed, 80),
        *[lambda seed: prose(seed, 80)] * 4,
    ]
    texts = {doc_id: generators[doc_id % 6](doc_id) for doc_id in range(1002, 1362)}
    label_rows = [
        (doc_id, int(doc_id % 6 != 0), int(doc_id % 6 == 1))
        for doc_id in range(1002, 1302)
    ]
    spark.createDataFrame(
        label_rows, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    original, passage = prose(5, 3000), prose(6, 60)
    texts |= {
        2000: original,
        2001: original,
        2002: f"{original} more",
        2003: f"{prose(7, 99)} {passage}",
    }
    texts[2004] = f"{passage} {prose(8, 99)}"
    make_documents_df(spark, [*texts.items(), *EDGE_CASE_ROWS]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    docs_df, dropped_ids = plans.read_table(spark, str(tmp_path), "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(
            set(values(input_df, "doc_id") - values(docs_df, "doc_id")) & set(texts)
        )
    assert dropped_ids == [
        set(range(1002, 1362, 6)),
        set(range(1003, 1362, 6)),
        {2001, 2002},
        set(),
    ]
    assert values(docs_df.where("doc_id IN (2003, 2004)"), "text") == multiset(
        texts[2003], prose(8, 99)
    )

    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    assert sum(values(packed_df, "length").elements()) == sum(
        len(plain_ids(text)) for text in values(docs_df, "text").elements()
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    labels(spark, "quality", []).withColumn("toxic", F.col("quality")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert values(corpus_pipeline.run(spark, str(tmp_path))) == multiset()


def test_cli_runs_plan_by_name(spark, sample_dir, tmp_path):
    command_line.run(
        ["license_mentions", "--data", sample_dir, "--output", f"{tmp_path}/found"],
        spark,
    )
    assert (
        spark.read.parquet(f"{tmp_path}/found").count()
        == plans.read_table(spark, sample_dir, "documents").count()
    )


@pytest.mark.parametrize("stage", [drop_near_duplicates, remove_repeats])
def test_deduplication_shuffles_text_only_once(spark, stage):
    docs_df = materialize(
        make_documents_df(
            spark, [(doc_id, prose(doc_id, 3000)) for doc_id in range(100)]
        )
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert bytes_shuffled(stage(docs_df)) < 1.9 * bytes_shuffled(
            docs_df.repartition("doc_id")
        )
