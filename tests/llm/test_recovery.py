"""Test that jobs recover from shuffle file loss or interruption and produce the same rows as a failure-free run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

import corpus_pipeline
from auditlake.folders import Folder
from auditlake.llm import plans
from auditlake.llm.stages import list_checkpoints, run_stages
from auditlake.llm.tokens import ID_TYPE
from tests.support import multiset, configured, values

# Use more tasks than cores so that shuffle files are lost when only some of a stage's tasks have read their input.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "17",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def losing_the_machine(spark):
    """Simulate losing the worker that holds all shuffle files once per job, then assert that a stage was retried."""
    sc = spark.sparkContext
    stop_event = Event()
    affected_jobs = set()
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    scheduler = jvm_sc.dagScheduler()
    host = jvm_sc.env().blockManager().blockManagerId().host()

    def inject_worker_loss():
        while not stop_event.wait(0.002):
            if new_jobs := set(tracker.getActiveJobsIds()) - affected_jobs:
                scheduler.workerRemoved("worker", host, "lost for the test")
                affected_jobs.update(new_jobs)

    with ThreadPoolExecutor(1) as pool, configured(spark, MANY_PARTITIONS_CONF):
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    stage_ids = [
        stage_id
        for job in filter(None, map(tracker.getJobInfo, affected_jobs))
        for stage_id in job.stageIds
    ]
    assert any(
        stage.currentAttemptId
        for stage in filter(None, map(tracker.getStageInfo, stage_ids))
    )


@pytest.fixture(scope="module")
def undisturbed(spark, sample_dir):
    return corpus_pipeline.run(spark, sample_dir)


def test_pipeline_recovers_from_shuffle_file_loss(spark, sample_dir, undisturbed):
    with losing_the_machine(spark):
        actual = values(corpus_pipeline.run(spark, sample_dir))
    assert actual == values(undisturbed)


def test_token_file_round_trip_recovers_from_shuffle_file_loss(spark, sample_dir):
    with losing_the_machine(spark):
        actual = values(plans.token_file_round_trip(spark, sample_dir))
    assert actual == values(plans.token_file_round_trip(spark, sample_dir))


def test_resumed_pipeline_skips_completed_stages(
    spark, sample_dir, undisturbed, tmp_path, monkeypatch
):
    def fail_while_writing(spark, docs, sf_dir):
        return docs.where("raise_error('stopped') IS NULL")

    original_stages = corpus_pipeline.STAGES
    work_dir = str(tmp_path / "work")
    failing_stages = [(name, fail_while_writing) for name, _ in original_stages]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", original_stages[:3] + failing_stages[3:]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, sample_dir, work_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", failing_stages[:3] + original_stages[3:]
    )
    corpus_pipeline.main(
        ["--data", sample_dir, "--work", work_dir, "--output", f"{tmp_path}/sequences"],
        spark,
    )
    assert [
        checkpoint.stage for checkpoint in list_checkpoints(Folder(spark, work_dir))
    ] == [name for name, _ in original_stages]
    sequences = {
        row.sequence_id: row.ids
        for row in spark.read.parquet(f"{tmp_path}/sequences").collect()
    }
    chunks = undisturbed.collect()
    assert all(
        sequences[row.sequence_id].startswith(row.ids, row.offset * ID_TYPE.itemsize)
        for row in chunks
    )
    assert sum(map(len, sequences.values())) == sum(len(row.ids) for row in chunks)


def test_rejects_checkpoints_from_different_input_files_or_stages(spark, tmp_path):
    input_df = spark.range(4)
    work_dir = Folder(spark, str(tmp_path / "some work"))
    odd_stage = ("odd", lambda df: df.where("id % 2 = 1"))
    small_stage = ("small", lambda df: df.where("id < 2"))
    assert values(
        run_stages(input_df, [odd_stage], work_dir, ["a", "b"]), "id"
    ) == multiset(1, 3)
    assert values(
        run_stages(input_df, [odd_stage, small_stage], work_dir, ["b", "a"]), "id"
    ) == multiset(1)
    assert [
        (checkpoint.stage, checkpoint.rows) for checkpoint in list_checkpoints(work_dir)
    ] == [("odd", 2), ("small", 1)]
    for stages, files in [
        ([odd_stage, small_stage], ["a"]),
        ([small_stage, odd_stage], ["a", "b"]),
    ]:
        with pytest.raises(ValueError, match="other input files or other stages"):
            run_stages(input_df, stages, work_dir, files)
