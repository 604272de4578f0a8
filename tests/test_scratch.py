"""Tests for the storage location and cleanup of intermediate results."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from auditlake import scratch
from tests.support import local_path


def test_scratch_uses_shared_folder_and_cleans_up_only_its_own_files(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "_own_folders", {})
    shared_dir = local_path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    (shared_dir / "of-another-job").mkdir()
    materialized_path = local_path(scratch.materialize(spark.range(3)).inputFiles()[0])
    with scratch.staged(spark.range(3)) as staged_df:
        staged_path = local_path(staged_df.inputFiles()[0])
    assert (
        materialized_path.is_relative_to(shared_dir)
        and materialized_path.exists()
        and not staged_path.exists()
    )

    scratch.clear_scratch()
    assert not materialized_path.exists() and (shared_dir / "of-another-job").exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.create_scratch_folder(session, "result")


def test_local_mode_uses_temp_folder_without_modifying_session(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(scratch, "_own_folders", {})
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(scratch.tempfile, "tempdir", str(tmp_path))
    monkeypatch.setattr(
        type(spark.sparkContext), "getCheckpointDir", lambda context: None
    )
    monkeypatch.delattr(type(spark.sparkContext), "setCheckpointDir")
    assert local_path(
        scratch.materialize(spark.range(1)).inputFiles()[0]
    ).is_relative_to(tmp_path)
