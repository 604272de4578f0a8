"""Run pipeline stages sequentially with checkpoints, so an interrupted run resumes after its last completed stage.

Each stage writes to a new subdirectory of the work directory. A small checkpoint file pointing to it is written
only after the output is complete, so partial output is never read and no cleanup is needed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from hashlib import sha256

from pyspark.sql import DataFrame

from auditlake.folders import Folder
from auditlake.scratch import write_and_reload

Stage = tuple[str, Callable[[DataFrame], DataFrame]]


@dataclass(frozen=True)
class StageCheckpoint:
    """Metadata for a completed stage. ``origin`` is a hash of the input file names and all stage names so far."""

    stage: str
    origin: str
    path: str
    rows: int


def run_stages(
    df: DataFrame, stages: Sequence[Stage], work_dir: Folder, input_files: Iterable[str]
) -> DataFrame:
    """Run the stages that have no checkpoint in ``work_dir`` and return the last stage's persisted output.

    ``input_files`` lists every file the stages read. Raises ``ValueError`` if existing checkpoints come from
    different input files or stages. Only names are compared, so changes to file contents are not detected.
    """
    work_dir.make()
    lineage_hash = sha256(json.dumps(sorted(input_files)).encode())
    for stage_index, (name, transform) in enumerate(stages):
        lineage_hash.update(json.dumps(name).encode())
        if not work_dir.exists(_checkpoint_filename(stage_index)):
            path = work_dir.fresh(f"stage-{stage_index}").path
            checkpoint = StageCheckpoint(
                name,
                lineage_hash.hexdigest(),
                path,
                write_and_reload(transform(df), path).count(),
            )
            work_dir.write_text(
                _checkpoint_filename(stage_index), json.dumps(asdict(checkpoint))
            )
        checkpoint = _read_checkpoint(work_dir, stage_index)
        if checkpoint.origin != lineage_hash.hexdigest():
            raise ValueError(
                f"{work_dir.path} holds the work of other input files or other stages"
            )
        df = df.sparkSession.read.parquet(checkpoint.path)
    return df


def list_checkpoints(work_dir: Folder) -> list[StageCheckpoint]:
    """Return the checkpoints in ``work_dir`` in stage order."""
    checkpoints = []
    while work_dir.exists(_checkpoint_filename(len(checkpoints))):
        checkpoints.append(_read_checkpoint(work_dir, len(checkpoints)))
    return checkpoints


def _checkpoint_filename(stage_index: int) -> str:
    return f"stage-{stage_index}.json"


def _read_checkpoint(work_dir: Folder, stage_index: int) -> StageCheckpoint:
    return StageCheckpoint(
        **json.loads(work_dir.read_text(_checkpoint_filename(stage_index)))
    )
