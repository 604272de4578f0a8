"""Run one of the text plans on a data folder: ``python -m auditlake.llm --help``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from auditlake.llm import plans
from auditlake.scratch import clear_scratch
from auditlake.session import build_session

_PLANS = {
    plan.__name__: plan
    for plan in (
        plans.quality_verdicts,
        plans.toxicity_scores,
        plans.near_duplicates,
        plans.repeated_passages,
        plans.license_mentions,
        plans.piece_round_trip,
        plans.token_file_round_trip,
        plans.packed_pieces,
    )
}


def run(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected plan and write its result as Parquet."""
    parser = ArgumentParser(
        prog="python -m auditlake.llm", description="Report on a corpus of documents."
    )
    parser.add_argument("plan", choices=_PLANS)
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    options = parser.parse_args(argv)
    _PLANS[options.plan](spark or build_session(), options.data).write.parquet(
        options.output
    )


if __name__ == "__main__":
    try:
        run()
    finally:
        clear_scratch()
