"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the data folder, whose ``documents``
and ``labels`` tables are used to train the two classifiers. Every stage but the last returns the retained
rows with all input columns preserved, including any extra ones.

Null text is treated as empty, so the quality stage drops it. The near-duplicate stage also deduplicates
identical rows. Rows with a null id are filtered and packed as usual, but are left unchanged by substring
deduplication. Empty input produces empty output.

Run ``python corpus_pipeline.py --help`` for command-line usage.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.folders import Folder
from auditlake.llm.packing import assemble_sequences, tokenize_and_split, pack
from auditlake.llm.plans import SEQUENCE_LENGTH, load_corpus_tokenizer, read_table
from auditlake.llm.quality import drop_low_quality, fit_quality_model
from auditlake.llm.simhash import drop_near_duplicates
from auditlake.llm.stages import list_checkpoints, run_stages
from auditlake.llm.substrings import remove_repeats
from auditlake.llm.toxicity import drop_toxic, fit_toxicity_model
from auditlake.operators.columns import repartition_small_scan
from auditlake.scratch import clear_scratch, create_scratch_folder
from auditlake.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or classified as low quality."""
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(repartition_small_scan(docs), model)


def keep_civil_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are likely to be toxic."""
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(repartition_small_scan(docs), model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(
        repartition_small_scan(docs), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50 words or more from all but the first document containing them."""
    return remove_repeats(repartition_small_scan(docs), window=50)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each chunk with its token ids and sequence position."""
    chunks_df = tokenize_and_split(
        repartition_small_scan(docs), load_corpus_tokenizer(spark), SEQUENCE_LENGTH
    )
    return pack(chunks_df, SEQUENCE_LENGTH).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("toxicity", keep_civil_documents),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each output as Parquet for the next stage.

    Checkpoints are written under ``spark.checkpoint.dir``, or to a shared ``work_dir``, which lets a later
    run resume after the last completed stage.
    """
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    checkpoint_folder = (
        Folder(spark, work_dir)
        if work_dir
        else create_scratch_folder(spark, "pipeline")
    )
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_stages(
        docs, stages, checkpoint_folder, [*docs.inputFiles(), *labels.inputFiles()]
    )


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Write the training sequences as Parquet and print each stage's output row count."""
    parser = ArgumentParser(
        description="Filter, deduplicate and pack a corpus into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--work",
        required=True,
        help="folder for the stages' results; name it again to resume",
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args(arguments)
    spark = spark or build_session()
    assemble_sequences(run(spark, args.data, args.work)).write.parquet(args.output)
    for checkpoint in list_checkpoints(Folder(spark, args.work)):
        print(f"{checkpoint.stage}: {checkpoint.rows} rows in {checkpoint.path}")


if __name__ == "__main__":
    try:
        main()
    finally:
        clear_scratch()
