"""Query plans that apply the operators with production settings, given a Spark session and a data directory.

The directory contains ``documents.parquet`` and, for the classifiers, ``labels.parquet`` with the columns
``doc_id``, ``quality`` and ``toxic``. Plans return digests of texts and token ids so runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.license_texts import FAMILY_PHRASES
from auditlake.llm.licenses import scan_licenses
from auditlake.llm.packing import tokenize_and_split, pack
from auditlake.llm.quality import assess_quality, fit_quality_model
from auditlake.llm.sentence_pieces import PieceCodec, UnigramVocabulary
from auditlake.llm.simhash import near_duplicate_groups
from auditlake.llm.substrings import find_duplicate_substrings
from auditlake.llm.token_files import read_token_files, write_token_files
from auditlake.llm.tokens import ID_TYPE, DocumentTokenizer, resolve_vocabulary_path
from auditlake.llm.toxicity import THRESHOLD, fit_toxicity_model, score_toxicity
from auditlake.operators.columns import repartition_small_scan
from auditlake.scratch import create_scratch_folder

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_corpus_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> DocumentTokenizer:
    """Load the byte-level tokenizer, using id 0 as the end-of-document token."""
    return DocumentTokenizer(
        spark, resolve_vocabulary_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir), end_id=0
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as unigram pieces and check that decoding restores the original text."""
    codec = PieceCodec(
        spark,
        UnigramVocabulary.load(resolve_vocabulary_path(PIECE_MODEL, tokenizer_dir)),
    )
    return codec.round_trip(_read_documents(spark, data_dir)).select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == F.col("text")).alias("round_trip"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of the remaining text."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return find_duplicate_substrings(
        _read_documents(spark, data_dir), window=50
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component at Hamming distance <= 2."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A third of the ids are ``held_out`` from training for evaluation."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    model = fit_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)
    return score_toxicity(_read_documents(spark, data_dir), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality probability and filter decision."""
    model = fit_quality_model(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return assess_quality(_read_documents(spark, data_dir), model)


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files under ``spark.checkpoint.dir``, and list what reading them gives."""
    path = create_scratch_folder(spark, "tokens").path
    write_token_files(
        read_table(spark, data_dir, "documents"),
        load_corpus_tokenizer(spark, tokenizer_dir),
        path,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate mentions of the main license families in each document and list all detected licenses."""
    family_spans = F.filter("spans", lambda span: span["phrase"].isin(*FAMILY_PHRASES))
    return (
        scan_licenses(_read_documents(spark, data_dir))
        .withColumn("families", family_spans)
        .select(
            "doc_id",
            "n_words",
            F.size("families").cast("long").alias("n_base"),
            F.array_min("families.first_word").alias("first_word"),
            F.array_max("families.first_word").alias("last_word"),
            F.array_join(F.sort_array(F.array_distinct("families.label")), ",").alias(
                "base_labels"
            ),
            F.array_join("labels", ",").alias("labels"),
            "score",
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return each piece's sequence assignment."""
    pieces = tokenize_and_split(
        _read_documents(spark, data_dir),
        load_corpus_tokenizer(spark, tokenizer_dir),
        SEQUENCE_LENGTH,
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))
