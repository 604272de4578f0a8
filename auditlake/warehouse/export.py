"""Export observations as nested JSON documents for consumers outside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.audits import Audits
from auditlake.operators.joins import skew_join

DOCUMENT_SCHEMA = """
    observation_id bigint, site_id bigint, tracer_id bigint, observation_date timestamp,
    observation_note string,
    answers array<struct<question_id: bigint, numerator: bigint, denominator: bigint,
                         is_not_applicable: boolean, question_response: string>>
"""

# Spark's default timestamp format has only millisecond precision.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_HEADER_FIELDS = ("site_id", "tracer_id", "observation_date", "observation_note")
_ANSWER_FIELDS = (
    "question_id",
    "numerator",
    "denominator",
    "is_not_applicable",
    "question_response",
)


def observation_documents(audits: Audits) -> DataFrame:
    """Return each current header with a sorted array of its distinct answers.

    Orphaned answers are filtered out before aggregation and duplicates are removed during it, so
    no array grows larger than its output document requires.
    """
    answers = (
        skew_join(
            audits.details,
            audits.headers.select("observation_id").distinct(),
            "observation_id",
            "semi",
        )
        .groupBy("observation_id")
        .agg(F.sort_array(F.collect_set(F.struct(*_ANSWER_FIELDS))).alias("answers"))
    )
    documents = audits.current_headers(*_HEADER_FIELDS).join(
        answers, "observation_id", "left"
    )
    return documents.withColumn("answers", F.coalesce("answers", F.array()))


def write_documents(documents: DataFrame, path: str) -> None:
    """Write documents as JSON Lines. The output folder must not already exist."""
    documents.write.options(ignoreNullFields=False, **_JSON_OPTIONS).json(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read exported documents, failing on any record that does not match the declared schema."""
    return (
        spark.read.schema(DOCUMENT_SCHEMA)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(path)
    )
