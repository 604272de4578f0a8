"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from auditlake.llm.batches import (
    Texts,
    select_id_and_text,
    make_chunked_udf,
    text_or_empty,
)
from auditlake.llm.hamming import find_near_duplicate_edges
from auditlake.operators.components import component_roots
from auditlake.operators.joins import skew_join
from auditlake.operators.ordered import top_n_per_group
from auditlake.scratch import materialize

SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_BYTE_SLOT_OFFSETS = np.arange(8) * 256


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint, setting each bit that is set in over half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A shorter text
    is a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: Texts) -> np.ndarray:
        bits = np.zeros((len(texts), 64), bool)
        for doc_bits, doc_text in zip(bits, texts.lower()):
            words = doc_text.split()
            shingles = zip(
                *(
                    islice(words, start, None)
                    for start in range(min(shingle_words, len(words)))
                )
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
            )
            slots = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_SLOT_OFFSETS
            bit_counts = (
                np.bincount(slots.ravel(), minlength=8 * 256).reshape(8, 256)
                @ _BITS_OF_BYTE
            )
            doc_bits[:] = 2 * bit_counts.ravel() > len(hashes)
        return np.packbits(bits, bitorder="little").view("<i8")

    return make_chunked_udf(fingerprint_batch, "long")(text)


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are connected components, with edges between fingerprints within Hamming distance ``max_distance``.
    Texts with no words form one group. Rows with a null id are grouped like any other, and a group with only
    null ids has a null ``component_id``. Sharing a ``doc_id`` does not connect rows.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    return skew_join(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        "fingerprint",
    ).select(
        "doc_id",
        "fingerprint",
        F.when(~F.col("leader.no_id"), F.col("leader.id")).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate each :func:`near_duplicate_groups` group to one row with the smallest id, preserving all columns."""
    representatives = (
        _find_group_representatives(
            _compute_fingerprints(documents, shingle_words), max_distance
        )
        .where("leader = first")
        .select("leader.*")
    )
    keyed = documents.select(*_document_key_columns(), F.struct("*").alias("row"))
    # Break ties on id and text using the other columns. The join reuses this partitioning, avoiding another shuffle.
    deduplicated = top_n_per_group(
        keyed,
        representatives.columns,
        [F.to_json(F.col("row").dropFields("text"))],
        1,
        "copy",
    )
    return deduplicated.join(representatives, representatives.columns, "semi").select(
        "row.*"
    )


def _document_key_columns() -> list[Column]:
    """Return non-null key columns that identify a row by id and text hash, and sort by id with nulls last."""
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64(text_or_empty())
    return [
        doc_id.isNull().alias("no_id"),
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        text_hash.alias("version"),
    ]


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return materialize(
        select_id_and_text(documents).select(
            "doc_id", F.struct(*_document_key_columns()).alias("identity"), fingerprint
        )
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return the minimum document key for each distinct ``fingerprint`` (``first``) and for its group (``leader``).

    Fingerprints are deduplicated first, so exact duplicates add no comparisons.
    """
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    roots = component_roots(
        find_near_duplicate_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    return skew_join(
        components,
        components.groupBy("root").agg(F.min("first").alias("leader")),
        "root",
    ).drop("root")
