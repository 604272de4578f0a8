"""Read and write tokenized documents as compressed binary files.

A corpus is a directory containing ``shards``, the token id files, and ``index``, a small Parquet table
with each shard's offset in the global token stream. The index is written last. The shard layout is::

    header     "TOKRANGE", part and number (u32 each), token count (u64), document and block counts (u32 each)
    documents  per document: doc_id (i64), null flag for doc_id (u8), token count (u64)
    sizes      per block: size in bytes (u32)
    checksum   CRC-32 of all of the above (u32)
    blocks     concatenated token ids of all documents, split evenly and encoded by :mod:`range_coder`
    end        a line feed

Integers outside the blocks are big-endian. Shards are ordered by part (partition id), then by number.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.batches import (
    Texts,
    iter_chunks,
    select_id_and_text,
    add_package_to_worker_path,
)
from auditlake.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from auditlake.llm.tokens import ID_TYPE, DocumentTokenizer
from auditlake.operators.ordered import sum_before, with_cumulative_columns
from auditlake.scratch import staged

_MAGIC = b"TOKRANGE"
_HEADER = struct.Struct(">8sIIQII")
_DOCUMENT = np.dtype([("doc_id", ">i8"), ("is_null", "?"), ("n_tokens", ">u8")])
_SIZE = np.dtype(">u4")

_INDEX_SCHEMA = "part long, number long, n_tokens long, start long"
_PARTS_PER_SUM = 1024
_DOCUMENTS_PER_BATCH = 512


def write_token_files(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    path: str,
    block_ids: int = MAX_BLOCK_IDS,
    shard_ids: int = 8 << 20,
) -> None:
    """Tokenize documents and write their token ids to a new directory in ascending ``doc_id`` order.

    Null document ids sort first, and ties are broken by text. Documents never span shards. A shard is
    flushed once it holds at least ``shard_ids`` tokens, which bounds the memory needed to write or read it.

    The texts are shuffled once. Files are written through Spark's output commit protocol, so failed or
    duplicate task attempts leave no orphaned files.
    """

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        shard_numbers = count()
        entries, ids = bytearray(), bytearray()

        def flush() -> pa.RecordBatch:
            shard = _pack_shard(
                partition_id,
                next(shard_numbers),
                bytes(entries),
                np.frombuffer(ids, ID_TYPE),
                block_ids,
            )
            del entries[:], ids[:]
            return pa.record_batch({"shard": pa.array([shard], pa.binary())})

        for batch in batches:
            for rows, texts in iter_chunks(batch["text"], shard_ids):
                encoded = tokenizer.encode(texts)
                entries += _pack_document_entries(
                    batch["doc_id"][rows], np.diff(encoded.bounds) // ID_TYPE.itemsize
                )
                ids += encoded.raw
                if len(ids) >= shard_ids * ID_TYPE.itemsize:
                    yield flush()
        if ids:
            yield flush()

    add_package_to_worker_path()
    sorted_df = (
        select_id_and_text(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    # Spark has no raw binary writer, but its text writer copies a value's bytes and appends a line feed.
    shards_df = sorted_df.mapInArrow(encode_shards, "shard binary").select(
        F.col("shard").cast("string")
    )
    shards_df.write.option("maxRecordsPerFile", 1).text(
        f"{path}/shards", compression="none"
    )

    with staged(_read_shards(documents.sparkSession, path).drop("content")) as sizes_df:
        bucket = F.floor(F.col("part") / _PARTS_PER_SUM)
        index_df = with_cumulative_columns(
            sizes_df,
            [],
            ["part", "number"],
            bucket,
            start=sum_before(F.col("n_tokens")),
        )
        index_df.write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the global token stream, ``n_tokens`` and ``ids``.

    The read fails if a shard is missing or corrupt.
    """

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, start_offset in zip(
                batch["content"], batch["start"].to_pylist()
            ):
                yield from _unpack_shard(content.as_py(), start_offset)

    shards_df = _read_shards(spark, path)
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    if (actual_count := shards_df.count()) != (expected_count := index_df.count()):
        raise FileNotFoundError(
            f"{path} has {actual_count} shards, but its index lists {expected_count}"
        )
    add_package_to_worker_path()
    indexed_shards_df = shards_df.join(index_df, ["part", "number"]).select(
        "content", "start"
    )
    return indexed_shards_df.mapInArrow(
        decode_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shard files and parse their leading header fields, skipping empty files from tasks with no rows."""

    def parse_field(offset: int, size: int) -> Column:
        return F.conv(F.hex(F.substring("content", offset + 1, size)), 16, 10).cast(
            "long"
        )

    files_df = (
        spark.read.format("binaryFile").load(f"{path}/shards").where("length > 0")
    )
    return files_df.select("content").withColumns(
        {
            "part": parse_field(8, 4),
            "number": parse_field(12, 4),
            "n_tokens": parse_field(16, 8),
        }
    )


def _pack_document_entries(doc_ids: pa.Array, token_counts: np.ndarray) -> bytes:
    entries = np.empty(len(doc_ids), _DOCUMENT)
    entries["doc_id"], entries["is_null"], entries["n_tokens"] = (
        doc_ids.fill_null(0),
        doc_ids.is_null(),
        token_counts,
    )
    return entries.tobytes()


def _pack_shard(
    partition_id: int,
    shard_number: int,
    entries: bytes,
    ids: np.ndarray,
    block_ids: int,
) -> bytes:
    blocks = [
        encode_block(block) for block in np.array_split(ids, -(-len(ids) // block_ids))
    ]
    header = _HEADER.pack(
        _MAGIC,
        partition_id,
        shard_number,
        len(ids),
        len(entries) // _DOCUMENT.itemsize,
        len(blocks),
    )
    metadata = (
        header + entries + np.array([len(block) for block in blocks], _SIZE).tobytes()
    )
    return b"".join([metadata, zlib.crc32(metadata).to_bytes(4), *blocks])


def _unpack_shard(shard: bytes, start_offset: int) -> Iterator[pa.RecordBatch]:
    magic, _, _, _, n_documents, n_blocks = _HEADER.unpack_from(
        shard.ljust(_HEADER.size)
    )
    sizes_offset = _HEADER.size + n_documents * _DOCUMENT.itemsize
    crc_offset = sizes_offset + n_blocks * _SIZE.itemsize
    if magic != _MAGIC or shard[crc_offset : crc_offset + 4] != zlib.crc32(
        shard[:crc_offset]
    ).to_bytes(4):
        raise CorruptBlockError("a shard's header does not match its checksum")
    entries = np.frombuffer(shard, _DOCUMENT, n_documents, _HEADER.size)
    block_offsets = np.cumsum(
        [crc_offset + 4, *np.frombuffer(shard, _SIZE, n_blocks, sizes_offset).tolist()]
    )
    ids = b"".join(
        decode_block(shard[start:end]) for start, end in pairwise(block_offsets)
    )

    token_offsets = np.cumsum([0, *entries["n_tokens"].tolist()])
    for start in range(0, n_documents, _DOCUMENTS_PER_BATCH):
        batch_entries = entries[start : start + _DOCUMENTS_PER_BATCH]
        batch_offsets = token_offsets[start : start + len(batch_entries) + 1]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    batch_entries["doc_id"].astype(np.int64),
                    mask=batch_entries["is_null"].copy(),
                ),
                "start": start_offset + batch_offsets[:-1],
                "n_tokens": np.diff(batch_offsets),
                "ids": pa.array(
                    Texts(ids, batch_offsets * ID_TYPE.itemsize), pa.binary()
                ),
            }
        )
