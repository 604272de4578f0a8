"""A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a DataFrame so it scales with the data.

Each key maps to one counter in each of ``DEPTH`` rows. Its estimated count is their minimum, which is
never an underestimate. All counters for a key are in one small block, so a lookup needs a single join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.batches import Texts, add_package_to_worker_path
from auditlake.operators.joins import skew_join

DEPTH = 3

# A block has 64 counters per row. At ten keys per block, about 0.4% of unique keys are false positives.
KEYS_PER_BLOCK = 10
_COLUMN_BITS = 6
_COLUMNS = 1 << _COLUMN_BITS

# Number of blocks per shard. Each shard is merged by a single task.
_SHARD_BLOCKS = 1 << 15
_SHARD_CELLS = _SHARD_BLOCKS * DEPTH * _COLUMNS

_COUNTER = np.dtype([("cell", "<u4"), ("count", "u1")])


@dataclass(frozen=True)
class FrequentKeys:
    """A merged sketch stored as a bitmap, with a bit set for each counter that reached the threshold."""

    blocks: int
    table: DataFrame

    def filter(self, df: DataFrame, key_col: str) -> DataFrame:
        """Keep rows whose estimated key count meets the threshold (no false negatives) and drop the key column."""
        lookup_cols = {
            "sketch_block": F.shiftrightunsigned(key_col, DEPTH * _COLUMN_BITS)
            % self.blocks,
            "sketch_columns": F.pmod(key_col, F.lit(_COLUMNS**DEPTH)).cast("int"),
        }
        matched_df = skew_join(df.withColumns(lookup_cols), self.table, "sketch_block")
        for row in range(DEPTH):
            bit_index = F.shiftright("sketch_columns", row * _COLUMN_BITS) % _COLUMNS
            matched_df = matched_df.where(F.getbit(f"sketch_row_{row}", bit_index) == 1)
        return matched_df.select(df.drop(key_col).columns)


def build_frequent_keys_sketch(
    df: DataFrame, keys_col: str, num_blocks: int, threshold: int = 2
) -> FrequentKeys:
    """Build a sketch that identifies keys occurring at least ``threshold`` times (maximum 255).

    ``keys_col`` must contain arrays of uniformly hashed 64-bit keys. Each partition is sketched locally
    and only non-zero counters are shuffled, so even a hot key adds just one entry per sketch row and
    batch. The partial sketches are then summed by shard.
    """

    def build_partial_sketches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[keys_col].flatten().to_numpy().view(np.uint64)
            first_row = (keys >> DEPTH * _COLUMN_BITS) % num_blocks * DEPTH
            indices = [
                (first_row + row) * _COLUMNS + (keys >> row * _COLUMN_BITS) % _COLUMNS
                for row in range(DEPTH)
            ]
            cells, counts = np.unique(
                np.concatenate(indices).view(np.int64), return_counts=True
            )
            counters = np.empty(len(cells), _COUNTER)
            counters["cell"], counters["count"] = cells % _SHARD_CELLS, np.minimum(
                counts, threshold
            )
            shards, starts = np.unique(cells // _SHARD_CELLS, return_index=True)
            payloads = Texts(
                counters.tobytes(), np.append(starts, len(cells)) * _COUNTER.itemsize
            )
            yield pa.record_batch(
                {"shard": shards, "counters": payloads.to_arrow().cast(pa.binary())}
            )

    def merge_shard(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_SHARD_CELLS, np.uint32)
        for batch in batches:
            counters = Texts.of(batch["counters"]).data.view(_COUNTER)
            np.add.at(
                totals,
                counters["cell"].astype(np.int64),
                counters["count"].astype(np.uint32),
            )
        bits = (
            np.packbits(totals >= threshold, bitorder="little")
            .view("<i8")
            .reshape(-1, DEPTH)
        )
        active_blocks = np.flatnonzero(bits.all(axis=1))
        yield pa.record_batch(
            [
                shard_key[0].as_py() * _SHARD_BLOCKS + active_blocks,
                *bits[active_blocks].T,
            ],
            columns,
        )

    columns = ["sketch_block", *(f"sketch_row_{row}" for row in range(DEPTH))]
    add_package_to_worker_path()
    partial_df = df.select(keys_col).mapInArrow(
        build_partial_sketches, "shard long, counters binary"
    )
    merged_df = partial_df.groupBy("shard").applyInArrow(
        merge_shard, ", ".join(f"{name} long" for name in columns)
    )
    return FrequentKeys(num_blocks, merged_df)
