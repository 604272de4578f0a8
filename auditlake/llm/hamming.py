"""Near-duplicate detection for 64-bit fingerprints using Hamming distance and pivot filtering.

A pivot table holds each fingerprint's Hamming distances to fixed reference fingerprints (the pivots).
By the triangle inequality, the difference between two fingerprints' distances to a pivot is a lower bound
on their own distance. Candidate pairs are pruned by the largest such bound, and the rest are verified.

The search is partitioned into buckets called *cells*. The bits are split into blocks, and each cell holds
fingerprints that match on a subset of the blocks. Close fingerprints differ in only a few blocks, so they
always share a cell and bucketing causes no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.batches import mix_bits, add_package_to_worker_path

PIVOTS = mix_bits(np.arange(1, 33, dtype=np.uint64))

# At a distance of 2, a cell fixes at least 42 bits, so it has at most 2^22 members and usually just one.
_AGREEING_BLOCKS = 4

# Larger cells are subdivided before their pivot table is searched.
_MAX_CELL_SIZE = 256


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``(high, low)`` edges connecting distinct ``fingerprint`` values within ``max_distance``.

    Each task emits only a spanning forest of its close pairs, which preserves the connected components.
    """
    masks = F.array(
        *[F.lit(mask).cast("long") for mask in _agreement_masks(max_distance)]
    )
    cells_df = fingerprints_df.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).select(
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "cell"
        ),
        "fingerprint",
    )
    add_package_to_worker_path()
    sorted_df = cells_df.repartition("cell").sortWithinPartitions("cell")
    return sorted_df.mapInArrow(
        partial(_build_cell_edges, max_distance), "high long, low long"
    )


def build_pivot_table(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distances to each pivot, with one row per fingerprint."""
    return np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS], axis=1
    ).view(np.int8)


def find_close_pairs(
    fingerprints: np.ndarray, cells: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of same-cell fingerprints within ``max_distance``, as arrays of shape ``(2, n)``.

    Cell members are sorted by distance to the first pivot, and each is compared with its successors until
    that distance differs by more than ``max_distance``. The output may contain duplicate pairs.
    """
    _, cell_ids, sizes = np.unique(cells, return_inverse=True, return_counts=True)
    indices = np.flatnonzero(((sizes > 1) & (sizes <= _MAX_CELL_SIZE))[cell_ids])
    yield from _search_pivot_table(
        fingerprints, indices, cell_ids[indices], max_distance
    )

    cell_order = np.argsort(cell_ids, kind="stable")
    ends = np.cumsum(sizes)
    for cell in np.flatnonzero(sizes > _MAX_CELL_SIZE):
        indices = cell_order[ends[cell] - sizes[cell] : ends[cell]]
        members = fingerprints[indices]
        varying_bits = int(np.bitwise_or.reduce(members ^ members[0]))
        if varying_bits.bit_count() <= max_distance:
            yield from _search_pivot_table(
                fingerprints, indices, cell_ids[indices], max_distance
            )
            continue
        for block in _split_bits(varying_bits, max_distance + 1):
            yield from (
                indices[pairs]
                for pairs in find_close_pairs(
                    members, members & np.uint64(block), max_distance
                )
            )


def _search_pivot_table(
    fingerprints: np.ndarray,
    indices: np.ndarray,
    cell_ids: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    table = build_pivot_table(fingerprints[indices])
    sort_keys = cell_ids * 256 + table[:, 0]
    order = np.argsort(sort_keys, kind="stable")
    indices, table = indices[order], table[order]
    window_ends = np.searchsorted(
        sort_keys[order], sort_keys[order] + max_distance, side="right"
    )
    rows, offset = np.arange(len(indices)), 1
    while len(rows := rows[rows + offset < window_ends[rows]]):
        candidates = rows[
            np.abs(table[rows] - table[rows + offset]).max(axis=1) <= max_distance
        ]
        pairs = indices[np.stack([candidates, candidates + offset])]
        yield pairs[
            :,
            np.bitwise_count(fingerprints[pairs[0]] ^ fingerprints[pairs[1]])
            <= max_distance,
        ]
        offset += 1


def _build_cell_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells, fingerprints in _rebatch_by_cell(batches):
        values, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(values))
        for pairs in find_close_pairs(
            fingerprints.view(np.uint64), cells, max_distance
        ):
            roots = _union_sets(roots, node_ids[pairs])
        non_roots = np.flatnonzero(roots != np.arange(len(values)))
        yield pa.record_batch(
            {"high": values[non_roots], "low": values[roots[non_roots]]}
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by cell into ``[cells, fingerprints]`` arrays so that no cell spans two batches."""
    pending = []
    for batch in batches:
        rows = np.stack([batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()])
        if last_cell_start := np.searchsorted(rows[0], rows[0, -1]):
            yield np.hstack([*pending, rows[:, :last_cell_start]])
            pending = []
        pending.append(rows[:, last_cell_start:])
    if pending:
        yield np.hstack(pending)


def _union_sets(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the sets of paired nodes (union-find). ``roots`` maps each node to the smallest node in its set."""
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _agreement_masks(max_distance: int) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within ``max_distance`` match under at least one."""
    blocks = _split_bits((1 << 64) - 1, max_distance + _AGREEING_BLOCKS)
    return (
        np.array(
            [sum(combo) for combo in combinations(blocks, _AGREEING_BLOCKS)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _split_bits(mask: int, num_blocks: int) -> list[int]:
    bits = [1 << position for position in range(64) if mask >> position & 1]
    return [sum(bits[block::num_blocks]) for block in range(num_blocks)]
