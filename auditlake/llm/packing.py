"""Pack tokenized documents into training sequences while minimizing padding.

Uses the minimum bin slack heuristic (Gupta and Ho, 1999): each sequence takes the subset of remaining
pieces that leaves the least unused space. Only piece lengths matter, so the packing plan is computed from
a length histogram. The histogram has at most ``capacity`` entries regardless of corpus size, so the
whole corpus is planned as a single problem and pieces are then assigned to sequences in parallel.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.batches import select_id_and_text
from auditlake.llm.tokens import ID_TYPE, DocumentTokenizer
from auditlake.operators.ordered import sum_before, with_cumulative_columns
from auditlake.scratch import materialize

# Target bucket size for ranking pieces of equal length, so that frequent lengths do not cause skew.
_PIECES_PER_BUCKET = 256
_MAX_BUCKETS = 1 << 20


@dataclass(frozen=True)
class PackingPattern:
    """An ordered layout of piece lengths, shared by ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def tokenize_and_split(
    documents: DataFrame, tokenizer: DocumentTokenizer, capacity: int = 2048
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``.
    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the
    others are full. An empty text yields one piece containing the end-of-document token.
    """
    num_tokens = (F.octet_length("ids") / ID_TYPE.itemsize).cast("long")
    last_piece = F.floor((num_tokens - 1) / capacity).cast("int")
    tokenized = select_id_and_text(documents).select(
        "doc_id", tokenizer.ids("text").alias("ids")
    )
    end = num_tokens - (last_piece - F.col("piece")) * capacity
    start = F.greatest(end - capacity, F.lit(0))
    return tokenized.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), last_piece))
    ).select(
        "doc_id",
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        F.substring(
            "ids", start * ID_TYPE.itemsize + 1, (end - start) * ID_TYPE.itemsize
        ).alias("ids"),
    )


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence.

    ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns are
    replaced, and all others are preserved. Sequences are numbered from 0 and have no gaps. The result is
    independent of input partitioning, and duplicate rows each get their own position.
    """
    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        pieces.select(F.col("length").cast("long"), F.struct("*").alias("piece"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    # Safe to broadcast: with one row per length and a few assignments per pattern, the capacity bounds its size.
    assignments = F.broadcast(
        _assignments_by_length(
            pieces.sparkSession, counts, minimum_slack_plan(counts, capacity)
        )
    )
    # Spark cannot hash maps or variants, so rows containing them are ordered by the hash of their JSON.
    hashable = (
        F.to_json("piece")
        if re.search("map<|variant", pieces.schema.simpleString())
        else F.col("piece")
    )
    ranked = with_cumulative_columns(
        materialized.join(assignments.select("length", "buckets"), "length").withColumn(
            "order", F.xxhash64(hashable)
        ),
        ["length"],
        ["order"],
        F.floor((F.col("order") / 2.0**64 + 0.5) * F.col("buckets")),
        rank=sum_before(F.lit(1)),
    )
    assignment = F.element_at(
        F.filter("places", lambda x: x["first_rank"] <= F.col("rank")), -1
    )
    return (
        ranked.join(assignments.select("length", "places"), "length")
        .withColumn("place", assignment)
        .select(
            "piece.*",
            (
                F.col("place.first_sequence")
                + F.col("rank")
                - F.col("place.first_rank")
            ).alias("sequence_id"),
            "place.offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, keeping the pieces' ``doc_ids`` and ``offsets`` for masking."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def minimum_slack_plan(
    counts: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns that greedily minimize the slack of each successive sequence.

    An optimal subset stays optimal while enough of its pieces remain, so all its repeats are emitted at once.
    Each pattern exhausts a length or at least halves its count, so the capacity bounds the number of patterns.
    """
    remaining = {length: counts[length] for length in sorted(counts) if counts[length]}
    while remaining:
        selected = solve_subset_sum(remaining, capacity)
        repeats = min(remaining[length] // count for length, count in selected.items())
        for length, count in selected.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(tuple(selected.elements()), repeats)


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the piece counts by length that maximize total length without exceeding ``capacity``.

    ``available`` must be sorted by ascending length. Bit ``s`` of the ``reachable`` bitset is set if some
    subset sums to ``s``. Ties favor longer pieces, which saves short ones for gaps that nothing else can fill.
    """
    lengths = list(available)
    capacity_mask = (2 << capacity) - 1
    reachable = 1
    reachable_by_prefix = [reachable]
    for length, count in available.items():
        if reachable >> length == capacity_mask >> length:
            # Every sum from this length up is already reachable, so longer pieces add no new sums.
            break
        batch_size = 1
        while count and batch_size * length <= capacity:
            batch_size = min(batch_size, count)
            reachable |= (reachable << batch_size * length) & capacity_mask
            count = count - batch_size
            batch_size = 2 * batch_size
        reachable_by_prefix.append(reachable)

    selected = Counter()
    remaining = reachable.bit_length() - 1
    index = len(lengths)
    while remaining:
        index = bisect_right(lengths, remaining, hi=index) - 1
        length = lengths[index]
        shorter_sums = (
            reachable_by_prefix[index]
            if index < len(reachable_by_prefix)
            else reachable
        )
        num_pieces = min(available[length], remaining // length)
        while not shorter_sums >> (remaining - num_pieces * length) & 1:
            num_pieces -= 1
        if num_pieces:
            selected[length], remaining = num_pieces, remaining - num_pieces * length
    return selected


def _assignments_by_length(
    spark: SparkSession, counts: Mapping[int, int], plan: Iterator[PackingPattern]
) -> DataFrame:
    """Build a lookup table of sequence assignments for each piece length.

    Each assignment maps consecutive ranks from ``first_rank`` to consecutive sequences from ``first_sequence``.
    """
    assignments = {length: [] for length in counts}
    assigned_counts = Counter()
    first_sequence = 0
    for pattern in plan:
        offset = 0
        for length in pattern.lengths:
            assignments[length].append(
                (assigned_counts[length], first_sequence, offset)
            )
            assigned_counts[length] += pattern.repeats
            offset += length
        first_sequence += pattern.repeats
    assignment_type = pa.struct(
        dict.fromkeys(["first_rank", "first_sequence", "offset"], pa.int64())
    )
    bucket_counts = [
        min(count // _PIECES_PER_BUCKET + 1, _MAX_BUCKETS) for count in counts.values()
    ]
    return spark.createDataFrame(
        pa.table(
            {
                "length": pa.array(list(assignments), pa.int64()),
                "buckets": pa.array(bucket_counts, pa.int64()),
                "places": pa.array(assignments.values(), pa.list_(assignment_type)),
            }
        )
    )
