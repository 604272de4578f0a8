"""Substring deduplication: remove passages that also appear in an earlier document.

A *window* is a fixed number of consecutive words. A word is removed if any window covering it also
occurs in a document with a smaller id. Most windows are unique, and grouping all of them would shuffle
several times the size of the corpus, so they are prefiltered:

1. Each partition counts its windows in a count-min sketch, and the sketches are merged.
2. A second pass groups only the windows that the sketch estimates to occur in at least two documents.

The sketch is keyed by each window's *minimizer*, the minimum hash of the shorter n-grams within it.
Identical windows have the same minimizer, so counts are never underestimated and no duplicate is missed.
Adjacent windows usually share a minimizer, so a whole run of windows needs only one sketch entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from auditlake.llm.batches import (
    Texts,
    Words,
    iter_chunks,
    select_id_and_text,
    make_chunked_udf,
    mix_bits,
    rolling_hashes,
    add_package_to_worker_path,
)
from auditlake.llm.count_min import KEYS_PER_BLOCK, build_frequent_keys_sketch
from auditlake.scratch import materialize_with_metrics

# Join key. The version is a hash of the text, which distinguishes rows with the same id.
_KEY = ["doc_id", "version"]

_RUNS_SCHEMA = "doc_id long, version long, minimizers array<long>, edges array<int>"
_WINDOW_CACHE_SIZE = 400_000
_WINDOW_BATCH_SIZE = 100_000

# A window range is packed into one long for the shuffle: length in the high 32 bits, start in the low 32 bits.
_LENGTH_UNIT = 1 << 32


class _CandidateWindows(NamedTuple):
    """Parallel arrays holding each window's digest, word offset within its text, text index and document key."""

    digests: list[bytes]
    places: np.ndarray
    owners: np.ndarray
    doc_ids: np.ndarray
    versions: np.ndarray


def find_duplicate_substrings(
    documents: DataFrame, window: int = 50, sketch_blocks: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and the deduplicated ``text`` for each document.

    ``removed`` lists the removed word ranges, from ``start`` (inclusive) to ``end`` (exclusive). Words are
    split on ASCII whitespace and are not normalized. Windows are taken from the original input and compared
    by 128-bit digest. Repetition within one document or between rows with the same id does not count as
    duplication. Rows with a null id are left unchanged and never cause removals from other rows.

    By default the sketch is sized from the data. A smaller ``sketch_blocks`` is slower but gives the same result.
    """
    texts_df = _with_text_hash(select_id_and_text(documents))
    joined_df = texts_df.join(
        _find_duplicate_windows(texts_df, window, sketch_blocks), _KEY, "left"
    )
    return joined_df.select(
        "doc_id", _remove_windows(F.col("text"), window).alias("cut")
    ).select("doc_id", "cut.*")


def remove_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove the passages found by :func:`find_duplicate_substrings`, preserving all input columns.

    If present, ``n_chars`` is updated to match the new text. Documents without duplicate passages are
    unchanged, and fully duplicated documents are kept with an empty text.
    """
    # Carry the other columns in a struct so that detecting and removing duplicates share one shuffle.
    other_columns = F.struct("*").dropFields("text").alias("others")
    texts_df = _with_text_hash(
        documents.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string"), other_columns
        )
    )
    has_duplicates = F.col("windows").isNotNull()
    deduplicated_text = F.when(
        has_duplicates,
        _remove_windows(F.when(has_duplicates, F.col("text")), window)["text"],
    )
    updated_columns = {
        "text": F.coalesce("left", "text"),
        "n_chars": F.coalesce(F.length("left"), "others.n_chars"),
    }
    return (
        texts_df.join(_find_duplicate_windows(texts_df, window, None), _KEY, "left")
        .withColumn("left", deduplicated_text)
        .select(
            *[
                updated_columns.get(name, F.col("others")[name]).alias(name)
                for name in documents.columns
            ]
        )
    )


def _with_text_hash(texts_df: DataFrame) -> DataFrame:
    return texts_df.withColumn("version", F.xxhash64("text"))


def _find_duplicate_windows(
    texts_df: DataFrame, window: int, sketch_blocks: int | None
) -> DataFrame:
    """Return each text's ranges of ``windows`` that also occur under a smaller id, omitting texts with none."""
    add_package_to_worker_path()
    runs_df, metrics = materialize_with_metrics(
        texts_df.select(*_KEY, "text")
        .dropna()
        .mapInArrow(partial(_minimizer_runs, window), _RUNS_SCHEMA),
        runs=F.coalesce(F.sum(F.size("minimizers")), F.lit(0)),
    )
    sketch = build_frequent_keys_sketch(
        runs_df.select(F.array_distinct("minimizers").alias("minimizers")),
        "minimizers",
        sketch_blocks or metrics["runs"] // KEYS_PER_BLOCK + 1,
    )
    exploded_runs_df = runs_df.select(
        *_KEY, "edges", F.posexplode("minimizers").alias("run", "minimizer")
    ).selectExpr(
        *_KEY,
        "minimizer",
        f"(edges[run + 1] - edges[run]) * {_LENGTH_UNIT} + edges[run] AS range",
    )
    candidates_df = _ranges_by_text(sketch.filter(exploded_runs_df, "minimizer"))

    # Use the same left join as the removal step so that both reuse one shuffle of the texts. Sort to keep task
    # retries deterministic: which duplicates a task resolves locally depends on its row order.
    sorted_df = texts_df.join(candidates_df, _KEY, "left").sortWithinPartitions(*_KEY)
    digests_df = sorted_df.mapInArrow(
        partial(_window_digests, window),
        "high long, low long, range long, doc_id long, version long, again array<long>",
    )
    by_digest = Window.partitionBy("low", "high")
    duplicates_df = digests_df.withColumn(
        "first", F.min("doc_id").over(by_digest)
    ).where("high IS NULL OR first < doc_id")
    return _ranges_by_text(
        duplicates_df.selectExpr(
            *_KEY, "explode(array_append(ifnull(again, array()), range)) AS range"
        )
    )


def _ranges_by_text(ranges_df: DataFrame) -> DataFrame:
    return ranges_df.groupBy(*_KEY).agg(F.collect_set("range").alias("windows"))


def _minimizer_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run-length encode each text's window minimizers. Run ``i`` spans windows ``edges[i]:edges[i + 1]``."""
    ngram_size = max(window * 2 // 5, 1)
    for batch in batches:
        for rows, texts in iter_chunks(batch["text"]):
            words = Words(texts)
            starts = words.window_starts(window)
            minimizers = _sliding_minimum(
                rolling_hashes(words.hashes, ngram_size), window - ngram_size + 1
            )[starts]
            window_offsets = np.searchsorted(starts, words.bounds)
            is_run_start = np.ones(len(starts) + 1, bool)
            is_run_start[1:-1] = minimizers[1:] != minimizers[:-1]
            is_run_start[window_offsets] = True
            run_starts = np.flatnonzero(is_run_start[:-1])
            run_offsets = np.searchsorted(run_starts, window_offsets)
            relative_starts = run_starts - np.repeat(
                window_offsets[:-1], np.diff(run_offsets)
            )
            edges = np.insert(
                relative_starts, run_offsets[1:], np.diff(window_offsets)
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    **{name: batch[name][rows] for name in _KEY},
                    "minimizers": pa.ListArray.from_arrays(
                        run_offsets, mix_bits(minimizers[run_starts]).view(np.int64)
                    ),
                    "edges": pa.ListArray.from_arrays(
                        run_offsets + np.arange(len(run_offsets)), edges
                    ),
                }
            )


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _window_digests(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield rows with the ``(high, low)`` digests of the candidate windows.

    A window this task has already seen under a smaller id is resolved locally as a duplicate. Each run of
    such windows is collapsed into one row keyed by its document, which avoids skew even when a passage occurs
    in every document. Likewise, a window repeated within one text lists its other occurrences in ``again``.
    """
    first_doc_ids: dict[bytes, int] = {}
    for digests, positions, text_indices, doc_ids, versions in _iter_candidate_windows(
        window, batches
    ):
        if len(first_doc_ids) > _WINDOW_CACHE_SIZE:
            first_doc_ids.clear()
        is_resolved = (
            np.fromiter(
                map(first_doc_ids.setdefault, digests, doc_ids.tolist()), np.int64
            )
            < doc_ids
        )

        first_idx = np.fromiter(map({}.setdefault, digests, count()), np.int64)
        is_repeat_in_text = (
            ~is_resolved
            & (first_idx < np.arange(len(first_idx)))
            & (text_indices[first_idx] == text_indices)
        )
        continues_run = np.zeros(len(positions), bool)
        continues_run[1:] = (
            is_resolved[1:]
            & is_resolved[:-1]
            & (np.diff(positions) == 1)
            & (np.diff(text_indices) == 0)
        )
        ranges = positions.copy()
        ranges[~continues_run] += (
            np.diff(np.flatnonzero(~continues_run), append=len(positions))
            * _LENGTH_UNIT
        )
        output_idx = np.flatnonzero(~continues_run & ~is_repeat_in_text)
        high, low = (
            np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)[output_idx].T
        )
        yield pa.record_batch(
            {
                "high": pa.array(high, mask=is_resolved[output_idx]),
                "low": np.where(is_resolved[output_idx], doc_ids[output_idx], low),
                "range": ranges[output_idx],
                "doc_id": doc_ids[output_idx],
                "version": versions[output_idx],
                "again": _group_values_by_key(
                    output_idx, first_idx[is_repeat_in_text], ranges[is_repeat_in_text]
                ),
            }
        )


def _iter_candidate_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_CandidateWindows]:
    """Yield the candidate ``windows`` in input order, in batches of bounded size regardless of text length."""
    for batch in batches:
        batch = batch.filter(batch["windows"].is_valid())
        for rows, texts in iter_chunks(batch["text"]):
            words = Words(
                Texts.of(
                    pa.array(
                        [b" ".join(text.split()) for text in texts], pa.large_binary()
                    )
                )
            )
            candidate_starts = np.flatnonzero(
                _coverage_mask(words, batch["windows"][rows], 1)
            )
            for offset in range(0, len(candidate_starts), _WINDOW_BATCH_SIZE):
                starts = candidate_starts[offset : offset + _WINDOW_BATCH_SIZE]
                spans = map(
                    slice,
                    words.starts[starts].tolist(),
                    words.ends[starts + window - 1].tolist(),
                )
                digests = list(
                    map(xxh3_128_digest, map(words.texts.raw.__getitem__, spans))
                )
                text_indices = words.owners[starts]
                keys = (batch[name][rows].to_numpy()[text_indices] for name in _KEY)
                yield _CandidateWindows(
                    digests, starts - words.bounds[text_indices], text_indices, *keys
                )


def _group_values_by_key(
    keys: np.ndarray, value_keys: np.ndarray, values: np.ndarray
) -> pa.ListArray:
    """Return the list of values for each key, or null if it has none. ``keys`` must be sorted ascending."""
    order = np.argsort(value_keys, kind="stable")
    offsets = np.append(np.searchsorted(value_keys[order], keys), len(values))
    return pa.ListArray.from_arrays(
        offsets, values[order], mask=pa.array(np.diff(offsets) == 0)
    )


def _coverage_mask(words: Words, ranges: pa.ListArray, length: int) -> np.ndarray:
    """Return a mask of the words covered by a ``length``-word window starting in one of their text's ranges."""
    sizes, starts = np.divmod(ranges.flatten().to_numpy(), _LENGTH_UNIT)
    starts += np.repeat(
        words.bounds[:-1], ranges.value_lengths().fill_null(0).to_numpy()
    )
    opened, closed = (
        np.bincount(idx, minlength=len(words) + 1)
        for idx in (starts, starts + sizes + length - 1)
    )
    return np.cumsum(opened - closed)[:-1] > 0


def _remove_windows(text: Column, window: int) -> Column:
    """Remove the words covered by the ``windows`` column from a text, along with their trailing whitespace."""

    def remove_covered_words(texts: Texts, windows: pa.ListArray) -> dict:
        words = Words(texts)
        is_covered = _coverage_mask(words, windows, window)
        cleaned_texts = list(texts)
        removed_spans = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(windows.is_valid()):
            word_slice = slice(*words.bounds[i : i + 2])
            edges = np.flatnonzero(
                np.diff(is_covered[word_slice], prepend=False, append=False)
            )
            byte_offsets = (
                np.append(words.starts[word_slice], texts.bounds[i + 1])[edges]
                - texts.bounds[i]
            )
            retained_spans = np.concatenate(
                [[0], byte_offsets, [len(cleaned_texts[i])]]
            ).reshape(-1, 2)
            cleaned_texts[i] = b"".join(
                cleaned_texts[i][start:end] for start, end in retained_spans.tolist()
            ).rstrip()
            removed_spans[i] = list(map(tuple, edges.reshape(-1, 2).tolist()))
        return {
            "n_words": words.counts,
            "n_removed": [
                sum(end - start for start, end in spans) for spans in removed_spans
            ],
            "removed": removed_spans,
            "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        }

    return_schema = "n_words long, n_removed long, removed array<struct<start: int, end: int>>, text string"
    return make_chunked_udf(remove_covered_words, return_schema)(text, F.col("windows"))
