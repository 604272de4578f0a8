"""Texts and their words as flat arrays, so that a task works on many documents per call."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WHITESPACE = b" \t\n\v\f\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Working arrays are tens of times larger than the text, so Arrow batches are cut to about this size.
CHUNK_BYTES = 2 << 20

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """The two columns that operators read, with a null text made empty."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def text_or_empty(column: str = "text") -> Column:
    """A text column in which null is empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


class Texts:
    """Consecutive strings or binary values in one buffer: number ``i`` is ``raw[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, raw: bytes, bounds: np.ndarray) -> None:
        self.raw = raw
        self.bounds = bounds

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """The values of an Arrow column. Null is empty."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            data[bounds[0] : bounds[-1]].to_pybytes() if data else b"",
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.raw[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.bounds, np.int64)),
            pa.py_buffer(self.raw),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> Texts:
        """With A to Z in lower case, and no other change."""
        return Texts(self.raw.lower(), self.bounds)

    def where(self, members: bytes) -> np.ndarray:
        """Per byte, whether it is one of the given ones."""
        return np.frombuffer(
            self.raw.translate(bytes(byte in members for byte in range(256))), bool
        )

    def count(self, members: bytes) -> np.ndarray:
        """Per text, how many of its bytes are among the given ones."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.where(members)), self.bounds)
        )


class Words:
    """The words of some texts, numbered through: text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: Texts, separators: bytes = WHITESPACE) -> None:
        inside = ~texts.where(separators)
        continued = np.zeros(len(inside) + 1, bool)
        continued[1:-1] = inside[1:] & inside[:-1]
        continued[texts.bounds] = False
        self.texts = texts
        self.starts = np.flatnonzero(inside & ~continued[:-1])
        self.ends = np.flatnonzero(inside & ~continued[1:]) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """Per word, the number of its text."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """Per word, a 64-bit hash."""
        numbered = self.to_arrow().dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64).take(
            numbered.indices
        )

    def to_arrow(self) -> pa.Array:
        edges = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.raw)
        )
        words_and_gaps = Texts(self.texts.raw, edges).to_arrow()
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def window_starts(self, length: int) -> np.ndarray:
        """The words at which ``length`` words of one text begin."""
        last = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(last)] == last)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Spread the information in unsigned 64-bit numbers over all their bits."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * _ODD_MULTIPLIER
    return values ^ (values >> 32)


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive hashes, put together from two halves that may overlap."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix_bits(hashes[:-step]) + hashes[step:]
        covered += step
    return hashes


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values[bounds[i]:bounds[i + 1]]`` for each ``i``. The bounds span all values."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=sums.dtype)
    return sums


def iter_chunks(
    column: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Cut a text column between rows into parts of about ``size`` bytes: their rows and their texts."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy()
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(column)]):
        yield slice(start, end), Texts.of(column[start:end])


def make_chunked_udf(
    function: Callable[..., object], returns: str, size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Make a column function out of one that takes :class:`Texts`, and further columns as Arrow arrays.

    It has to return one value per text, or for a struct a dict with such values per field.
    """
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def to_arrow(values, kind: pa.DataType) -> pa.Array:
        if isinstance(values, dict):
            return pa.StructArray.from_arrays(
                [to_arrow(values[field.name], field.type) for field in kind],
                fields=kind,
            )
        return (
            values.cast(kind)
            if isinstance(values, pa.Array)
            else pa.array(values, kind)
        )

    def on_batch(*columns: pa.Array) -> pa.Array:
        results = (
            function(texts, *(other[rows] for other in columns[1:]))
            for rows, texts in iter_chunks(columns[0], size)
        )
        return pa.concat_arrays([to_arrow(result, arrow_type) for result in results])

    on_batch.__name__ = function.__name__
    add_package_to_worker_path()
    return F.arrow_udf(on_batch, spark_type)


def add_package_to_worker_path() -> None:
    """Let Python workers import this package from where this process found it, if it is not installed."""
    environment = SparkSession.active().sparkContext.environment
    known = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys([*known, str(Path(__file__).parents[2])])
    )
