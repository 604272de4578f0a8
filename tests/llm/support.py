"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from auditlake.llm.batches import Texts

_SYLLABLES = "ba ke li mo nu ra se ti vo zu é ñ".split()

# Column names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "assessment",
    "bucket",
    "copy",
    "fingerprint",
    "first",
    "ids",
    "label",
    "leader",
    "left",
    "length",
    "n_words",
    "offset",
    "piece",
    "rank",
    "row",
    "score",
    "start",
    "version",
    "windows",
)


def prose(seed: int, words: int) -> str:
    """Generate text of random pseudo-words with punctuation and line breaks."""
    rng = random.Random(seed)
    pseudo_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for word in pseudo_words
    ).strip()


def junk(seed: int) -> str:
    """Generate low-quality text (all caps, symbol-heavy or keyword lists) that still passes the heuristic rules."""
    corrupt_word = random.Random(seed).choice(
        [lambda word: f"{word.upper()}!!", "{}###".format, "{} |".format]
    )
    return " ".join(map(corrupt_word, prose(seed, 60).split()))


def abusive(seed: int, words: int) -> str:
    """Generate toxic text with either English insults (possibly obfuscated) or synthetic ones that share a stem."""
    rng = random.Random(seed)
    tokens = prose(seed, words).split(" ")
    insults = rng.choice(
        [
            ["idiot", "MORON!", "l0ser", "scum"],
            [f"grumph{syllable}" for syllable in _SYLLABLES],
        ]
    )
    for insult in rng.choices(insults, k=2 + words // 50):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "  spaced \t out\r\n\r\nlines\n\nlines\n ",
    "ÉCOLE école İstanbul 日本語 😀 non breaking space \x00 \x1c it's ▁ <|endoftext|>  <|endoftext|>",
    "same " * 200,
    "x" * 20_000,
    prose(1, 30_000),
]

# Edge-case texts, a duplicate row, one ID with two texts, null IDs, and the minimum and maximum int64 IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, prose(2, 80))] * 2,
    (21, prose(3, 80)),
    (21, prose(2, 80)),
    (None, prose(2, 80)),
    (None, prose(4, 80)),
    (None, None),
    (-(2**63), prose(3, 80)),
    (2**63 - 1, prose(3, 80)),
]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in rows], pa.int64()
        ),
        **{
            name: pa.array(["mine"] * len(rows), pa.string())
            for name in CLASHING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def labels(
    spark: SparkSession,
    label_column: str,
    rows: Iterable[tuple[int | None, int | None]],
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), label_column: pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_texts(strings: Iterable[str | None]) -> Texts:
    return Texts.of(pa.array(list(strings), pa.string()))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]
