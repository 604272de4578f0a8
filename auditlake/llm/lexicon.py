"""Toxicity lexicons that combine built-in terms with terms learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntFlag, auto
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.batches import WHITESPACE, Texts, Words, make_chunked_udf


class TermCategory(IntFlag):
    INSULT = auto()
    PROFANITY = auto()
    THREAT = auto()
    SURELY_TOXIC = auto()
    LIKELY_TOXIC = auto()
    SECOND_PERSON = auto()


# Common abusive English terms, and the second-person pronouns of English, German, French and Spanish.
BUILT_IN_TERMS = {
    TermCategory.INSULT: "clown coward creep cretin disgusting dumb fool freak idiot idiots imbecile jerk liar loser losers "
    "moron morons pathetic scum stupid trash ugly useless vermin worthless",
    TermCategory.PROFANITY: "asshole bastard bitch bullshit crap damn fuck fucker fucking piss prick shit",
    TermCategory.THREAT: "choke destroy die hurt kill murder punch shoot stab strangle",
    TermCategory.SECOND_PERSON: "you your yours yourself you're du dich dir dein deine euch tu toi vous votre tú usted",
}

STEM_LENGTHS = range(3, 9)

# Log-likelihood ratio thresholds. If 10% of the text is toxic, they require 3 and 7 toxic-only occurrences.
_LIKELY_TOXIC_THRESHOLD = 6.0
_SURELY_TOXIC_THRESHOLD = 14.0

_SEPARATORS = WHITESPACE + b',;:?/()[]"'
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_FILLERS = b".-_*"


class NormalizedWords:
    """Tokenized text, normalized for case, leetspeak, filler characters and character elongation.

    ``spellings``, ``disguised`` (obfuscated) and ``shouted`` (all caps) have one entry per distinct word.
    ``codes`` maps each token to its index in those arrays.
    """

    def __init__(self, texts: Texts) -> None:
        self.words = Words(texts, _SEPARATORS)
        encoded = self.words.to_arrow().dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        trimmed = pc.ascii_rtrim(
            encoded.dictionary.view(pa.large_string()), punctuation
        )
        trimmed = pc.ascii_ltrim(trimmed, punctuation.replace("$", "").replace("@", ""))
        self.shouted = np.asarray(pc.ascii_is_upper(trimmed))

        lower = Texts.of(pc.utf8_lower(trimmed))
        letters = np.frombuffer(lower.raw.translate(_LEETSPEAK_TABLE), np.uint8)
        is_repeat = np.zeros(len(letters) + 2, bool)
        is_repeat[2:-1] = letters[1:] == letters[:-1]
        is_repeat[lower.bounds + 1] = False
        is_elongated = (
            is_repeat[1:-1] & (is_repeat[:-2] | is_repeat[2:]) & (letters < 0x80)
        )
        drop_mask = is_elongated | lower.where(_FILLERS)
        offsets = lower.bounds - np.searchsorted(
            np.flatnonzero(drop_mask), lower.bounds
        )
        self.spellings = (
            Texts(letters[~drop_mask].tobytes(), offsets)
            .to_arrow()
            .view(pa.large_string())
        )
        edit_counts = np.diff(
            np.searchsorted(
                np.flatnonzero(drop_mask | (letters != lower.data)), lower.bounds
            )
        )
        self.disguised = (edit_counts > 0) & (lower.count(ascii_lowercase.encode()) > 0)


@dataclass(frozen=True)
class Lexicon:
    """Category flags for words (matched exactly) and stems (matched by prefix)."""

    words: dict[str, int]
    stems: dict[str, int]

    @classmethod
    def with_learned(cls, terms: Iterable[tuple[str, bool, float]] = ()) -> Lexicon:
        """Build a lexicon from the built-in words and each ``(term, is_stem, score)`` that meets the threshold."""
        words = {
            word: int(category)
            for category, text in BUILT_IN_TERMS.items()
            for word in text.split()
        }
        stems = {}
        for term, is_stem, score in terms:
            if score >= _LIKELY_TOXIC_THRESHOLD:
                term_flags = stems if is_stem else words
                term_flags[term] = (
                    term_flags.get(term, 0)
                    | TermCategory.LIKELY_TOXIC
                    | TermCategory.SURELY_TOXIC * (score >= _SURELY_TOXIC_THRESHOLD)
                )
        return cls(words, stems)

    def kinds(self, spellings: pa.Array) -> np.ndarray:
        """Return the :class:`TermCategory` flags for each word."""
        flags = _look_up(self.words, spellings)
        for length in {len(stem) for stem in self.stems}:
            flags |= _look_up(self.stems, pc.utf8_slice_codeunits(spellings, 0, length))
        return flags


def learn_lexicons(
    sample_df: DataFrame, num_folds: int, max_terms: int
) -> list[Lexicon]:
    """Learn an out-of-fold lexicon for each fold, followed by one trained on all rows.

    ``sample_df`` must have ``text``, ``label`` and ``fold`` columns. A term is selected if more than half of
    the documents containing it are toxic and the association is statistically significant. The top
    ``max_terms`` by log-likelihood ratio are kept.
    """
    num_bytes = F.octet_length("text")
    toxic_rate = (
        sample_df.agg(
            (F.sum(num_bytes * F.col("label")) + 1) / (F.sum(num_bytes) + 2)
        ).first()[0]
        or 0.5
    )

    # For fold f, counter 2f holds the document frequency in clean texts and counter 2f + 1 in toxic texts.
    count_cols = [f"seen_{i}" for i in range(2 * num_folds)]
    word_counts_df = (
        sample_df.select(
            F.expr("2 * fold + label AS counter"),
            F.explode(_distinct_spellings("text")).alias("word"),
        )
        .groupBy("word")
        .agg(
            *[
                F.expr(f"count_if(counter = {i}) AS {name}")
                for i, name in enumerate(count_cols)
            ]
        )
    )
    term_counts_df = (
        word_counts_df.withColumn("cut", F.explode(F.lit([0, *STEM_LENGTHS])))
        .where("cut <= length(word)")
        .groupBy(
            F.expr("if(cut > 0, left(word, cut), word) AS term"),
            F.expr("cut > 0 AS is_stem"),
        )
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )

    def score_out_of_fold(fold: int) -> Column:
        train_cols = count_cols[: 2 * fold] + count_cols[2 * fold + 2 :]
        clean, toxic = (f"({' + '.join(train_cols[label::2])})" for label in (0, 1))
        total = f"({clean} + {toxic})"
        toxic_llr = f"{toxic} * ln({toxic} / {total} / {toxic_rate}D)"
        clean_llr = f"{clean} * ln(greatest({clean}, 1) / {total} / {1 - toxic_rate}D)"
        return F.expr(
            f"if({toxic} > {max(0.5, toxic_rate)}D * {total}, {toxic_llr} + {clean_llr}, 0D)"
        )

    scored_df = term_counts_df.select(
        "term",
        "is_stem",
        F.array(*map(score_out_of_fold, range(num_folds + 1))).alias("evidence"),
    )
    max_score = F.array_max("evidence")
    terms = (
        scored_df.where(max_score >= _LIKELY_TOXIC_THRESHOLD)
        .orderBy(max_score.desc(), "term", "is_stem")
        .head(max_terms)
    )
    return [
        Lexicon.with_learned((*term[:2], term.evidence[fold]) for term in terms)
        for fold in range(num_folds + 1)
    ]


def _look_up(term_flags: dict[str, int], spellings: pa.Array) -> np.ndarray:
    indices = pc.index_in(spellings, pa.array(term_flags, spellings.type)).fill_null(
        len(term_flags)
    )
    return np.array([*term_flags.values(), 0], np.uint8).take(indices)


def _distinct_spellings(text_col: str) -> Column:
    def distinct_spellings(texts: Texts) -> pa.Array:
        normalized = NormalizedWords(texts)
        encoded = normalized.spellings.dictionary_encode()
        pairs = np.sort(
            normalized.words.owners << 32 | encoded.indices.to_numpy()[normalized.codes]
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets, encoded.dictionary.take(pairs & 0xFFFFFFFF)
        )

    return make_chunked_udf(distinct_spellings, "array<string>")(
        F.make_valid_utf8(text_col)
    )
