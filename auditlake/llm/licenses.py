"""Detection of licence names and notices in text.

All templates are tokenized and indexed in one suffix automaton. Streaming a text through it yields the
longest template match ending at each word. A *phrase* is detected when it is a suffix of such a match.
A *notice* is detected by chaining long matches in template order, which tolerates substituted names,
rewrapped lines and edited words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from auditlake.llm.batches import Texts, Words, select_id_and_text, make_chunked_udf
from auditlake.llm.license_texts import NOTICES, PHRASES
from auditlake.llm.suffix_automaton import SuffixAutomaton

_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_SPAN_SCHEMA = "struct<first_word: long, end_word: long, label: string, phrase: string, coverage: double>"


class Span(NamedTuple):
    first_word: int
    end_word: int
    label: str
    phrase: str | None
    coverage: float


@dataclass
class _MatchChain:
    """The offsets and covered word count of matches that occur in the same order in the text and template."""

    first_word: int
    end_word: int
    template_end: int
    covered: int


class LicenseScanner:
    """Scans text for exact licence phrases and fuzzy matches of licence notices.

    ``phrases`` maps phrases of at least two words to labels, and ``notices`` maps labels to notice texts.
    A match needs at least ``min_match`` words, and extends a chain if the gap is at most ``max_gap`` words in
    both the text and the template. A notice is reported if a chain covers at least ``min_coverage`` of its words.
    """

    def __init__(
        self,
        phrases: Mapping[str, str] = PHRASES,
        notices: Mapping[str, str] = NOTICES,
        min_match: int = 4,
        max_gap: int = 20,
        min_coverage: float = 0.6,
    ) -> None:
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        words = Words(
            Texts.of(pa.array([*phrases, *notices.values()], pa.string())).lower(),
            _SEPARATORS,
        )
        if min(min_match, *words.counts) < 2:
            raise ValueError("templates and matches need at least two words")
        encoded = words.to_arrow().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._unknown = len(encoded.dictionary)
        templates = [
            encoded.indices[start:end].to_pylist()
            for start, end in pairwise(words.bounds)
        ]
        self._pairs = pa.array(
            {
                first << 32 | second
                for template in templates
                for first, second in pairwise(template)
            }
        )
        self._automaton = SuffixAutomaton(templates)

        self._phrases_at = defaultdict(list)
        for (phrase, label), tokens in zip(phrases.items(), templates):
            *_, (state, length) = self._automaton.matching_statistics(tokens)
            self._phrases_at[state].append((phrase, label, length))
        for state in np.argsort(self._automaton.longest)[1:].tolist():
            self._phrases_at[state] += self._phrases_at[self._automaton.link[state]]

        self._notice_words = {}
        self._notices_at = defaultdict(list)
        for label, tokens in zip(notices, templates[len(phrases) :]):
            self._notice_words[label] = len(tokens)
            for state, end in self._automaton.matching_statistics(tokens):
                if end >= min_match:
                    self._notices_at[
                        self._automaton.suffix_state(state, min_match)
                    ].append((label, end))

    def scan(self, texts: Texts) -> dict:
        """Compute the :func:`scan_licenses` result columns for a batch of texts."""
        words = Words(texts.lower(), _SEPARATORS)
        spans = [[] for _ in range(len(texts))]
        scores = np.zeros(len(texts))
        for doc_index, group in groupby(
            self._long_matches(words), lambda match: words.owners[match[0] - 1]
        ):
            matches = [
                (end - int(words.bounds[doc_index]), state, length)
                for end, state, length in group
            ]
            candidates = [*self._phrases(matches), *self._notices(matches)]
            spans[doc_index] = sorted(
                (span for span in candidates if span.coverage >= self._min_coverage),
                key=lambda s: s[:3],
            )
            scores[doc_index] = max((span.coverage for span in candidates), default=0)
        labels = [sorted({span.label for span in doc_spans}) for doc_spans in spans]
        return {
            "n_words": words.counts,
            "spans": spans,
            "labels": labels,
            "score": scores,
        }

    def _long_matches(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, state, length)`` for matches that have at least ``min_match`` words or may end in a phrase.

        A word that forms no template bigram with either neighbour can only produce a one-word match.
        Nearly all words in ordinary prose are like this, so a vectorized prefilter skips them.
        """
        tokens = (
            pc.index_in(words.to_arrow(), self._vocabulary)
            .fill_null(self._unknown)
            .to_numpy()
            .astype(np.int64)
        )
        bigram_mask = np.zeros(len(tokens) + 1, bool)
        bigram_mask[1:-1] = pc.is_in(tokens[:-1] << 32 | tokens[1:], self._pairs)
        bigram_mask[words.bounds] = False
        indices = np.flatnonzero(bigram_mask[:-1] | bigram_mask[1:])
        run_starts = np.flatnonzero(~bigram_mask[indices])
        stream = np.insert(tokens[indices], run_starts, self._unknown)
        ends = np.insert(indices + 1, run_starts, 0)
        for end, (state, length) in zip(
            ends.tolist(), self._automaton.matching_statistics(stream.tolist())
        ):
            if length >= self._min_match or self._phrases_at[state]:
                yield end, state, length

    def _phrases(self, matches: list[tuple[int, int, int]]) -> Iterator[Span]:
        for end, state, length in matches:
            for phrase, label, phrase_length in self._phrases_at[state]:
                if phrase_length <= length:
                    yield Span(end - phrase_length, end, label, phrase, 1.0)

    def _notices(self, matches: list[tuple[int, int, int]]) -> Iterator[Span]:
        """Yield spans for the best non-overlapping chains, ranking similar notices by matched minus missing words."""
        chains: dict[str, list[_MatchChain]] = defaultdict(list)
        for end, state, length in matches:
            if length >= self._min_match:
                suffix_state = self._automaton.suffix_state(state, self._min_match)
                for label, template_end in self._notices_at.get(suffix_state, ()):
                    chains[label].append(
                        self._best_chain(chains[label], end, template_end)
                    )

        def score_chain(candidate: tuple[str, _MatchChain]) -> tuple:
            label, chain = candidate
            meets_coverage = (
                chain.covered >= self._min_coverage * self._notice_words[label]
            )
            return meets_coverage, 2 * chain.covered - self._notice_words[label]

        is_assigned = np.zeros(matches[-1][0], bool)
        for label, chain in sorted(
            ((label, c) for label, group in chains.items() for c in group),
            key=score_chain,
            reverse=True,
        ):
            if not is_assigned[chain.first_word : chain.end_word].any():
                is_assigned[chain.first_word : chain.end_word] = True
                yield Span(
                    chain.first_word,
                    chain.end_word,
                    label,
                    None,
                    chain.covered / self._notice_words[label],
                )

    def _best_chain(
        self, previous_chains: list[_MatchChain], end: int, template_end: int
    ) -> _MatchChain:
        """Return the highest-coverage chain whose last ``min_match`` words end at the given offsets."""
        best = _MatchChain(end - self._min_match, end, template_end, self._min_match)
        lookback = self._max_gap + self._min_match
        for chain in reversed(previous_chains):
            if end - chain.end_word > lookback:
                break
            gain = min(
                self._min_match, end - chain.end_word, template_end - chain.template_end
            )
            if (
                gain > 0
                and template_end - chain.template_end <= lookback
                and chain.covered + gain > best.covered
            ):
                best.first_word, best.covered = chain.first_word, chain.covered + gain
        return best


def scan_licenses(
    docs_df: DataFrame, scanner: LicenseScanner | None = None
) -> DataFrame:
    """Detect licences, returning ``doc_id``, ``n_words``, ``spans``, sorted ``labels`` and ``score`` per document.

    Words are runs of alphanumeric or non-ASCII characters, with ASCII letters lowercased, indexed from 0.
    A span covers ``[first_word, end_word)``, and its ``phrase`` is null for notices. The score is the
    highest template coverage, even if it is below the reporting threshold.
    """
    schema = (
        f"n_words long, spans array<{_SPAN_SCHEMA}>, labels array<string>, score double"
    )
    scan_udf = make_chunked_udf((scanner or LicenseScanner()).scan, schema)
    return (
        select_id_and_text(docs_df)
        .select("doc_id", scan_udf("text").alias("found"))
        .select("doc_id", "found.*")
    )
