"""Test the suffix automaton and license phrase matching against brute force, and detection of modified notices."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from auditlake.llm.license_texts import NOTICES, PHRASES
from auditlake.llm.licenses import LicenseScanner, scan_licenses
from auditlake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose, make_texts

SCANNER = LicenseScanner()


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_notices(text):
    return [
        span for span in SCANNER.scan(make_texts([text]))["spans"][0] if not span.phrase
    ]


def test_matching_statistics_match_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        *sequences, text = (
            bytes(rng.choices(b"abc", k=rng.randrange(25))) for _ in range(5)
        )
        text += b"d" + sequences[0]
        expected = [
            max(
                size
                for size in range(end + 1)
                if any(text[end - size : end] in sequence for sequence in sequences)
            )
            for end in range(1, len(text) + 1)
        ]
        assert [
            length for _, length in SuffixAutomaton(sequences).matching_statistics(text)
        ] == expected


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(2)
    fragments = [
        *list(PHRASES)[:8],
        "CC",
        "by",
        "MIT",
        "license",
        "gnu general",
        "the",
        "é",
        "licenses",
        NOTICES["gpl-3.0"],
    ]
    texts = (
        "".join(
            part + rng.choice(" -_\né")
            for part in rng.choices(fragments, k=rng.randrange(9))
        )
        for _ in range(300)
    )
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]

    def find_occurrences(words):
        for phrase in PHRASES:
            pattern = tokenize_words(phrase)
            yield from (
                (start, phrase)
                for start in range(len(words))
                if words[start : start + len(pattern)] == pattern
            )

    results = scan_licenses(make_documents_df(spark, rows)).collect()
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            *sorted(
                (span.first_word, span.phrase) for span in row.spans if span.phrase
            ),
        )
        for row in results
    ) == Counter(
        (
            doc_id,
            len(tokenize_words(text)),
            *sorted(find_occurrences(tokenize_words(text))),
        )
        for doc_id, text in rows
    )
    assert all(
        row.labels == sorted({span.label for span in row.spans}) and 0 <= row.score <= 1
        for row in results
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("label", NOTICES)
def test_distinguishes_notice_in_code_comment_from_similar_licenses(label):
    prefix = prose(1, 40)
    notice_length = len(tokenize_words(NOTICES[label]))
    start = len(tokenize_words(prefix))
    comment_body = NOTICES[label].upper().replace("\n", "\n * ")
    assert find_notices(f"{prefix} /* {comment_body} */ {prose(2, 40)}") == [
        (start, start + notice_length, label, None, 1.0)
    ]


def test_chains_matches_across_edits_unless_out_of_order_or_far_apart():
    words = NOTICES["mit"].split()
    edited = [
        *words[:20],
        "by",
        "Made",
        "Up",
        "Ltd",
        *words[20:40],
        "gadget",
        *words[41:55],
        *words[58:],
    ]
    first, second = find_notices(" ".join([*edited, prose(1, 100), *words]))
    assert (first.label, first.first_word, second.label, second.coverage) == (
        "mit",
        0,
        "mit",
        1.0,
    )
    assert 0.9 < first.coverage < 1

    chunks = [" ".join(words[start : start + 28]) for start in range(0, len(words), 28)]
    for text in (" ".join(reversed(chunks)), f" {prose(1, 60)} ".join(chunks)):
        assert find_notices(text) == []
        assert 0.2 < SCANNER.scan(make_texts([text]))["score"][0] < 0.6
