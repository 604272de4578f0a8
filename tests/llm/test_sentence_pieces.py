"""Test unigram tokenization against brute force and the SentencePiece library, and verify lossless round trips."""

from __future__ import annotations

import random
import struct
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from auditlake.llm.plans import PIECE_MODEL
from auditlake.llm.sentence_pieces import MARKER, PieceCodec, UnigramVocabulary
from auditlake.llm.tokens import ID_TYPE, resolve_vocabulary_path
from auditlake.llm.trie import NO_VALUE, DoubleArrayTrie
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose, make_texts
from tests.support import multiset, values

BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.load(resolve_vocabulary_path(PIECE_MODEL))


def encode(vocabulary, texts):
    return [
        np.frombuffer(ids, ID_TYPE).tolist()
        for ids in vocabulary.encode(make_texts(texts))
    ]


def build_reference_model(scores):
    """Build a SentencePiece unigram model from a hand-encoded protobuf of the model file's pieces and `scores`."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    source = SentencePieceProcessor(model_file=resolve_vocabulary_path(PIECE_MODEL))
    piece_types = [
        (
            2
            if source.is_unknown(i)
            else 3 if source.is_control(i) else 6 if source.is_byte(i) else 1
        )
        for i in range(len(scores))
    ]
    pieces = [
        encode_field(
            1,
            encode_field(1, source.id_to_piece(piece_id).encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece_id, (score, piece_type) in enumerate(zip(scores, piece_types))
    ]
    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    dummy_prefix_only_normalizer = encode_field(
        3, encode_field(1, b"identity") + b"\x18\x01\x20\x00"
    )
    return SentencePieceProcessor(
        model_proto=b"".join(
            [*pieces, unigram_with_byte_fallback, dummy_prefix_only_normalizer]
        )
    )


def test_trie_lookups_match_dict():
    keys = [
        bytes(key)
        for length in range(6)
        for key in product([0, 1, 97, 255], repeat=length)
    ]
    entries = {key: i for i, key in enumerate(random.Random(1).sample(keys, 400))}
    trie = DoubleArrayTrie.build(entries)
    assert list(map(trie.get, keys)) == [entries.get(key, NO_VALUE) for key in keys]


def test_encoding_selects_highest_scoring_segmentation():
    rng = random.Random(2)
    pieces = list(
        dict.fromkeys(
            "".join(rng.choices(f"ab{MARKER}é", k=rng.randint(1, 3))) for _ in range(25)
        )
    )
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}
    small_vocabulary = UnigramVocabulary(
        [*pieces, *BYTE_PIECES], [*scores.values(), *[0.0] * 256]
    )

    def enumerate_segmentations(text):
        if not text:
            yield 0.0, []
            return
        prefixes = [
            (piece, scores[piece], [pieces.index(piece)])
            for piece in pieces
            if text.startswith(piece)
        ]
        fallback_ids = [
            len(pieces) + byte for byte in text[0].replace(MARKER, " ").encode()
        ]
        for prefix, score, ids in [
            *prefixes,
            (text[0], small_vocabulary.fallback_score, fallback_ids),
        ]:
            yield from (
                (score + tail_score, ids + tail_ids)
                for tail_score, tail_ids in enumerate_segmentations(text[len(prefix) :])
            )

    texts = ["".join(rng.choices("ab éñ", k=rng.randint(1, 7))) for _ in range(200)]
    for text, ids in zip(texts, encode(small_vocabulary, texts)):
        candidates = list(enumerate_segmentations(MARKER + text.replace(" ", MARKER)))
        assert next(
            score for score, candidate_ids in candidates if candidate_ids == ids
        ) == pytest.approx(max(candidates)[0])


def test_encoding_matches_sentencepiece_unigram_model(vocabulary):
    texts = [prose(seed, 12) for seed in range(200)] + [
        "",
        "Hello,  wörld!\n\t日本語 🦖 12345",
    ]
    expected = build_reference_model(vocabulary.scores).encode(texts)
    # Compare sorted IDs: when two pieces fit in either order, rounding in SentencePiece breaks the tie.
    assert list(map(sorted, encode(vocabulary, texts))) == list(map(sorted, expected))


def test_encode_decode_round_trip(spark, vocabulary):
    codec = PieceCodec(spark, vocabulary)
    encoded_df = codec.encode_documents(make_documents_df(spark, EDGE_CASE_ROWS))
    assert values(encoded_df.select("doc_id", codec.decode("ids"))) == multiset(
        *[(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    )
    assert values(codec.encode_documents(make_documents_df(spark, []))) == multiset()

    invalid_utf8_ids = np.array(
        [1, vocabulary.byte_ids[0xC3], vocabulary.byte_ids[ord("!")], 2], ID_TYPE
    ).tobytes()
    assert values(
        spark.range(1).select(codec.decode(F.lit(invalid_utf8_ids)))
    ) == multiset(("�!",))
