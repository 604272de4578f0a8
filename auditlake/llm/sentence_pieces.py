"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

Text is segmented into the pieces with the highest total log score. The marker ``▁`` in a piece represents
a space, and one is prepended to every text. Out-of-vocabulary characters, including the marker itself,
use byte fallback. Text is not normalized, so decoding restores the original bytes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from auditlake.llm.batches import (
    CONTINUATION_BYTES,
    Texts,
    select_id_and_text,
    make_chunked_udf,
)
from auditlake.llm.tokens import (
    ENCODING_CHUNK_BYTES,
    ID_TYPE,
    WordwiseEncoder,
    pack_ids,
)
from auditlake.llm.trie import ROOT, DoubleArrayTrie

MARKER = "▁"

# Subtracted from the lowest piece score to get the score of a byte-fallback character.
_FALLBACK_PENALTY = 10.0


class UnigramVocabulary:
    """Pieces and their log scores, indexed by id. All byte pieces, ``<0x00>`` to ``<0xFF>``, are required.

    A ``None`` piece marks a control id, which is never emitted and decodes to an empty string.
    """

    def __init__(self, pieces: Sequence[str | None], scores: Sequence[float]) -> None:
        piece_to_id = {
            piece: piece_id for piece_id, piece in enumerate(pieces) if piece
        }
        self.byte_ids = [
            piece_to_id.pop(f"<0x{byte:02X}>", None) for byte in range(256)
        ]
        if None in self.byte_ids:
            raise ValueError("the vocabulary has no piece for some bytes")
        surface_to_id = {
            piece.replace(MARKER, " ").encode(): piece_id
            for piece, piece_id in piece_to_id.items()
        }
        self.scores = list(scores)
        self.fallback_score = (
            min((scores[piece_id] for piece_id in piece_to_id.values()), default=0.0)
            - _FALLBACK_PENALTY
        )
        self._trie = DoubleArrayTrie.build(surface_to_id)

        id_to_surface = {piece_id: text for text, piece_id in surface_to_id.items()}
        id_to_surface |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        self._surfaces = pa.array(
            [id_to_surface.get(piece_id, b"") for piece_id in range(len(pieces))],
            pa.large_binary(),
        )

        # A character boundary is a safe split point if its byte pair occurs in no piece, since no piece can span it.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, list(CONTINUATION_BYTES)] = False
        for pair in {pair for text in surface_to_id for pair in pairwise(text)}:
            self._separable[pair] = False

    @classmethod
    def load(cls, model_file: str) -> UnigramVocabulary:
        """Load the vocabulary from a SentencePiece model file.

        BPE models store each piece's negated rank instead of a log score.
        For those models, scores are derived from the piece order using Zipf's law.
        """
        model = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
        ids = range(model.get_piece_size())
        special_checks = (model.is_control, model.is_unknown, model.is_unused)
        pieces = [
            (
                None
                if any(check(piece_id) for check in special_checks)
                else model.id_to_piece(piece_id)
            )
            for piece_id in ids
        ]
        scores = [model.get_score(piece_id) for piece_id in ids]
        if all(score.is_integer() for score in scores):
            harmonic_sum = sum(1 / (piece_id + 1) for piece_id in ids)
            scores = [-math.log((piece_id + 1) * harmonic_sum) for piece_id in ids]
        return cls(pieces, scores)

    def encode(self, texts: Texts) -> Texts:
        """Encode each text as token ids packed into bytes. Empty texts produce no ids."""
        return self._wordwise.encode(
            Texts.of(
                pa.array([text and b" " + text for text in texts], pa.large_binary())
            )
        )

    def decode(self, encoded: Texts) -> list[bytes]:
        """Decode each sequence of token ids into text."""
        surfaces = Texts.of(self._surfaces.take(encoded.data.view(ID_TYPE)))
        texts = Texts(surfaces.raw, surfaces.bounds[encoded.bounds // ID_TYPE.itemsize])
        return [text.removeprefix(b" ") for text in texts]

    def best_path(self, text: bytes) -> list[int]:
        """Return the ids of the highest-scoring segmentation using Viterbi search. Ties favor the longer last piece."""
        base = self._trie.base
        check = self._trie.check
        value = self._trie.value
        scores = self.scores
        size = len(text)
        best_scores = [0.0] + [-math.inf] * size
        last_start = [0] * (size + 1)
        last_id = [-1] * (size + 1)
        char_starts = [
            offset for offset, byte in enumerate(text) if byte >> 6 != 2 or not offset
        ]
        for start, char_end in pairwise([*char_starts, size]):
            prefix_score, node = best_scores[start], ROOT
            if prefix_score + self.fallback_score > best_scores[char_end]:
                best_scores[char_end], last_start[char_end], last_id[char_end] = (
                    prefix_score + self.fallback_score,
                    start,
                    -1,
                )
            for end in range(start + 1, size + 1):
                child = base[node] + text[end - 1]
                if check[child] != node:
                    break
                node, piece_id = child, value[child]
                if piece_id >= 0 and prefix_score + scores[piece_id] > best_scores[end]:
                    best_scores[end], last_start[end], last_id[end] = (
                        prefix_score + scores[piece_id],
                        start,
                        piece_id,
                    )

        ids, end = [], size
        while end:
            if last_id[end] >= 0:
                ids.append(last_id[end])
            else:
                ids.extend(
                    self.byte_ids[byte]
                    for byte in reversed(text[last_start[end] : end])
                )
            end = last_start[end]
        return ids[::-1]

    @cached_property
    def _wordwise(self) -> WordwiseEncoder:
        return WordwiseEncoder(self._best_paths, self._word_starts)

    def _best_paths(self, words: pa.Array) -> pa.Array:
        return pack_ids(map(self.best_path, Texts.of(words)))

    def _word_starts(self, texts: Texts) -> np.ndarray:
        return self._separable.take(
            np.roll(texts.data, 1).astype(np.uint16) << 8 | texts.data
        )


class PieceCodec:
    """Encodes and decodes Spark columns using a broadcast vocabulary."""

    def __init__(self, spark: SparkSession, vocabulary: UnigramVocabulary) -> None:
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(self, text: Column | str) -> Column:
        """Encode text as a binary column of token ids. Null or empty texts produce no ids."""

        def encode_pieces(texts: Texts) -> pa.Array:
            return self._vocabulary.value.encode(texts).to_arrow()

        return make_chunked_udf(encode_pieces, "binary", ENCODING_CHUNK_BYTES)(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids into text. Invalid UTF-8 is replaced with U+FFFD, and unknown ids raise an error."""

        def decode_pieces(encoded: Texts) -> list[bytes]:
            return self._vocabulary.value.decode(encoded)

        return F.make_valid_utf8(
            make_chunked_udf(decode_pieces, "binary")(ids).cast("string")
        )

    def encode_documents(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text`` and the encoded ``ids`` for each document."""
        return select_id_and_text(documents).withColumn("ids", self.encode("text"))

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Return the :meth:`encode_documents` columns plus ``decoded``, encoding and decoding in one Python worker."""

        def encode_and_decode(texts: Texts) -> dict:
            encoded = self._vocabulary.value.encode(texts)
            return {
                "ids": encoded.to_arrow(),
                "decoded": self._vocabulary.value.decode(encoded),
            }

        result = make_chunked_udf(
            encode_and_decode, "ids binary, decoded binary", ENCODING_CHUNK_BYTES
        )("text")
        return select_id_and_text(documents).withColumns(
            {"ids": result["ids"], "decoded": result["decoded"].cast("string")}
        )
