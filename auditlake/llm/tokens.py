"""Text tokenization. Each text's token ids are stored as one binary value of little-endian uint32 integers."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, partial
from pathlib import Path
from string import ascii_letters, digits, punctuation
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from auditlake.llm.batches import Texts, make_chunked_udf

ID_TYPE = np.dtype("<u4")

# Cached words are looked up once per chunk, so use larger chunks than usual to amortize the cost.
ENCODING_CHUNK_BYTES = 4 << 20

_WORD_CACHE_BYTES = 12 << 20
_WORDS_PER_CALL = 16_384

# Latin, Greek or Cyrillic words, which the pre-tokenizer regex never splits, and how many to batch per string.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ѿ]+\z"
_PLAIN_WORDS_PER_STRING = 128

# Control characters and the UTF-8 lead bytes of non-ASCII whitespace.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x20), 0xC2, 0xE1, 0xE2, 0xE3])
_UNSURE, _SPACE, _LINE_FEED, _ALPHANUMERIC, _PUNCTUATION, _OTHER_VISIBLE = range(6)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class DocumentTokenizer:
    """Tokenizes texts with a ``tokenizers`` file, appending ``end_id`` to each and adding no other special tokens.

    The file is read on the driver and broadcast, so executors do not need a local copy.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_file: str, end_id: int = 0
    ) -> None:
        self._definition = spark.sparkContext.broadcast(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self._end_id = end_id

    def ids(self, text: Column | str) -> Column:
        """Tokenize a text column into a binary column of token ids."""

        def tokenize(texts: Texts) -> pa.Array:
            return self.encode(texts).to_arrow()

        return make_chunked_udf(tokenize, "binary", ENCODING_CHUNK_BYTES)(text)

    def encode(self, texts: Texts) -> Texts:
        """Encode a batch of texts as token ids inside a Spark task."""
        encoded = _get_cached_encoder(self._definition.value).encode(texts)
        ids = np.insert(
            encoded.data.view(ID_TYPE),
            encoded.bounds[1:] // ID_TYPE.itemsize,
            self._end_id,
        )
        return Texts(
            ids.tobytes(), encoded.bounds + ID_TYPE.itemsize * np.arange(len(texts) + 1)
        )


class WordwiseEncoder:
    """Tokenizes each distinct word once and encodes texts by concatenating the cached token ids.

    ``find_word_starts`` marks the bytes before which a text may be split. The result is identical to
    tokenizing the whole text, provided no token spans such a boundary or depends on context across it.
    """

    def __init__(
        self,
        tokenize: Callable[[pa.Array], pa.Array],
        find_word_starts: Callable[[Texts], np.ndarray],
    ) -> None:
        self._tokenize = tokenize
        self._word_starts = find_word_starts
        self._forget()

    def encode(self, texts: Texts) -> Texts:
        """Return each text's token ids as packed bytes."""
        is_boundary = np.append(self._word_starts(texts), True)
        is_boundary[texts.bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        cache_indices = self._look_up(Texts(texts.raw, word_offsets).to_arrow())
        encoded_words = Texts.of(self._ids.take(cache_indices))
        if self._words.nbytes > _WORD_CACHE_BYTES:
            self._forget()
        return Texts(
            encoded_words.raw,
            encoded_words.bounds[np.searchsorted(word_offsets, texts.bounds)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's cache index, tokenizing and caching any new words."""
        n_cached = len(self._words)
        dict_array = (
            pa.chunked_array([self._words, words]).dictionary_encode().combine_chunks()
        )
        starts = range(n_cached, len(dict_array.dictionary), _WORDS_PER_CALL)
        new_ids = [
            self._tokenize(dict_array.dictionary[start : start + _WORDS_PER_CALL])
            for start in starts
        ]
        self._words, self._ids = dict_array.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )
        return dict_array.indices[n_cached:]

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.large_binary())


def pack_ids(sequences: Iterable[Sequence[int]]) -> pa.Array:
    """Pack each sequence of token ids into one binary value."""
    return pa.array(
        [pack(f"<{len(ids)}I", *ids) for ids in sequences], pa.large_binary()
    )


def never_cut(texts: Texts) -> np.ndarray:
    """Return an all-false word boundary mask, for tokenizers that require whole texts."""
    return np.zeros(len(texts.raw), bool)


def _byte_level_boundaries(class_table: bytes, texts: Texts) -> np.ndarray:
    """Return a mask of byte positions where the byte-level pre-tokenizer regex is guaranteed to split."""
    byte_classes = np.frombuffer(texts.raw.translate(class_table), np.uint8)
    next_is_visible = byte_classes[1:] >= _ALPHANUMERIC
    next_is_visible[
        texts.bounds[(texts.bounds > 0) & (texts.bounds < len(byte_classes))] - 1
    ] = False
    starts_line = (byte_classes[:-1] == _LINE_FEED) & next_is_visible
    is_boundary = never_cut(texts)
    is_boundary[:-1] = starts_line | (byte_classes[:-1] == _SPACE) & next_is_visible
    is_boundary[1:] |= starts_line | (byte_classes[:-1] == _ALPHANUMERIC) & (
        byte_classes[1:] == _PUNCTUATION
    )
    return is_boundary


def _make_word_boundary_detector(definition: dict) -> Callable[[Texts], np.ndarray]:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        definition["normalizer"]
        or not uses_byte_level_regex
        or pre_tokenizer["add_prefix_space"]
    ):
        return never_cut
    class_table = np.full(256, _OTHER_VISIBLE, np.uint8)
    class_table[list(_WHITESPACE_LEAD_BYTES)] = _UNSURE
    class_table[list((ascii_letters + digits).encode())] = _ALPHANUMERIC
    class_table[list(punctuation.encode())] = _PUNCTUATION
    class_table[list(b" \n")] = _SPACE, _LINE_FEED
    special_tokens = [token["content"].encode() for token in definition["added_tokens"]]

    def find_word_starts(texts: Texts) -> np.ndarray:
        """Mark word boundaries. Texts with special tokens are not split, as those match before the regex runs."""
        is_boundary = _byte_level_boundaries(class_table.tobytes(), texts)
        present_tokens = [token for token in special_tokens if token in texts.raw]
        for i, text in enumerate(texts if present_tokens else ()):
            if any(token in text for token in present_tokens):
                is_boundary[texts.bounds[i] : texts.bounds[i + 1]] = False
        return is_boundary

    return find_word_starts


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> WordwiseEncoder:
    """Return an encoder cached per Python worker, so that the worker's tasks share its word cache."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    config = json.loads(definition)
    find_word_starts = _make_word_boundary_detector(config)
    has_alpha_special_token = any(
        token["content"].strip().isalpha() for token in config["added_tokens"]
    )
    if (
        find_word_starts is not never_cut
        and _has_unmergeable_separator(config["model"])
        and not has_alpha_special_token
    ):
        return WordwiseEncoder(_PlainWordBatchTokenizer(tokenizer), find_word_starts)
    return WordwiseEncoder(partial(_tokenize_each, tokenizer), find_word_starts)


def _tokenize_each(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    strings = [word.decode(errors="replace") for word in Texts.of(words)]
    return pack_ids(
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    )


def _has_unmergeable_separator(model: dict) -> bool:
    """Return whether the model is plain BPE and never merges the NUL byte (Ā in its vocabulary)."""
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    is_plain_bpe = model.get("type") == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    return is_plain_bpe and [token for token in model["vocab"] if "Ā" in token] == ["Ā"]


class _PlainWordBatchTokenizer:
    """Faster equivalent of :func:`_tokenize_each`, which is dominated by pre-tokenization and per-call overhead.

    Plain words need no splitting, so they are joined with NUL bytes and passed to the model in batches.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._unsplit = Tokenizer(tokenizer.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        (self._separator,) = self._unsplit.encode("\0").ids

    def __call__(self, words: pa.Array) -> pa.Array:
        is_plain = np.asarray(
            pc.match_substring_regex(words.view(pa.large_string()), _PLAIN_WORD)
        )
        plain_words = words.filter(is_plain).view(pa.large_string())
        groups = pa.LargeListArray.from_arrays(
            [*range(0, len(plain_words), _PLAIN_WORDS_PER_STRING), len(plain_words)],
            plain_words,
        )
        strings = [
            f"{joined}\0"
            for joined in pc.binary_join(
                groups, pa.scalar("\0", plain_words.type)
            ).to_pylist()
        ]
        encodings = self._unsplit.encode_batch_fast(strings, add_special_tokens=False)
        ids = Texts.of(pack_ids(encoding.ids for encoding in encodings)).data.view(
            ID_TYPE
        )
        ends = np.flatnonzero(ids == self._separator) - np.arange(len(plain_words))
        plain_ids = Texts(
            ids[ids != self._separator].tobytes(), np.append(0, ends) * ID_TYPE.itemsize
        ).to_arrow()
        all_ids = pa.concat_arrays(
            [plain_ids, _tokenize_each(self._tokenizer, words.filter(~is_plain))]
        )
        return all_ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
