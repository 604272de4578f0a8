"""Tests for per-word tokenization, the range coder, and token file round trips."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from auditlake.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from auditlake.llm.token_files import read_token_files, write_token_files
from auditlake.llm.tokens import ID_TYPE, DocumentTokenizer, resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    make_texts,
)

FRAGMENTS = [
    *"aB1Я×\0 \n\t.,'<é日😀\xa0\x85\x1c  　–",
    "  ",
    "'s",
    "'ll",
    "\n\n",
    "the",
    "<|endoftext|>",
]


def ids_of(encoded):
    return np.frombuffer(encoded, ID_TYPE).tolist()


def bits_per_id(ids):
    return 8 * len(encode_block(np.array(ids, ID_TYPE))) / len(ids)


def test_per_word_tokenization_matches_full_text_tokenization(tokenizer, plain_ids):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)),
    ]
    for batch in (texts[:10_000], texts[10_000:], [None], [""], [" "]):
        assert list(map(ids_of, tokenizer.encode(make_texts(batch)))) == list(
            map(plain_ids, batch)
        )


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = resolve_vocabulary_path("word_bpe_49k.json")
    expected = Tokenizer.from_file(path).encode_batch(
        EDGE_CASE_TEXTS[1:8], add_special_tokens=False
    )
    encoded = DocumentTokenizer(spark, path, end_id=7).encode(
        make_texts(EDGE_CASE_TEXTS[1:8])
    )
    assert list(map(ids_of, encoded)) == [[*encoding.ids, 7] for encoding in expected]


def test_range_coder_round_trip():
    rng = np.random.default_rng(1)
    skewed_ids = [5] * 100_000 + list(range(3000))
    blocks = [
        [0],
        [2**32 - 1, 0],
        [9] * 100_000,
        np.arange(MAX_BLOCK_IDS),
        skewed_ids,
        rng.integers(2**32, size=501),
    ]
    for ids in [
        *blocks,
        *(rng.zipf(1.3, rng.integers(1, 30_000)) % 50_000 for _ in range(10)),
    ]:
        assert np.array_equal(decode_block(encode_block(np.array(ids, ID_TYPE))), ids)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(2)
    assert bits_per_id(rng.integers(16, size=8192)) == pytest.approx(4.1, abs=0.2)
    assert bits_per_id(rng.choice(16, 8192, p=[0.45, 0.41] + [0.01] * 14)) < 2.6
    assert bits_per_id(np.tile(rng.permutation(16), 512)) < 0.2
    all_bigrams = [
        token_id
        for first in range(16)
        for second in range(first, 16)
        for token_id in (first, second)[first == second :]
    ]
    assert bits_per_id(all_bigrams * 32) < 0.5


@pytest.mark.parametrize("place", [0, 5, 9, 14, 200, -1])
def test_corrupt_block_raises(place):
    block = bytearray(encode_block(np.arange(999, dtype=ID_TYPE) * 7 % 300))
    block[place] ^= 1
    with pytest.raises(CorruptBlockError):
        decode_block(bytes(block))


def test_documents_round_trip_in_doc_id_order(spark, tokenizer, plain_ids, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((1000 - i, prose(i, 200)) for i in range(60))]
    write_token_files(
        make_documents_df(spark, rows),
        tokenizer,
        str(tmp_path / "corpus"),
        block_ids=512,
        shard_ids=3000,
    )
    assert len(list(tmp_path.glob("corpus/shards/part-*"))) > 8

    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    ids = [plain_ids(text) for _, text in sorted_rows]
    expected = zip(
        (doc_id for doc_id, _ in sorted_rows),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        ids,
    )
    actual = read_token_files(spark, str(tmp_path / "corpus")).collect()
    assert sorted(
        ((*row[:3], ids_of(row.ids)) for row in actual), key=lambda row: row[1]
    ) == list(expected)


def test_empty_input_writes_empty_corpus(spark, tokenizer, tmp_path):
    write_token_files(make_documents_df(spark, []), tokenizer, str(tmp_path / "corpus"))
    assert read_token_files(spark, str(tmp_path / "corpus")).collect() == []


@pytest.mark.parametrize(
    ("kept_bytes", "error"),
    [(0, FileNotFoundError), (40, PythonException), (-9, PythonException)],
)
def test_truncated_shard_raises(spark, tokenizer, tmp_path, kept_bytes, error):
    write_token_files(
        make_documents_df(spark, [(1, prose(1, 99))]),
        tokenizer,
        str(tmp_path / "whole"),
    )
    for path in tmp_path.glob("whole/*/part-*"):
        target_path = tmp_path / "cut" / path.parent.name / path.name
        target_path.parent.mkdir(parents=True, exist_ok=True)
        target_path.write_bytes(
            path.read_bytes()[: kept_bytes if path.parent.name == "shards" else None]
        )
    with pytest.raises(error, match="checksum|index lists"):
        read_token_files(spark, str(tmp_path / "cut")).collect()
