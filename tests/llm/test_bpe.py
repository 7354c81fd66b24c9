"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import hashlib
import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from earnwatch.llm import queries
from earnwatch.llm.tokens import bpe, chunks
from earnwatch.llm.tokens.pair_index import MergeTable, PairIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aabeSΣé1.,'!<| \n\t\u00a0\u2003\u0301漢🙂",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_matches_reference_tokenizer(spark, tokenizer_path, texts):
    reference = Tokenizer.from_file(str(tokenizer_path))
    reference.no_truncation()
    docs = with_conflicting_columns(documents(spark, texts), "ids", "decoded")
    rows = bpe.decode(bpe.encode(docs, tokenizer_path), tokenizer_path).collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        expected_ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == pack_token_ids(expected_ids), row.text
        assert row.decoded == reference.decode(expected_ids, skip_special_tokens=False)


def test_overlapping_pairs_merge_left_to_right_within_word_boundaries():
    merges = MergeTable(np.array([[0, 0, 1], [1, 1, 2], [1, 0, 3]]), vocabulary_size=4)
    ids, offsets = PairIndex(
        merges, np.zeros(11, int), np.array([0, 7, 8, 11])
    ).merge_all()
    assert (ids.tolist(), offsets.tolist()) == ([2, 3, 0, 3], [0, 2, 3, 4])


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError):
        MergeTable(np.array([[1, 0, 2], [0, 0, 1]]), vocabulary_size=3)


@pytest.mark.parametrize(
    "name", [queries.ENCODING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_matches_reference_on_edge_case_random_and_long_texts(
    spark, tokenizer_dir, monkeypatch, name
):
    monkeypatch.setattr(chunks, "_BLOCK_BYTES", 5_000)
    monkeypatch.setattr(chunks, "_MEMO_BYTES", 50_000)
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(3000)
    ]
    long_texts = [generate_text(30_000, 1), generate_text(20_000, 2).replace(" ", "")]
    assert_matches_reference_tokenizer(
        spark, tokenizer_dir / name, [*EDGE_CASE_TEXTS, *random_texts, *long_texts]
    )


@pytest.mark.parametrize("slot_bits", [1, 22])
def test_chunk_cache_collisions_do_not_affect_token_ids(
    spark, tokenizer_dir, monkeypatch, slot_bits
):
    monkeypatch.setattr(chunks, "_BLOCK_BYTES", 100)
    monkeypatch.setattr(chunks, "_MEMO_SLOT_BITS", slot_bits)
    same_prefix_and_suffix = [
        f"beginning{middle}andending \0 \0\0" for middle in "abcé"
    ]
    texts = [*same_prefix_and_suffix, generate_text(40, 1), generate_text(40, 2)] * 3
    assert_matches_reference_tokenizer(
        spark, tokenizer_dir / queries.PACKING_TOKENIZER, texts
    )


def test_handles_blocks_with_only_null_or_blank_texts(spark, tokenizer_dir):
    assert_matches_reference_tokenizer(
        spark, tokenizer_dir / queries.ENCODING_TOKENIZER, [None, "", " \n"]
    )


def test_supports_prefix_space_ignores_truncation_and_rejects_dropout(
    spark, tokenizer_dir, tmp_path
):
    config = json.loads((tokenizer_dir / queries.PACKING_TOKENIZER).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config["truncation"] = {"max_length": 2, "stride": 0, "strategy": "LongestFirst"}
    (tokenizer_path := tmp_path / "changed.json").write_text(json.dumps(config))
    assert not chunks.supports_word_chunking(config)
    assert_matches_reference_tokenizer(spark, tokenizer_path, EDGE_CASE_TEXTS)

    config["model"]["dropout"] = 0.1
    tokenizer_path.write_text(json.dumps(config))
    with pytest.raises(ValueError):
        bpe.encode(documents(spark, ["a"]), tokenizer_path)


@pytest.mark.parametrize(
    "name", [queries.ENCODING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_decodes_null_unknown_and_malformed_token_ids(spark, tokenizer_dir, name):
    reference = Tokenizer.from_file(str(tokenizer_dir / name))
    ids = [64, 2**32 - 1, 127, 65]
    df = table(spark, [(None,), (pack_token_ids(ids),)], "ids binary")
    decoded = [row.decoded for row in bpe.decode(df, tokenizer_dir / name).collect()]
    assert decoded == ["", reference.decode(ids)]


def test_bpe_digests_match_reference_on_sample_and_empty_corpus(
    spark, sample_dir, sample_texts, empty_corpus, tokenizer_dir
):
    reference = Tokenizer.from_file(str(tokenizer_dir / queries.ENCODING_TOKENIZER))

    def compute_expected_digests(text: str) -> tuple:
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        return len(ids), *(
            hashlib.sha256(data).hexdigest() for data in (pack_token_ids(ids), decoded)
        )

    actual = {
        row.doc_id: row[1:] for row in queries.bpe_digests(spark, sample_dir).collect()
    }
    assert actual == {
        doc_id: compute_expected_digests(text) for doc_id, text in sample_texts.items()
    }
    assert queries.bpe_digests(spark, empty_corpus).collect() == []
