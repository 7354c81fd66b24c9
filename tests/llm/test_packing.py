"""Tests for document splitting and sequence packing: completeness, capacity and efficiency."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earnwatch.llm import queries
from earnwatch.llm.tokens.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from tests.llm.support import (
    HYPOTHESIS_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def ids_of(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def count_valid_sequences(placements, capacity: SequenceCapacity) -> int:
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in sequences.values():
        usage = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        assert all(amount <= limit for amount, limit in zip(usage, capacity.limits))
    return len(sequences)


def extract_placements(rows) -> list[tuple]:
    return [(row.sequence_id, row.offset, row.length or 0) for row in rows]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.integers(1, 12), max_size=40),
    st.sampled_from(["residual_norm", "dot_product"]),
)
def test_packing_respects_capacity_limits(lengths, heuristic):
    capacity = SequenceCapacity(
        20, documents=4, attention=150, weights=(1, 1, 1), choice=heuristic
    )
    count_valid_sequences(
        zip(*pack_best_fit(np.array(lengths), capacity), lengths), capacity
    )


@pytest.mark.parametrize(
    "weights, choice, sequence",
    [
        ((1, 0, 0), "residual_norm", 1),
        ((0, 1, 0), "residual_norm", 1),
        ((0, 0, 1), "residual_norm", 0),
        ((1, 0, 0), "dot_product", 0),
        ((0, 0, 1), "dot_product", 1),
    ],
)
def test_weights_determine_sequence_selection(weights, choice, sequence):
    # The first sequence has more token and piece capacity left; the second has more attention budget.
    capacity = SequenceCapacity(20, weights=weights, choice=choice)
    assert pack_best_fit(np.array([15, 9, 8, 2]), capacity)[0].tolist() == [
        0,
        1,
        1,
        sequence,
    ]


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_dir, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(30_000, 1),
    ]
    capacity = SequenceCapacity(100, documents=3, attention=64**2 + 50)
    docs_df = with_conflicting_columns(
        documents(spark, texts), "ids", "piece", "length"
    )
    packed_df = pack_pieces(
        tokenize_and_split(
            docs_df, tokenizer_dir / queries.PACKING_TOKENIZER, capacity
        ),
        capacity,
    )
    rows = sorted(packed_df.collect())
    count_valid_sequences(extract_placements(rows), capacity)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    recovered = defaultdict(list)
    for row in rows:
        assert row.start == len(recovered[row.doc_id]) and (
            row.length == 64 or row.piece == 0
        )
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        recovered[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert recovered == dict(enumerate(map(ids_of, texts)))
    assert len(rows) == sum(-(-len(ids) // 64) for ids in recovered.values())


def test_sharded_packing_is_independent_of_input_partitioning(spark):
    rng = random.Random(1)
    rows = (
        [(n, 0, rng.randint(1, 2048)) for n in range(600)]
        + [(7, 0, 5)] * 3
        + [(9, None, None)]
    )
    pieces_df = with_conflicting_columns(
        table(spark, rows, PIECES_SCHEMA), "offset", "_shard"
    )
    baseline, repartitioned = (
        pack_pieces(pieces_df.repartition(n), shard_pieces=100).collect()
        for n in (1, 5)
    )
    assert sorted(baseline, key=str) == sorted(repartitioned, key=str) and len(
        baseline
    ) == len(rows)
    assert {row["_shard"] for row in baseline} == {"theirs"}
    count_valid_sequences(extract_placements(baseline), SequenceCapacity())


def test_skewed_key_is_distributed_across_shards(spark):
    rng, num_shards = random.Random(2), 12
    rows = [(n, 0, rng.randint(1, 2048)) for n in range(800)] + [(-1, 0, 700)] * 400
    pieces_df = with_conflicting_columns(
        table(spark, rows, PIECES_SCHEMA), "count", "_place", "_crowded", "_metadata"
    )
    packed_df = pack_pieces(pieces_df, shard_pieces=len(rows) // num_shards)
    packed_rows = packed_df.collect()
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert sorted(row[:3] for row in packed_rows) == sorted(rows)
    count_valid_sequences(extract_placements(packed_rows), SequenceCapacity())
    assert (
        max(Counter(row.sequence_id % num_shards for row in packed_rows).values())
        < len(rows) / 6
    )


def test_packs_null_ids_and_rejects_oversized_pieces(spark):
    rows = pack_pieces(table(spark, [(None, 0, 1024)] * 4, PIECES_SCHEMA)).collect()
    assert count_valid_sequences(extract_placements(rows), SequenceCapacity()) == 2
    with pytest.raises(ValueError):
        pack_pieces(table(spark, [(1, 0, 2049)], PIECES_SCHEMA))


def test_packed_pieces_on_sample_and_empty_input(
    spark, sample_dir, sample_texts, empty_corpus, ids_of
):
    ids = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text in sample_texts.items()
    }
    rows = queries.packed_pieces(spark, sample_dir).collect()
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
    total_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in rows) == total_tokens
    assert (
        count_valid_sequences(extract_placements(rows), SequenceCapacity())
        <= 1.005 * total_tokens / 2048 + 1
    )
    assert queries.packed_pieces(spark, empty_corpus).collect() == []
