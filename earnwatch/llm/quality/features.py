"""Language-agnostic document features, each normalised to the range [0, 1]."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earnwatch.llm.blocks import Words, split_words
from earnwatch.llm.quality.repetition import SYMBOLS, count_duplicate_lines

BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    b" \t",
    b"\n",
    SYMBOLS,
    *(mark.encode() for mark in string.punctuation),
)

# Inclusive upper bounds of the word-length buckets. A final bucket holds all longer words.
WORD_LENGTHS = (1, 2, 3, 4, 6, 9, 14, 24)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOG_MAX_WORDS = np.log(2**31)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text of byte-class, word-length, repetition and size features.

    An empty text produces a row of zeros.
    """
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    byte_counts = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in raw_texts]
    )
    class_counts = np.column_stack(
        [byte_counts[:, list(byte_class)].sum(axis=1) for byte_class in BYTE_CLASSES]
    )
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    word_counts = np.column_stack(
        [_count_word_lengths(words), *_count_repeated_ngrams(words, longest=3)]
    )
    return np.column_stack(
        [
            class_counts / np.maximum(byte_counts.sum(axis=1), 1)[:, None],
            word_counts / np.maximum(n_words, 1)[:, None],
            [
                count_duplicate_lines(text) / (text.count(b"\n") + 1)
                for text in raw_texts
            ],
            np.log1p(n_words) / _LOG_MAX_WORDS,
        ]
    )


def _count_word_lengths(words: Words) -> np.ndarray:
    n_rows = len(words.bounds) - 1
    n_buckets = len(WORD_LENGTHS) + 1
    bucket_ids = np.searchsorted(WORD_LENGTHS, pc.utf8_length(words.text).to_numpy())
    return np.bincount(
        words.row * n_buckets + bucket_ids, minlength=n_rows * n_buckets
    ).reshape(n_rows, n_buckets)


def _count_repeated_ngrams(words: Words, longest: int) -> list[np.ndarray]:
    """Count repeated n-grams per row for each n up to ``longest``, excluding first occurrences."""
    word_ids = words.text.dictionary_encode().indices.to_numpy().astype(np.uint64)
    n_rows = len(words.bounds) - 1
    row_bits = n_rows.bit_length()
    # An n-gram key packs the row index into the high bits and a hash of its words into the rest.
    row_prefixes = words.row.astype(np.uint64) << (64 - row_bits)
    hashes = np.zeros_like(word_ids)
    counts = []
    for offset in range(longest):
        start_prefixes = row_prefixes[: len(word_ids[offset:])]
        hashes = (hashes[: len(start_prefixes)] + word_ids[offset:]) * _HASH_MULTIPLIER
        keys = np.sort(
            (start_prefixes | hashes >> row_bits)[
                start_prefixes == row_prefixes[offset:]
            ]
        )
        repeat_row_ids = keys[1:][keys[1:] == keys[:-1]] >> (64 - row_bits)
        counts.append(np.bincount(repeat_row_ids.astype(np.int64), minlength=n_rows))
    return counts
