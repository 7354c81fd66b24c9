"""Quality rules that reject documents that are too short or too repetitive."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnwatch.llm.blocks import (
    lengths_to_offsets,
    map_blocks,
    records,
    split_words,
    sanitize_text,
    expand_struct,
)
from earnwatch.llm.quality.suffix_array import find_maximal_repeats

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """struct<
    n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long,
    n_repeat_words: long, repeat_chars: long, longest_repeat: long,
    repeat_spans: array<struct<start: long, end: long>>
>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Length and repetition thresholds that a document must meet. All limits are inclusive.

    Attributes:
        min_words: Minimum number of words in a document.
        repeat_length: Minimum length, in words, for a recurring sequence to count as a repeat.
        max_word_percent: Maximum percentage of words covered by repeats.
        max_char_percent: Maximum percentage of word characters covered by repeats.
        max_repeat_words: Maximum length of a repeat in words, regardless of document length.
    """

    min_words: int = 20
    repeat_length: int = 8
    max_word_percent: int = 30
    max_char_percent: int = 30
    max_repeat_words: int = 200

    def __post_init__(self) -> None:
        if self.repeat_length < 1:
            raise ValueError("a repeat has at least one word")


def judge_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Compute repetition metrics over each document's full text and flag whether to keep it.

    Maximal repeats are found with a word-level suffix array and their spans are merged, including
    first and overlapping occurrences. This runs as a single projection with no shuffle.

    Null or empty text has no words and fails. Rows are evaluated independently, so duplicates are
    preserved and empty input gives empty output. Input columns are preserved unless an output
    column of the same name overwrites them.

    Returns:
        The input rows with ``n_words`` and ``word_chars``; ``n_symbols``; ``n_dup_lines``
        (non-blank lines that duplicate an earlier line); ``n_repeat_words`` and ``repeat_chars``;
        ``longest_repeat`` (in words); ``repeat_spans`` (half-open, zero-based word offsets);
        ``base_failed`` (fails ``min_words`` or ``max_word_percent``); and ``kept`` (passes all
        rules).
    """
    metrics_fn = partial(_compute_metrics, repeat_length=rules.repeat_length)
    metrics_df = expand_struct(
        docs, map_blocks(sanitize_text(text), _METRICS_SCHEMA, lambda: metrics_fn)
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_word_percent * F.col("n_words")
    )
    is_repetitive = (F.col("longest_repeat") > rules.max_repeat_words) | (
        100 * F.col("repeat_chars") > rules.max_char_percent * F.col("word_chars")
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~(base_failed | is_repetitive)}
    )


def count_duplicate_lines(text: bytes) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_metrics(texts: pa.Array, repeat_length: int) -> pa.StructArray:
    words = split_words(texts)
    encoded_words = words.text.dictionary_encode()
    # Rows use disjoint symbol ranges, so one suffix array covers the block with no cross-row repeats.
    symbols = (
        words.row * len(encoded_words.dictionary) + encoded_words.indices.to_numpy()
    )
    starts, ends = find_maximal_repeats(symbols, repeat_length)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.row[starts], ends - starts)

    starts, ends = _merge_spans(starts, ends, words.row[starts])
    span_offsets = np.searchsorted(starts, words.bounds)
    row_starts = words.bounds[words.row[starts]]
    spans = records({"start": starts - row_starts, "end": ends - row_starts})
    char_offsets = lengths_to_offsets(pc.utf8_length(words.text).to_numpy())
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return records(
        {
            "n_words": np.diff(words.bounds),
            "word_chars": np.diff(char_offsets[words.bounds]),
            "n_symbols": np.array(
                [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts]
            ),
            "n_dup_lines": np.array(
                [count_duplicate_lines(text) for text in raw_texts]
            ),
            "n_repeat_words": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
            "repeat_chars": np.diff(
                lengths_to_offsets(char_offsets[ends] - char_offsets[starts])[
                    span_offsets
                ]
            ),
            "longest_repeat": longest_repeat,
            "repeat_spans": pa.ListArray.from_arrays(span_offsets, spans),
        }
    )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per row. Starts and ends must be in ascending order."""
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = (starts[1:] > ends[:-1]) | (row_ids[1:] != row_ids[:-1])
    return starts[is_group_start], ends[np.roll(is_group_start, -1)]
