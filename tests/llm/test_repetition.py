"""Tests for the repetition rules against a pure-Python reference implementation."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from earnwatch.llm import queries
from earnwatch.llm.quality.repetition import RepetitionRules, judge_repetition
from earnwatch.llm.quality.suffix_array import find_maximal_repeats, build_suffix_array
from tests.llm.support import (
    HYPOTHESIS_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 2), max_size=24), st.integers(1, 4))
def test_maximal_repeats_and_suffix_array_match_brute_force(symbols, min_length):
    spans = [(a, b) for b in range(len(symbols) + 1) for a in range(b - min_length + 1)]
    ngram_counts = Counter(tuple(symbols[a:b]) for a, b in spans)
    repeats = {(a, b) for a, b in spans if ngram_counts[tuple(symbols[a:b])] > 1}
    expected = sorted(
        (a, b) for a, b in repeats if not {(a - 1, b), (a, b + 1)} & repeats
    )
    assert (
        list(zip(*find_maximal_repeats(np.array(symbols, np.int64), min_length)))
        == expected
    )
    with_sentinel = [*symbols, -1]
    expected_order = sorted(
        range(len(with_sentinel)), key=lambda start: with_sentinel[start:]
    )
    assert build_suffix_array(np.array(with_sentinel)).tolist() == expected_order


def test_counts_match_reference_on_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(150_000, 1) + " " + generate_text(9, 1),
        "x y " * 100_000,
    ]
    result_df = judge_repetition(documents(spark, texts))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert result_df.select(*metric_cols).collect() == [
        reference_counts(text) for text in texts
    ]
    assert result_df.filter("kept").select("doc_id").collect() == [
        (len(EDGE_CASE_TEXTS),)
    ]


def test_thresholds_apply_independently_and_accept_boundary_values(spark):
    def repeat_with_gap(passage: str, gap_words: int) -> str:
        return f"{passage} {generate_text(gap_words, 9)} {passage}"

    texts = [
        generate_text(19, 1),
        generate_text(20, 1),
        repeat_with_gap(" ".join("abcdefghijklmno"), 69),
        repeat_with_gap(" ".join("abcdefghijklmno"), 70),
        repeat_with_gap(generate_text(201, 2), 5000),
        repeat_with_gap(generate_text(200, 2), 5000),
        repeat_with_gap(" ".join(letter * 30 for letter in "abcdefgh"), 100),
    ]
    rows = judge_repetition(documents(spark, texts)).collect()
    assert [row.base_failed for row in rows] == [
        True,
        False,
        True,
        False,
        False,
        False,
        False,
    ]
    assert [row.kept for row in rows] == [False, True, False, True, False, True, False]
    assert (
        rows[5].repeat_spans == [(0, 200), (5200, 5400)]
        and rows[5].longest_repeat == 200
    )


def test_repeats_do_not_cross_document_boundaries(spark):
    docs_df = documents(spark, ["a b a b", "a b a b", "a b c", "a b c"]).coalesce(1)
    rows = judge_repetition(docs_df, RepetitionRules(repeat_length=2)).collect()
    assert [row.repeat_spans for row in rows] == [[(0, 4)], [(0, 4)], [], []]


def test_other_columns_pass_through(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["a b"]), "_record", "kept", "N_WORDS", "a.b"
    )
    row = judge_repetition(docs_df).first()
    assert (row["_record"], row["a.b"], row.kept, row.n_words) == (
        "theirs",
        "theirs",
        False,
        2,
    )


def test_repetition_rules_on_sample_and_empty_input(
    spark, sample_dir, sample_texts, empty_corpus
):
    actual = {
        row.doc_id: row[1:7]
        for row in queries.repetition_rules(spark, sample_dir).collect()
    }
    assert actual == {
        doc_id: reference_counts(text) for doc_id, text in sample_texts.items()
    }
    assert queries.repetition_rules(spark, empty_corpus).collect() == []
