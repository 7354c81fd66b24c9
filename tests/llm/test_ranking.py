"""Tests for the quality classifier on held-out labels and edge-case input."""

from __future__ import annotations

import math
import zlib

import pytest
from pyspark.sql import functions as F

from earnwatch.llm import queries
from earnwatch.llm.quality.ranking import (
    classify_quality,
    fit_ranker,
    build_preference_pairs,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
PAIRS_SCHEMA = "winner long, loser long"

# Synthetic data: 30 clean texts followed by 10 deliberately corrupted ones.
TEXTS = [generate_text(40 + n, n) for n in range(30)] + [
    generate_text(40, n).upper().replace(" ", "$$ ") for n in range(10)
]
QUALITY_LABELS = [(n, int(n < 30)) for n in range(0, 40, 2)]


def test_predicts_held_out_labels(spark, sample_dir):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = queries.read_table(spark, sample_dir, "labels").collect()
    for quality in (0, 1):
        rows = [scores[row.doc_id] for row in labels if row.quality == quality]
        correct = [row.predicted == quality for row in rows if row.held_out]
        assert sum(correct) >= 0.95 * len(correct) > 0
    training_labels = queries.read_training_labels(spark, sample_dir).collect()
    assert not any(scores[row.doc_id].held_out for row in training_labels)


def test_strength_difference_matches_preference_log_odds(spark):
    docs_df = documents(spark, ["calm words"] * 4 + ["LOUD!!"])
    pairs_df = table(
        spark,
        [(0, 4), (1, 4), (2, 4), (4, 3), (None, 4), (0, 99), (0, 4)],
        PAIRS_SCHEMA,
    )
    strengths = [
        row[0]
        for row in docs_df.select(
            fit_ranker(docs_df, pairs_df).strength("text")
        ).collect()
    ]
    assert (strengths[0] - strengths[4]) / 1000 == pytest.approx(math.log(3), abs=0.005)


def test_preference_pairs_are_capped_and_reference_existing_documents(spark):
    labels_df = table(
        spark, [*QUALITY_LABELS, (99, 0), (None, 1), (1, None), (3, 7)], LABELS_SCHEMA
    )
    docs_df = documents(spark, TEXTS)
    pairs = build_preference_pairs(
        docs_df, labels_df, max_per_class=6, opponents=2
    ).collect()
    assert len(pairs) == 12
    assert all(
        (winner, 1) in QUALITY_LABELS and (loser, 0) in QUALITY_LABELS
        for winner, loser in pairs
    )


def test_scores_depend_only_on_text_for_edge_case_rows(spark):
    rows = [
        *enumerate([*TEXTS, *EDGE_CASE_TEXTS, generate_text(150_000, 1)]),
        (None, TEXTS[1]),
        (0, TEXTS[0]),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "score", "quality"
    )
    scored = classify_quality(
        docs_df,
        table(spark, [*QUALITY_LABELS, *QUALITY_LABELS, (None, 0)], LABELS_SCHEMA),
    ).collect()
    assert [row.predicted for row in scored[:40]] == [1] * 30 + [0] * 10
    assert all(0 <= row.score <= 1 and row.quality == "theirs" for row in scored)
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {t or "" for _, t in rows}
    )


def test_drops_requested_fraction_and_keeps_ties(spark):
    docs_df = documents(spark, TEXTS)
    labels_df = table(spark, QUALITY_LABELS, LABELS_SCHEMA)
    ranker = fit_ranker(docs_df, build_preference_pairs(docs_df, labels_df))

    def count_retained(df, drop_fraction):
        return (
            classify_quality(df, labels_df, ranker, drop_fraction)
            .filter(F.col("predicted") == 1)
            .count()
        )

    assert [
        count_retained(docs_df, drop_fraction) for drop_fraction in (0, 0.5, 1)
    ] == [40, 20, 0]
    assert count_retained(documents(spark, [TEXTS[0]] * 4), 0.5) == 4


@pytest.mark.parametrize("marks, predicted", [([], 1), ([(0, 1)], 1), ([(0, 0)], 0)])
def test_prediction_is_constant_without_preference_pairs(spark, marks, predicted):
    scored_df = classify_quality(
        documents(spark, TEXTS[28:32]), table(spark, marks, LABELS_SCHEMA)
    )
    assert {row.predicted for row in scored_df.collect()} == {predicted}


def test_quality_scores_on_empty_input(spark, empty_corpus):
    assert queries.quality_scores(spark, empty_corpus).collect() == []
