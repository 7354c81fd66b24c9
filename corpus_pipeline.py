"""Training corpus pipeline: two quality filters, near-deduplication, then sequence packing."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwatch.llm.dedup.simhash import drop_near_duplicates
from earnwatch.llm.quality.ranking import classify_quality
from earnwatch.llm.quality.repetition import judge_repetition
from earnwatch.llm.queries import build_packing_plan, read_table, read_training_labels
from earnwatch.scale.snapshots import snapshot


def keep_well_ranked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by a quality classifier trained on the labels in ``sf_dir``."""
    classify = partial(classify_quality, labels=read_training_labels(spark, sf_dir))
    return _apply_filter_stage(docs, classify, F.col("predicted") == 1)


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the minimum length and repetition checks."""
    return _apply_filter_stage(docs, judge_repetition, F.col("kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a plan that assigns each document chunk a position in a 2048-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_well_ranked),
    ("quality_rules", keep_unrepetitive),
    ("simhash_near_dedup", keep_one_of_each),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in shared storage, so losing an executor never
    recomputes an earlier stage. Each checkpoint is deleted once the next one is written.

    Null and empty texts fail the quality rules, duplicate rows are dropped, and an empty table
    produces an empty plan. The filters preserve all input columns, regardless of their names.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        checkpoint = checkpoint.advance(result) if checkpoint else snapshot(result)
        docs = checkpoint.frame
    return docs


def _apply_filter_stage(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Score and filter documents, temporarily renaming extra columns to avoid name collisions."""
    temp_names = [
        name if name in ("doc_id", "text") else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return (
        score_fn(docs.toDF(*temp_names))
        .filter(condition)
        .select(*temp_names)
        .toDF(*docs.columns)
    )
