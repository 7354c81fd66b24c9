"""End-to-end tests for the corpus pipeline on sample data with injected test documents."""

from __future__ import annotations

import shutil

import corpus_pipeline
from earnwatch.llm.queries import read_table
from tests.llm.support import table, with_conflicting_columns


def test_each_stage_removes_expected_documents(
    spark, sample_dir, sample_texts, tmp_path
):
    high_quality_ids = {
        row.doc_id
        for row in read_table(spark, sample_dir, "labels").collect()
        if row.quality
    }
    longest_text = max((sample_texts[doc_id] for doc_id in high_quality_ids), key=len)
    base_text = " ".join(reversed(longest_text.split()))
    # Synthetic variants of a sample text: corrupted, truncated, and exact and near duplicates.
    injected_texts = {
        -1: base_text.replace(" ", "$$$ "),
        -2: " ".join(base_text.split()[:19]),
        -3: base_text,
        -4: base_text + " the",
        -5: base_text,
    }
    rows = [
        *sample_texts.items(),
        *injected_texts.items(),
        (-5, base_text),
        (-6, None),
        (None, ""),
    ]
    docs_df = table(spark, rows, "doc_id long, text string")
    docs_df = with_conflicting_columns(
        docs_df, "original", "score", "kept", "n_words", "length"
    )
    shutil.copy(f"{sample_dir}/labels.parquet", tmp_path)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    retained_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        previous_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        assert (
            docs_df.columns == previous_df.columns
            and docs_df.exceptAll(previous_df).isEmpty()
        )
        ids = [row.doc_id for row in docs_df.select("doc_id").collect()]
        retained_by_stage.append(
            sorted(doc_id for doc_id in ids if doc_id in injected_texts)
        )
    assert retained_by_stage == [[-5, -5, -4, -3, -2], [-5, -5, -4, -3], [-5]]
    assert not {None, -6} & set(ids) and len(high_quality_ids & set(ids)) > 0.85 * len(
        high_quality_ids
    )

    plan_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(
        row.doc_id for row in plan_df.filter("piece = 0").collect()
    ) == sorted(ids)


def test_empty_corpus_returns_empty_packing_plan(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
