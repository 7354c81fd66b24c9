"""Document quality classification using a Bradley-Terry ranking model and a quantile threshold."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnwatch.llm.blocks import map_blocks, sanitize_text
from earnwatch.llm.quality.features import extract_text_features
from earnwatch.scale.joins import lookup

MAX_PAIRS = 20_000
MAX_PER_CLASS = 5_000
CUTOFF = 0.3

# Strengths are quantised to thousandths of a logit. Bounded features limit the number of
# distinct strengths, so the exact histogram stays small regardless of corpus size.
_STEPS_PER_LOGIT = 1000


@dataclass(frozen=True)
class Ranker:
    """Linear Bradley-Terry model. Win probability is the sigmoid of the strength difference."""

    weights: tuple[float, ...]

    def strength(self, text: Column | str) -> Column:
        """Return the full text's strength in thousandths of a logit, or 0 if null or empty."""
        weights = np.array(self.weights) * _STEPS_PER_LOGIT

        def compute_strengths(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.rint((extract_text_features(texts) * weights).sum(axis=1)).astype(
                    np.int64
                )
            )

        return map_blocks(sanitize_text(text), "long", lambda: compute_strengths)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    ranker: Ranker | None = None,
    reject_share: float | None = None,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Add a ``score`` in [0, 1] and a ``predicted`` label that is 1 when ``score >= cutoff``.

    The score is an increasing function of text strength alone, and crosses ``cutoff`` at an exact
    quantile of all document strengths. Texts are scored twice, once for the quantile and once for
    the output, to avoid shuffling them.

    Null text is scored as empty text. Rows with equal scores, such as duplicates, always get the
    same prediction, and ties at the quantile are kept. With no labels, every document is kept; with
    labels from a single class, every document gets that class. Empty input gives empty output.
    Existing ``score`` and ``predicted`` columns are overwritten and all others are preserved.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with ``doc_id`` and ``quality`` (0 or 1). Other values and null ids are
            ignored, and conflicting labels resolve to the minimum.
        ranker: Ranking model. Defaults to one fitted on pairs sampled from the labels.
        reject_share: Rejection quantile. By default, estimated as the fraction of the corpus that
            ranks with the documents labelled 0, since the labels may be a biased sample.
    """
    ranker = ranker or fit_ranker(docs, build_preference_pairs(docs, labels))
    strengths, counts, negative_counts, positive_counts = _build_score_histogram(
        docs, labels, ranker
    )
    if reject_share is None:
        reject_share = _estimate_low_quality_fraction(
            strengths, counts, negative_counts, positive_counts
        )
    margin = ranker.strength("text") - _quantile(strengths, counts, reject_share)
    logit = margin / _STEPS_PER_LOGIT + math.log(cutoff / (1 - cutoff))
    scored_df = docs.withColumn("score", 1 / (1 + F.exp(-logit)))
    return scored_df.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def build_preference_pairs(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = MAX_PER_CLASS,
    opponents: int = 4,
) -> DataFrame:
    """Build deterministic pairs of a ``winner`` labelled 1 and a ``loser`` labelled 0.

    Up to ``max_per_class`` documents are sampled from each class by id hash. Each document in the
    larger class is paired with ``opponents`` documents from the other class.
    """
    matched_labels_df = _clean_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id"
    )

    def sample_ids(quality: int) -> np.ndarray:
        ids_df = matched_labels_df.filter(F.col("quality") == quality).select(
            F.col("doc_id").cast("long")
        )
        sampled_df = ids_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class)
        return np.array([row.doc_id for row in sampled_df.collect()], np.int64)

    positive_ids = sample_ids(1)
    negative_ids = sample_ids(0)
    n_pairs = (
        opponents * max(positive_ids.size, negative_ids.size)
        if positive_ids.size and negative_ids.size
        else 0
    )
    loser_ids = np.random.default_rng(0).permutation(np.resize(negative_ids, n_pairs))
    pairs = pa.table({"winner": np.resize(positive_ids, n_pairs), "loser": loser_ids})
    return docs.sparkSession.createDataFrame(pairs)


def fit_ranker(
    docs: DataFrame,
    pairs: DataFrame,
    max_pairs: int = MAX_PAIRS,
    l2_penalty: float = 1e-6,
) -> Ranker:
    """Fit a ranker to ``(winner, loser)`` id pairs using logistic loss on feature differences.

    Up to ``max_pairs`` distinct pairs are sampled by hash. Pairs with a null or unknown id are
    ignored, and all weights are zero if no pairs remain. If an id has multiple texts, the smallest
    feature vector is used. ``l2_penalty`` is the ridge penalty on the mean loss.
    """
    pair_cols = ("winner", "loser")
    distinct_pairs_df = pairs.select(*pair_cols).dropna().distinct()
    sampled_pairs = (
        distinct_pairs_df.orderBy(F.xxhash64(*pair_cols), *pair_cols)
        .limit(max_pairs)
        .collect()
    )
    features = _collect_features(
        docs, {doc_id for pair in sampled_pairs for doc_id in pair}
    )
    differences = [
        features[a] - features[b]
        for a, b in sampled_pairs
        if a in features and b in features
    ]
    n_features = extract_text_features(pa.array([""])).size
    return Ranker(
        tuple(
            _minimise_loss(
                np.reshape(differences, (-1, n_features)), l2_penalty
            ).tolist()
        )
    )


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_df = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.min("quality").alias("quality"))


def _collect_features(docs: DataFrame, doc_ids: set[int]) -> dict[int, np.ndarray]:
    def extract_feature_vectors(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)))

    ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(doc_ids, pa.int64())})
    )
    features = map_blocks(
        sanitize_text("text"), "array<double>", lambda: extract_feature_vectors
    )
    features_df = (
        docs.join(F.broadcast(ids_df), "doc_id", "left_semi")
        .select("doc_id", features.alias("features"))
        .groupBy("doc_id")
        .agg(F.min("features"))
    )
    return {doc_id: np.array(values) for doc_id, values in features_df.collect()}


def _minimise_loss(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Run Newton's method with backtracking line search. Strict convexity ensures convergence."""
    n_pairs = max(len(differences), 1)
    n_features = differences.shape[1]

    def compute_loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, -differences @ weights).sum() / n_pairs
        return log_loss + l2_penalty * weights @ weights / 2

    weights = np.zeros(n_features)
    while True:
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2_penalty * weights - differences.T @ error_probs / n_pairs
        hessian = (
            (differences.T * error_probs * (1 - error_probs)) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(n_features), gradient)
        if gradient @ step < 1e-12:
            return weights
        while (
            compute_loss(weights - step) > compute_loss(weights) - gradient @ step / 4
        ):
            step /= 2
        weights = weights - step


def _build_score_histogram(
    docs: DataFrame, labels: DataFrame, ranker: Ranker
) -> np.ndarray:
    """Return four rows: sorted strengths, document counts, label 0 counts and label 1 counts."""
    scored_df = docs.select("doc_id", ranker.strength("text").alias("strength"))
    histogram_df = (
        lookup(scored_df, _clean_labels(labels), ["doc_id"], "left")
        .groupBy("strength")
        .agg(
            F.count("*"),
            *(F.count_if(F.col("quality") == quality) for quality in (0, 1)),
        )
    )
    return np.array(sorted(histogram_df.collect()), np.int64).reshape(-1, 4).T


def _estimate_low_quality_fraction(
    strengths: np.ndarray,
    counts: np.ndarray,
    negative_counts: np.ndarray,
    positive_counts: np.ndarray,
) -> float:
    """Return the fraction of documents below the midpoint threshold that best splits the labels."""
    has_labels = negative_counts + positive_counts > 0
    gains = np.append(0, np.cumsum((negative_counts - positive_counts)[has_labels]))
    if not (best_split := gains.argmax()):
        return 0.0
    threshold = np.append(strengths[has_labels], np.inf)[
        best_split - 1 : best_split + 1
    ].mean()
    return counts[strengths < threshold].sum() / counts.sum()


def _quantile(strengths: np.ndarray, counts: np.ndarray, fraction: float) -> float:
    """Return the ``fraction`` quantile as a midpoint between strengths, without splitting ties."""
    if not strengths.size:
        return 0.0
    split_index = np.searchsorted(
        np.cumsum(counts), round(fraction * counts.sum()), side="right"
    )
    padded = np.r_[
        strengths[0] - _STEPS_PER_LOGIT, strengths, strengths[-1] + _STEPS_PER_LOGIT
    ]
    return float(padded[split_index : split_index + 2].mean())
