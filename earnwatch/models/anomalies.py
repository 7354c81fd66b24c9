"""Rank ledger statements by anomaly score.

Each statement is described by eight binned features, such as its tip share or VAT rate. The model
is a Chow-Liu tree: each feature is conditioned on a parent chosen by mutual information, so a
value is anomalous if it is rare among otherwise similar statements. Training needs only pairwise
bin counts, whose size is independent of the ledger's.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnwatch import columns as c
from earnwatch.functions import rules
from earnwatch.functions.money import or_zero
from earnwatch.policy import Policy
from earnwatch.scale.joins import lookup

# Bins 0 to 2 hold null, negative and zero values. The rest cover a feature's positive range.
_BINS = 20
_FIRST_POSITIVE_BIN = 3
# Pseudocount, in statements, that smooths each conditional distribution toward the marginal.
_SMOOTHING = 5.0


@dataclass(frozen=True)
class StatementModel:
    """Each feature's parent and surprisal table (in bits, indexed by parent and feature bin)."""

    parents: dict[str, str]
    surprise: dict[str, np.ndarray]

    @classmethod
    def fit(cls, ledger: DataFrame, policy: Policy) -> StatementModel:
        """Fit the model on the full ledger in a single scan."""
        bins = _bin_features(policy)
        counts = _count_bin_pairs(
            ledger.select(*(b.alias(name) for name, b in bins.items()))
        )
        root, *others = bins
        marginal = _smoothed_distribution(counts[root, others[0]].sum(axis=1))
        parents = {root: root}
        surprisal = {root: np.tile(-np.log2(marginal), (_BINS, 1))}
        while len(parents) < len(bins):
            candidates = (
                (a, b) for a, b in counts if a in parents and b not in parents
            )
            parent, feature = max(
                candidates, key=lambda pair: _mutual_information(counts[pair])
            )
            joint = counts[parent, feature]
            smoothed = joint + _SMOOTHING * _smoothed_distribution(joint.sum(axis=0))
            parents[feature] = parent
            surprisal[feature] = -np.log2(
                smoothed / smoothed.sum(axis=1, keepdims=True)
            )
        return cls(parents, surprisal)

    def score(self, ledger: DataFrame, policy: Policy) -> DataFrame:
        """Add ``anomaly_score`` in bits, and the top contributing feature as ``main_reason``."""

        def surprisal(name: str) -> Column:
            table_json = json.dumps(self.surprise[name].ravel().tolist())
            table = F.from_json(F.lit(table_json), "array<double>")
            return F.get(
                table, F.col(f"{self.parents[name]}_bin") * _BINS + F.col(f"{name}_bin")
            )

        scores = {feature: F.col(f"{feature}_bits") for feature in self.parents}
        max_score = F.greatest(*scores.values())
        return (
            ledger.withColumns(
                {f"{name}_bin": b for name, b in _bin_features(policy).items()}
            )
            .withColumns(
                {f"{feature}_bits": surprisal(feature) for feature in self.parents}
            )
            .select(
                *ledger.columns,
                (F.rint(reduce(add, scores.values()) * 100) / 100).alias(
                    "anomaly_score"
                ),
                rules.first_match((s == max_score, f) for f, s in scores.items()).alias(
                    "main_reason"
                ),
            )
        )


def rank_anomalies(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Return each statement with its score, main reason and ``review_rank`` (1 = most anomalous).

    Scores are rounded to two decimals, so ranks come from a small table of score counts, avoiding
    a global sort of the ledger. Tied scores share a rank.
    """
    scored = StatementModel.fit(ledger, policy).score(ledger, policy)
    row_count = F.col("rows")
    cumulative_count = F.sum(row_count).over(Window.orderBy(F.desc("anomaly_score")))
    ranks = (
        scored.groupBy("anomaly_score")
        .agg(F.count("*").alias("rows"))
        .select(
            "anomaly_score", (cumulative_count - row_count + 1).alias("review_rank")
        )
    )
    return lookup(scored, ranks, ["anomaly_score"], "left").select(
        *c.STRING_COLUMNS,
        *c.AMOUNT_COLUMNS,
        "anomaly_score",
        "main_reason",
        "review_rank",
    )


def _bin_features(policy: Policy) -> dict[str, Column]:
    gross = F.col(c.GROSS).cast("double")
    net = rules.defense_net(policy).cast("double")
    unexplained = F.col(c.GROSS) - reduce(add, map(or_zero, c.COMPONENT_COLUMNS))

    def bin_share(component: Column) -> Column:
        return _log_bin(
            F.try_divide(component.cast("double"), F.abs(gross)), 0.004, 1.0
        )

    def bin_tax_rate(tax: str) -> Column:
        return _log_bin(F.try_divide(F.col(tax).cast("double"), net), 0.02, 0.3)

    return {
        "gross_level": _log_bin(gross / float(policy.threshold), 0.02, 50.0),
        "tips_share": bin_share(or_zero(c.TIPS)),
        "referral_share": bin_share(or_zero(c.REFERRALS)),
        "promotion_share": bin_share(or_zero(c.PROMOTIONS)),
        "cash_share": bin_share(or_zero(c.CASH)),
        "unexplained_share": bin_share(unexplained),
        "iva_rate": bin_tax_rate(c.IVA),
        "isr_rate": bin_tax_rate(c.ISR),
    }


def _log_bin(value: Column, low: float, high: float) -> Column:
    """Assign log-spaced bins from ``low`` to ``high``, plus underflow and overflow bins."""
    inner_bins = _BINS - _FIRST_POSITIVE_BIN - 2
    offset = F.floor(F.log(value / low) * (inner_bins / float(np.log(high / low))))
    bin_index = (
        _FIRST_POSITIVE_BIN
        + 1
        + F.greatest(F.lit(-1), F.least(offset, F.lit(inner_bins)))
    )
    cases = [(value > 0, bin_index.cast("int")), (value == 0, 2), (value < 0, 1)]
    return rules.first_match(cases, otherwise=0)


def _count_bin_pairs(binned: DataFrame) -> dict[tuple[str, str], np.ndarray]:
    """Build a contingency table of bin counts for each ordered pair of features."""
    pairs = list(combinations(binned.columns, 2))
    cells = F.array(*(F.col(a) * _BINS + F.col(b) for a, b in pairs))
    cell_counts = (
        binned.groupBy(*binned.columns)
        .agg(F.count("*").alias("rows"))
        .select(F.posexplode(cells).alias("pair", "cell"), "rows")
        .groupBy("pair", "cell")
        .agg(F.sum("rows"))
    )
    tables = np.zeros((len(pairs), _BINS * _BINS))
    for pair, cell, row_count in cell_counts.collect():
        tables[pair, cell] = row_count
    counts = dict(zip(pairs, tables.reshape(-1, _BINS, _BINS)))
    return counts | {(b, a): joint.T for (a, b), joint in counts.items()}


def _smoothed_distribution(counts: np.ndarray) -> np.ndarray:
    return (counts + 0.5) / (counts + 0.5).sum()


def _mutual_information(joint: np.ndarray) -> float:
    p_joint = joint / max(joint.sum(), 1)
    p_independent = np.outer(p_joint.sum(axis=1), p_joint.sum(axis=0))
    nonzero = p_joint > 0
    return float(
        np.sum(p_joint[nonzero] * np.log2(p_joint[nonzero] / p_independent[nonzero]))
    )
