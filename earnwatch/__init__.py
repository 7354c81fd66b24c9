"""Classify and audit the monthly earnings of platform workers with Spark."""

from earnwatch.operators.classification import classify, final_results
from earnwatch.policy import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy", "classify", "final_results"]
