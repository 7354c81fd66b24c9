"""Labels used in published results. Downstream consumers depend on these exact values."""

# Social-security (IMSS) status: full coverage, or occupational-risk insurance only.
MANDATORY = "MANDATORY_FULL_IMSS"
INDEPENDENT = "INDEPENDENT_RT_ONLY"
ABSENT = "ABSENT"

# Outcome of the VAT reconciliation.
ALERT = "DISCREPANCY_ALERT"
CONSISTENT = "CONSISTENT"

# Whether another position would make an independent earner mandatory.
REFERRAL_CASE = "REFERRAL_DEFENSE_CASE"
NO_REFERRAL_IMPACT = "NO_REFERRAL_IMPACT"
PRESUMPTIVE_RISK = "PRESUMPTIVE_OVERCLASSIFICATION_RISK"
NO_PRESUMPTIVE_DELTA = "NO_PRESUMPTIVE_DELTA"

# Strategy scenarios, in order of precedence.
SCENARIO_CLEAN = "SCENARIO_1_IVA_CLEAN_SAMPLE"
SCENARIO_REFERRAL = "SCENARIO_2_REFERRAL_DEFENSE"
SCENARIO_PRESUMPTIVE = "SCENARIO_3_PRESUMPTIVE_RISK"
SCENARIO_STANDARD = "STANDARD_THRESHOLD_CLASSIFICATION"

# Summary rows: categories not listed in the policy, and subtotals.
OTHER = "OTHER"
ALL = "ALL"
