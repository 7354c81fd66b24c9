SELECT unnest(['earnings_core', 'final_results', 'view_iva_clean_sample',
               'view_referral_defense_cases', 'view_presumptive_risk_cases',
               'view_tax_discrepancy_cases']) AS view_name,
       unnest([(SELECT count(*) FROM earnings_core), count(*), count(*) FILTER (clean),
               count(*) FILTER (referral_case), count(*) FILTER (NOT mandatory),
               count(*) FILTER (alert)]) AS row_count,
       unnest([14, 27, 12, 13, 9, 6]) AS column_count
FROM $scored_month
