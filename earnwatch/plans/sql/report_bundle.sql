SELECT unnest(['raw', 'cleansed', 'vehicle', 'classification', 'mapping', 'iva', 'referrals',
               'presumptive', 'tax_alerts', 'edge_cases']) AS report,
       unnest([(SELECT count(*) FROM earnings_core), count(*), count(*), count(DISTINCT status),
               count(DISTINCT scenario), count(*) FILTER (clean), count(*) FILTER (referral_case),
               count(*) FILTER (NOT mandatory), count(*) FILTER (alert),
               least(count(*), 10)]) AS row_count,
       unnest([NULL, NULL, NULL, NULL, NULL, 'scenario_1_iva_clean_sample',
               'scenario_2_referral_defense', 'scenario_3_presumptive_risk',
               'tax_discrepancy_alerts', 'threshold_edge_cases']) AS export_name
FROM $scored_month
