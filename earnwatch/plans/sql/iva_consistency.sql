SELECT earner_uuid, net_income_defense_position, iva_withheld,
       0.08::DECIMAL(7, 6) AS iva_reference_rate, 0.05::DECIMAL(7, 6) AS tax_discrepancy_tolerance,
       iva_consistency_check
FROM $final_results
