SELECT earner_uuid, net_income_defense_position, 9582.47::DECIMAL(18, 2) AS threshold,
       imss_status_defense_position
FROM $final_results
