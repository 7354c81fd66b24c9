SELECT earner_uuid, vehicle_category, net AS net_income_defense_position,
       round(implied, 2)::DECIMAL(20, 2) AS iva_reference_base,
       'DISCREPANCY_ALERT' AS iva_consistency_check
FROM $scored_month
WHERE alert
ORDER BY earner_uuid NULLS FIRST
