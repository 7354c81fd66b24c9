SELECT earner_uuid, vehicle_category, net AS net_income_defense_position,
       status AS imss_status_defense_position,
       abs(net - 9582.47)::DECIMAL(20, 2) AS distance_to_threshold
FROM $scored_month
ORDER BY 5 NULLS FIRST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
LIMIT 10
