SELECT period, category_group, status AS imss_status_defense_position,
       (row_number() OVER (PARTITION BY period, category_group, status
                           ORDER BY abs(net - 9582.47), earner_uuid NULLS FIRST))::INTEGER AS place,
       earner_uuid, net AS net_income_defense_position,
       abs(net - 9582.47)::DECIMAL(20, 2) AS distance_to_threshold
FROM $scored_ledger
WHERE valid AND net IS NOT NULL
QUALIFY place <= 10
