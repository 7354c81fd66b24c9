SELECT earner_uuid, vehicle_category, base::DECIMAL(20, 2) AS income_excluding_referrals,
       factor::DECIMAL(7, 6) AS vehicle_multiplier, net AS net_income_defense_position
FROM $scored_month
ORDER BY earner_uuid NULLS FIRST
