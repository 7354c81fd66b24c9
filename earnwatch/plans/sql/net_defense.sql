SELECT earner_uuid, income_excluding_referrals, vehicle_multiplier, net_income_defense_position
FROM $final_results
