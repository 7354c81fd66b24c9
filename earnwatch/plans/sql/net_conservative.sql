SELECT earner_uuid, income_including_referrals, vehicle_multiplier, net_income_conservative_position
FROM $final_results
