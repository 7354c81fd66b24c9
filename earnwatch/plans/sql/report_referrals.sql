SELECT earner_uuid, vehicle_category, gross_monthly_income, service_income, tips_amount,
       referral_bonuses, wide_net AS net_income_conservative_position,
       net AS net_income_defense_position,
       'MANDATORY_FULL_IMSS' AS imss_status_conservative_position,
       status AS imss_status_defense_position
FROM $scored_month
WHERE referral_case
ORDER BY vehicle_category NULLS FIRST, referral_bonuses DESC, earner_uuid NULLS FIRST
