SELECT earner_uuid, vehicle_category, gross_monthly_income, service_income, tips_amount,
       referral_bonuses, promotional_incentives, net AS net_income_defense_position,
       round(implied, 2)::DECIMAL(20, 2) AS iva_reference_base,
       'CONSISTENT' AS iva_consistency_check, status AS imss_status_defense_position
FROM $scored_month
WHERE clean
ORDER BY vehicle_category NULLS FIRST, net DESC, earner_uuid NULLS FIRST
