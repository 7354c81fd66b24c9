SELECT earner_uuid, vehicle_category, gross_monthly_income, net AS net_income_defense_position,
       flat_net AS net_income_presumptive_4_smgv, status AS imss_status_defense_position,
       'MANDATORY_FULL_IMSS' AS imss_status_presumptive_4_smgv
FROM $scored_month
WHERE NOT mandatory
ORDER BY vehicle_category NULLS FIRST, flat_net DESC, earner_uuid NULLS FIRST
