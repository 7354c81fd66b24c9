SELECT earner_uuid, 38329.88::DECIMAL(26, 8) AS presumptive_base, vehicle_multiplier,
       net_income_presumptive_4_smgv
FROM $final_results
