SELECT earner_uuid, net_income_presumptive_4_smgv, 9582.47::DECIMAL(18, 2) AS threshold,
       imss_status_presumptive_4_smgv
FROM $final_results
