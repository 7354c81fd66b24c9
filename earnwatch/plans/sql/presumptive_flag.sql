SELECT earner_uuid, imss_status_defense_position, imss_status_presumptive_4_smgv,
       presumptive_risk_flag
FROM $final_results
