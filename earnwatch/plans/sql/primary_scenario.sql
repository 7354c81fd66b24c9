SELECT earner_uuid, is_iva_clean_sample, iva_consistency_check, referral_defense_flag,
       presumptive_risk_flag, primary_strategy_scenario
FROM $final_results
