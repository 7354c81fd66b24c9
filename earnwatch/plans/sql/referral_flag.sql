SELECT earner_uuid, imss_status_defense_position, imss_status_conservative_position,
       referral_defense_flag
FROM $final_results
