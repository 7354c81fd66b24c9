SELECT earner_uuid, referral_bonuses, promotional_incentives, is_iva_clean_sample
FROM $final_results
