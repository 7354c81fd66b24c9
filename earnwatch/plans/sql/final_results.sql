SELECT earner_uuid, period, vehicle_category, gross_monthly_income, service_income, tips_amount,
       referral_bonuses, promotional_incentives, cash_collections_adjustment, iva_withheld,
       isr_withheld,
       round(implied, 2)::DECIMAL(20, 2) AS iva_reference_base,
       if(alert, 'DISCREPANCY_ALERT', 'CONSISTENT') AS iva_consistency_check,
       factor::DECIMAL(7, 6) AS vehicle_multiplier,
       wide_base::DECIMAL(20, 2) AS income_without_tips,
       base::DECIMAL(20, 2) AS income_excluding_referrals,
       wide_base::DECIMAL(20, 2) AS income_including_referrals,
       net AS net_income_defense_position,
       wide_net AS net_income_conservative_position,
       flat_net AS net_income_presumptive_4_smgv,
       status AS imss_status_defense_position,
       if(wide_mandatory, 'MANDATORY_FULL_IMSS', 'INDEPENDENT_RT_ONLY')
           AS imss_status_conservative_position,
       'MANDATORY_FULL_IMSS' AS imss_status_presumptive_4_smgv,
       bonus_free::INTEGER AS is_iva_clean_sample,
       if(referral_case, 'REFERRAL_DEFENSE_CASE', 'NO_REFERRAL_IMPACT') AS referral_defense_flag,
       if(mandatory, 'NO_PRESUMPTIVE_DELTA', 'PRESUMPTIVE_OVERCLASSIFICATION_RISK')
           AS presumptive_risk_flag,
       scenario AS primary_strategy_scenario
FROM $scored_month
