SELECT policy_id, earner_uuid, period, vehicle_category, gross_monthly_income, service_income,
       tips_amount, referral_bonuses, promotional_incentives, cash_collections_adjustment,
       iva_withheld, isr_withheld,
       its_iva_base::DECIMAL(20, 2) AS iva_reference_base,
       if(its_alert, 'DISCREPANCY_ALERT', 'CONSISTENT') AS iva_consistency_check,
       its_factor AS vehicle_multiplier,
       wide_base::DECIMAL(20, 2) AS income_without_tips,
       base::DECIMAL(20, 2) AS income_excluding_referrals,
       wide_base::DECIMAL(20, 2) AS income_including_referrals,
       its_net AS net_income_defense_position,
       its_wide_net AS net_income_conservative_position,
       its_flat_net AS net_income_presumptive_4_smgv,
       if(its_mandatory, 'MANDATORY_FULL_IMSS', 'INDEPENDENT_RT_ONLY')
           AS imss_status_defense_position,
       if(its_wide_mandatory, 'MANDATORY_FULL_IMSS', 'INDEPENDENT_RT_ONLY')
           AS imss_status_conservative_position,
       if(its_flat_mandatory, 'MANDATORY_FULL_IMSS', 'INDEPENDENT_RT_ONLY')
           AS imss_status_presumptive_4_smgv,
       bonus_free::INTEGER AS is_iva_clean_sample,
       if(its_wide_mandatory > its_mandatory, 'REFERRAL_DEFENSE_CASE', 'NO_REFERRAL_IMPACT')
           AS referral_defense_flag,
       if(its_flat_mandatory > its_mandatory, 'PRESUMPTIVE_OVERCLASSIFICATION_RISK',
          'NO_PRESUMPTIVE_DELTA') AS presumptive_risk_flag,
       CASE WHEN bonus_free AND NOT its_alert THEN 'SCENARIO_1_IVA_CLEAN_SAMPLE'
            WHEN its_wide_mandatory > its_mandatory THEN 'SCENARIO_2_REFERRAL_DEFENSE'
            WHEN its_flat_mandatory > its_mandatory THEN 'SCENARIO_3_PRESUMPTIVE_RISK'
            ELSE 'STANDARD_THRESHOLD_CLASSIFICATION' END AS primary_strategy_scenario
FROM $rows_under_policies AS candidate
WHERE policy_id = (
    SELECT last(policy_id ORDER BY effective_period, policy_id)
    FROM policy_parameters
    WHERE regexp_full_match(effective_period, '[0-9]{4}-(0[1-9]|1[0-2])')
      AND effective_period <= candidate.period
)
