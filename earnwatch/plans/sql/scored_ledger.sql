-- Every ledger row with the figures that the default policy gives it.
SELECT *,
       coalesce(regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])'), false) AS valid,
       if(valid, try_cast(period || '-01' AS DATE), NULL) AS first_day,
       if(vehicle_category IN ('A', 'B', 'C'), vehicle_category, 'OTHER') AS category_group,
       MAP {'A': 0.52, 'B': 0.68, 'C': 0.97, 'OTHER': 1.00}[category_group] AS factor,
       ifnull(referral_bonuses, 0) = 0 AND ifnull(promotional_incentives, 0) = 0 AS bonus_free,
       gross_monthly_income::DECIMAL(24, 2) - ifnull(tips_amount, 0)
           - ifnull(cash_collections_adjustment, 0) AS wide_base,
       wide_base - ifnull(referral_bonuses, 0) AS base,
       round(base * factor, 2)::DECIMAL(20, 2) AS net,
       round(wide_base * factor, 2)::DECIMAL(20, 2) AS wide_net,
       round(38329.88 * factor, 2)::DECIMAL(20, 2) AS flat_net,
       iva_withheld::DECIMAL(24, 2) * 12.5 AS implied,
       ifnull(net >= 9582.47, false) AS mandatory,
       ifnull(wide_net >= 9582.47, false) AS wide_mandatory,
       ifnull(abs(net - implied) > 0.05 * net, false) AS alert,
       bonus_free AND NOT alert AS clean,
       wide_mandatory AND NOT mandatory AS referral_case,
       if(mandatory, 'MANDATORY_FULL_IMSS', 'INDEPENDENT_RT_ONLY') AS status,
       CASE WHEN clean THEN 'SCENARIO_1_IVA_CLEAN_SAMPLE'
            WHEN mandatory THEN 'STANDARD_THRESHOLD_CLASSIFICATION'
            WHEN wide_mandatory THEN 'SCENARIO_2_REFERRAL_DEFENSE'
            ELSE 'SCENARIO_3_PRESUMPTIVE_RISK' END AS scenario
FROM earnings_core
