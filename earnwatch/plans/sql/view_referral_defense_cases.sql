SELECT earner_uuid, period, vehicle_category, gross_monthly_income, tips_amount, referral_bonuses,
       wide_base::DECIMAL(20, 2) AS income_including_referrals,
       base::DECIMAL(20, 2) AS income_excluding_referrals,
       wide_net AS net_income_conservative_position,
       net AS net_income_defense_position,
       'MANDATORY_FULL_IMSS' AS imss_status_conservative_position,
       status AS imss_status_defense_position,
       'REFERRAL_DEFENSE_CASE' AS referral_defense_flag
FROM $scored_month
WHERE referral_case
