-- Each usable correction once, with its net and status and whether it is the one that stands.
SELECT *,
       round((gross_monthly_income::DECIMAL(24, 2) - ifnull(tips_amount, 0)
              - ifnull(cash_collections_adjustment, 0) - ifnull(referral_bonuses, 0))
             * ifnull(MAP {'A': 0.52, 'B': 0.68, 'C': 0.97}[vehicle_category], 1.00),
             2)::DECIMAL(20, 2) AS net,
       if(net >= 9582.47, 'MANDATORY_FULL_IMSS', 'INDEPENDENT_RT_ONLY') AS status,
       row_number() OVER (PARTITION BY earner_uuid, period
                          ORDER BY issued_at DESC, correction_id DESC) = 1 AS stands
FROM (SELECT DISTINCT * FROM earnings_corrections)
WHERE earner_uuid IS NOT NULL AND period IS NOT NULL AND change_type IN ('UPSERT', 'DELETE')
