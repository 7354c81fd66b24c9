SELECT earner_uuid, strftime(first_day, '%Y-%m') AS period,
       last(vehicle_category ORDER BY earned_at, entry_id)
           FILTER (vehicle_category IS NOT NULL) AS vehicle_category,
       sum(amount) AS gross_monthly_income,
       sum(if(entry_type = 'SERVICE', amount, 0)) AS service_income,
       sum(if(entry_type = 'TIP', amount, 0)) AS tips_amount,
       sum(if(entry_type = 'REFERRAL', amount, 0)) AS referral_bonuses,
       sum(if(entry_type = 'PROMOTION', amount, 0)) AS promotional_incentives,
       sum(if(entry_type = 'CASH', amount, 0)) AS cash_collections_adjustment,
       ifnull(sum(iva_withheld), 0) AS iva_withheld,
       ifnull(sum(isr_withheld), 0) AS isr_withheld,
       last_day(first_day) AS payout_date,
       first_day AS service_period_start,
       last_day(first_day) AS service_period_end
FROM (
    SELECT DISTINCT *, date_trunc('month', make_timestamp(epoch_us(earned_at)))::DATE AS first_day
    FROM payout_entries
)
WHERE earner_uuid IS NOT NULL AND earned_at IS NOT NULL AND amount IS NOT NULL
  AND entry_type IN ('SERVICE', 'TIP', 'REFERRAL', 'PROMOTION', 'CASH')
GROUP BY earner_uuid, first_day
