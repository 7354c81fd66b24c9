SELECT period, valid AS valid_period, count(*) AS row_count,
       count(*) FILTER (ifnull(earner_uuid, '') = '') AS missing_earners,
       count(*) FILTER (category_group = 'OTHER') AS unknown_categories,
       count(*) - count(gross_monthly_income) AS null_gross,
       count(*) - count(iva_withheld) AS null_iva,
       count(*) FILTER (least(gross_monthly_income, service_income, tips_amount, referral_bonuses,
                              promotional_incentives, cash_collections_adjustment, iva_withheld,
                              isr_withheld) < 0) AS negative_amounts,
       count(*) FILTER (base - ifnull(service_income, 0) <> ifnull(promotional_incentives, 0))
           AS gross_mismatches,
       count(*) FILTER ((service_period_start <= service_period_end
                         AND (NOT valid OR service_period_start >= first_day
                              AND service_period_end <= last_day(first_day))) IS NOT TRUE)
           AS bad_service_dates,
       count(*) - count(DISTINCT whole_row) AS surplus_copies,
       count(DISTINCT earner_uuid) FILTER (namesakes > 1) AS repeated_earners
FROM (
    SELECT *, count(*) OVER (PARTITION BY period, earner_uuid) AS namesakes FROM $scored_ledger
) AS whole_row
GROUP BY ALL
