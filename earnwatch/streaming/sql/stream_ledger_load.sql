SELECT file_name, line_no,
       value['earner_uuid'] AS earner_uuid,
       value['period'] AS period,
       value['vehicle_category'] AS vehicle_category,
       value['gross_monthly_income']::DECIMAL(18, 2) AS gross_monthly_income,
       value['service_income']::DECIMAL(18, 2) AS service_income,
       value['tips_amount']::DECIMAL(18, 2) AS tips_amount,
       value['referral_bonuses']::DECIMAL(18, 2) AS referral_bonuses,
       value['promotional_incentives']::DECIMAL(18, 2) AS promotional_incentives,
       value['cash_collections_adjustment']::DECIMAL(18, 2) AS cash_collections_adjustment,
       value['iva_withheld']::DECIMAL(18, 2) AS iva_withheld,
       value['isr_withheld']::DECIMAL(18, 2) AS isr_withheld,
       value['payout_date']::DATE AS payout_date,
       value['service_period_start']::DATE AS service_period_start,
       value['service_period_end']::DATE AS service_period_end
FROM $checked_lines
WHERE reason IS NULL
