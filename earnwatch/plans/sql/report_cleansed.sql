SELECT earner_uuid, gross_monthly_income, tips_amount, cash_collections_adjustment,
       wide_base::DECIMAL(20, 2) AS income_without_tips
FROM $scored_month
ORDER BY earner_uuid NULLS FIRST
