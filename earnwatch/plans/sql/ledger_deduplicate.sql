SELECT *, count(*) OVER statement AS source_rows
FROM earnings_core AS whole_row
WINDOW statement AS (PARTITION BY earner_uuid, period, service_period_start, service_period_end,
                                  if(earner_uuid IS NULL, whole_row, NULL))
QUALIFY row_number() OVER (
    statement ORDER BY payout_date DESC, gross_monthly_income DESC, service_income DESC,
    tips_amount DESC, referral_bonuses DESC, promotional_incentives DESC,
    cash_collections_adjustment DESC, iva_withheld DESC, isr_withheld DESC, vehicle_category DESC
) = 1
