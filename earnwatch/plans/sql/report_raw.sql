SELECT * EXCLUDE (period, isr_withheld, payout_date, service_period_start, service_period_end)
FROM earnings_core
ORDER BY earner_uuid NULLS FIRST
