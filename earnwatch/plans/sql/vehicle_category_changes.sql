WITH kept AS (
    SELECT * FROM $scored_ledger
    WHERE valid AND earner_uuid IS NOT NULL AND net IS NOT NULL AND category_group <> 'OTHER'
    QUALIFY row_number() OVER (PARTITION BY earner_uuid, period
                               ORDER BY base DESC, vehicle_category) = 1
)
SELECT earner_uuid, period, vehicle_category, lag(period) OVER timeline AS previous_period,
       lag(vehicle_category) OVER timeline AS previous_category, net AS net_income,
       round(base * lag(factor) OVER timeline, 2)::DECIMAL(20, 2) AS net_at_previous_category,
       mandatory <> (net_at_previous_category >= 9582.47) AS status_changed
FROM kept
WINDOW timeline AS (PARTITION BY earner_uuid ORDER BY period)
QUALIFY vehicle_category <> previous_category
