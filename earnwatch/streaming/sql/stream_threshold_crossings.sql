WITH income AS (
    SELECT DISTINCT *, strftime(make_timestamp(epoch_us(earned_at)), '%Y-%m') AS period,
           amount::DECIMAL(24, 2)
               * ifnull(MAP {'A': 0.52, 'B': 0.68, 'C': 0.97}[vehicle_category], 1.00) AS value
    FROM payout_entries
    WHERE entry_type IN ('SERVICE', 'PROMOTION')
      AND earner_uuid IS NOT NULL AND earned_at IS NOT NULL AND amount IS NOT NULL
)
SELECT *
FROM (
    SELECT earner_uuid, period, entry_id, earned_at AS crossed_at,
           round(sum(value) OVER (earner_month ORDER BY earned_at, entry_id), 2) AS net_at_crossing,
           round(sum(value) OVER earner_month, 2) AS month_net
    FROM income
    WINDOW earner_month AS (PARTITION BY earner_uuid, period)
)
WHERE net_at_crossing >= 9582.47
QUALIFY row_number() OVER (PARTITION BY earner_uuid, period ORDER BY crossed_at, entry_id) = 1
