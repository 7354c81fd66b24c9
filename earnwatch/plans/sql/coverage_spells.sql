WITH covered AS (
    SELECT *, lag(first_day) OVER (PARTITION BY earner_uuid ORDER BY period) + INTERVAL 1 MONTH
                  IS DISTINCT FROM first_day AS opens
    FROM $earner_months WHERE net >= 9582.47
)
SELECT earner_uuid, first_period, max(period) AS last_period, count(*)::INTEGER AS covered_months,
       sum(net) AS net_total
FROM (
    SELECT *, max(period) FILTER (opens) OVER (PARTITION BY earner_uuid ORDER BY period)
                  AS first_period
    FROM covered
)
GROUP BY ALL
