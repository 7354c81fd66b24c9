SELECT *, earners / sum(earners) OVER (PARTITION BY period, from_status) AS share
FROM (
    SELECT period,
           CASE previous_net >= 9582.47 WHEN true THEN 'MANDATORY_FULL_IMSS'
                WHEN false THEN 'INDEPENDENT_RT_ONLY' ELSE 'ABSENT' END AS from_status,
           CASE net >= 9582.47 WHEN true THEN 'MANDATORY_FULL_IMSS'
                WHEN false THEN 'INDEPENDENT_RT_ONLY' ELSE 'ABSENT' END AS to_status,
           count(*) AS earners
    FROM $month_steps
    GROUP BY ALL
)
