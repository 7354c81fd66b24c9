SELECT scenario AS primary_strategy_scenario, count(*) AS total_earners
FROM $scored_month
GROUP BY ALL
ORDER BY 2 DESC, 1
