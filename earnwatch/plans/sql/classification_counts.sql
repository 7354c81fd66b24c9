SELECT status AS imss_status_defense_position, count(*) AS total_earners
FROM $scored_month
GROUP BY ALL
