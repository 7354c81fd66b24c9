SELECT ifnull(scenario, 'ALL') AS primary_strategy_scenario,
       ifnull(scored.category_group, 'ALL') AS category_group,
       count(*) AS total_earners, count(*) FILTER (mandatory) AS mandatory_rows,
       ifnull(sum(gross_monthly_income), 0) AS gross_total, ifnull(sum(net), 0) AS net_total,
       ifnull(sum(iva_withheld), 0) AS iva_total
FROM $scored_month AS scored
GROUP BY CUBE (scenario, scored.category_group)
HAVING count(*) > 0
