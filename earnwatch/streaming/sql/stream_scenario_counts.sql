SELECT period, scenario AS primary_strategy_scenario, count(*) AS total_earners,
       count(*) FILTER (mandatory) AS mandatory_rows, ifnull(sum(net), 0) AS net_total
FROM $scored_ledger
WHERE valid
GROUP BY ALL
