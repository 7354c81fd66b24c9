SELECT period, category_group, count(*) AS total_earners,
       count(*) FILTER (NOT mandatory) AS risk_rows,
       sum(net) AS net_total, sum(flat_net) AS presumptive_total,
       sum(greatest(flat_net - net, 0)) AS overstated_total,
       sum(greatest(net - flat_net, 0)) AS understated_total
FROM $scored_ledger
WHERE valid AND net IS NOT NULL
GROUP BY ALL
