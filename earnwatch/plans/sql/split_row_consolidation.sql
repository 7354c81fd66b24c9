SELECT earner_uuid, period, count(*) AS statements, max(net) AS highest_net,
       sum(net) AS combined_net, sum(net) >= 9582.47 AND max(net) < 9582.47 AS hidden_mandatory
FROM (SELECT DISTINCT * FROM $scored_ledger)
WHERE valid AND earner_uuid IS NOT NULL AND net IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
