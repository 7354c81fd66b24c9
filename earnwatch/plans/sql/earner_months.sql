-- Each earner's highest net per calendar month.
SELECT earner_uuid, period, first_day, max(net) AS net
FROM $scored_ledger
WHERE valid AND earner_uuid IS NOT NULL AND net IS NOT NULL
GROUP BY ALL
