SELECT period, tolerance_percent, count(*) AS checked_rows,
       count(*) FILTER (abs(net - implied) * 100 > net * tolerance_percent) AS tax_alerts,
       tax_alerts / checked_rows AS alert_share
FROM (SELECT *, unnest(range(26))::INTEGER AS tolerance_percent FROM $scored_ledger)
WHERE valid AND net IS NOT NULL AND iva_withheld IS NOT NULL
GROUP BY period, tolerance_percent
