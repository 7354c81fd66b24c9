SELECT period, category_group, count(*) AS checked_rows, count(*) FILTER (alert) AS tax_alerts,
       sum(if(alert, greatest(round(net * 0.08, 2) - iva_withheld, 0), 0)) AS under_withheld,
       sum(if(alert, greatest(iva_withheld - round(net * 0.08, 2), 0), 0)) AS over_withheld
FROM $scored_ledger
WHERE valid AND net IS NOT NULL AND iva_withheld IS NOT NULL
GROUP BY ALL
