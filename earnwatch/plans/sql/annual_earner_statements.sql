SELECT earner_uuid, period[:4]::INTEGER AS tax_year,
       count(DISTINCT period)::INTEGER AS active_months,
       (count(DISTINCT period) FILTER (mandatory))::INTEGER AS mandatory_months,
       ifnull(sum(gross_monthly_income), 0) AS gross_total, ifnull(sum(net), 0) AS net_total,
       ifnull(sum(iva_withheld), 0) AS iva_total, ifnull(sum(isr_withheld), 0) AS isr_total
FROM (SELECT DISTINCT * FROM $scored_ledger)
WHERE valid AND earner_uuid IS NOT NULL
GROUP BY ALL
