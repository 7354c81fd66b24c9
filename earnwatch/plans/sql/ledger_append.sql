SELECT period, count(*) AS row_count, count(*) FILTER (delivered) AS appended_rows,
       ifnull(sum(gross_monthly_income), 0) AS gross_total,
       ifnull(sum(iva_withheld), 0) AS iva_total
FROM (SELECT *, false AS delivered FROM earnings_core UNION ALL SELECT *, true FROM $ledger_load)
GROUP BY period
