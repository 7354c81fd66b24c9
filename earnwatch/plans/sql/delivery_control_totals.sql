SELECT file_name, count(line_no) FILTER (reason IS NULL) AS accepted_rows,
       count(*) FILTER (reason = 'BAD_HEADER') AS bad_header_lines,
       count(*) FILTER (reason = 'MALFORMED_LINE') AS malformed_lines,
       count(*) FILTER (reason = 'BAD_AMOUNT') AS bad_amount_lines,
       count(*) FILTER (reason = 'BAD_DATE') AS bad_date_lines,
       ifnull(sum(gross_monthly_income), 0) AS gross_total,
       ifnull(sum(iva_withheld), 0) AS iva_total
FROM (SELECT DISTINCT file_name FROM earnings_csv_lines)
LEFT JOIN $checked_lines USING (file_name)
LEFT JOIN $stream_ledger_load USING (file_name, line_no)
GROUP BY file_name
