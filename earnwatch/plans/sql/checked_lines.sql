-- Every non-empty line that is not a good header, with its values by name or a reason.
WITH bodies AS (
    SELECT *,
           regexp_replace(if(line_no = 1, regexp_replace(line_text, '\A\x{FEFF}', ''), line_text),
                          '\r\z', '') AS body
    FROM earnings_csv_lines
),
records AS (
    SELECT *, if(regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),)+'),
                 list_transform(regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                                lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)),
                 NULL) AS cells
    FROM bodies WHERE body <> ''
),
headers AS (
    SELECT file_name, cells AS names
    FROM records
    WHERE line_no = 1 AND len(cells) = list_unique(cells)
      AND list_has_all(['earner_uuid', 'period', 'vehicle_category', 'gross_monthly_income',
                        'service_income', 'tips_amount', 'referral_bonuses',
                        'promotional_incentives', 'cash_collections_adjustment', 'iva_withheld',
                        'isr_withheld', 'payout_date', 'service_period_start',
                        'service_period_end'], cells)
),
cells AS (
    SELECT file_name, line_no, unnest(names) AS name, unnest(cells) AS cell
    FROM records JOIN headers USING (file_name)
    WHERE line_no <> 1 AND len(names) = len(cells)
),
valued AS (
    SELECT file_name, line_no, map(list(name), list(cell)) AS value,
           bool_or(is_amount AND NOT (regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')
                                      AND try_cast(cell AS DECIMAL(18, 2)) IS NOT NULL))
               AS bad_amount,
           bool_or(is_date AND NOT (regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                    AND ifnull(year(try_cast(cell AS DATE)), 0) > 0)) AS bad_date
    FROM (
        SELECT *, name IN ('payout_date', 'service_period_start', 'service_period_end') AS is_date,
               NOT is_date AND name NOT IN ('earner_uuid', 'period', 'vehicle_category')
                   AS is_amount
        FROM cells
    )
    WHERE cell NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null')
    GROUP BY ALL
)
SELECT file_name, line_no, line_text, value,
       CASE WHEN names IS NULL THEN 'BAD_HEADER'
            WHEN len(cells) IS DISTINCT FROM len(names) THEN 'MALFORMED_LINE'
            WHEN bad_amount THEN 'BAD_AMOUNT'
            WHEN bad_date THEN 'BAD_DATE' END AS reason
FROM records LEFT JOIN headers USING (file_name) LEFT JOIN valued USING (file_name, line_no)
WHERE names IS NULL OR line_no <> 1
