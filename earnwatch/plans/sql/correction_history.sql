SELECT correction_id, earner_uuid, period, (row_number() OVER trail)::INTEGER AS version_no,
       change_type, issued_at AS valid_from, lead(issued_at) OVER trail AS valid_to,
       stands AND change_type = 'UPSERT' AS is_current,
       if(change_type = 'UPSERT', net, NULL) AS net_income
FROM $scored_corrections
WINDOW trail AS (PARTITION BY earner_uuid, period ORDER BY issued_at, correction_id)
