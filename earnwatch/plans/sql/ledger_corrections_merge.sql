WITH standing AS (SELECT * FROM $scored_corrections WHERE stands)
SELECT * FROM earnings_core ANTI JOIN standing USING (earner_uuid, period)
UNION ALL BY NAME
SELECT * EXCLUDE (correction_id, change_type, issued_at, received_at, note, net, status, stands)
FROM standing WHERE change_type = 'UPSERT'
