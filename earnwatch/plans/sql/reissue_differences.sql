WITH delivered AS MATERIALIZED $ledger_load,
stored AS $month_by_earner,
reissued AS (WITH earnings_core AS (SELECT * FROM delivered) SELECT * FROM $month_by_earner)
SELECT coalesce(stored.earner_uuid, reissued.earner_uuid) AS earner_uuid,
       ifnull(len(stored.statements), 0) AS rows_before,
       ifnull(len(reissued.statements), 0) AS rows_after,
       stored.net AS net_before, reissued.net AS net_after,
       ifnull(stored.status, 'ABSENT') AS status_before,
       ifnull(reissued.status, 'ABSENT') AS status_after,
       CASE WHEN rows_before = 0 THEN 'ADDED' WHEN rows_after = 0 THEN 'DROPPED' ELSE 'CHANGED' END
           AS change
FROM stored FULL JOIN reissued ON stored.earner_uuid IS NOT DISTINCT FROM reissued.earner_uuid
WHERE stored.statements IS DISTINCT FROM reissued.statements
