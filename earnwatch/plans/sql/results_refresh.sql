SELECT earner_uuid, period, correction_id, ifnull(row_count, 0) AS rows_before, net_before,
       CASE WHEN row_count IS NULL THEN 'ABSENT'
            WHEN net_before >= 9582.47 THEN 'MANDATORY_FULL_IMSS'
            ELSE 'INDEPENDENT_RT_ONLY' END AS status_before,
       if(change_type = 'UPSERT', net, NULL) AS net_after,
       if(change_type = 'UPSERT', status, 'ABSENT') AS status_after,
       status_before <> status_after AS status_changed
FROM $scored_corrections
LEFT JOIN (
    SELECT earner_uuid, period, count(*) AS row_count, max(net) AS net_before
    FROM $scored_ledger GROUP BY ALL
) USING (earner_uuid, period)
WHERE stands
