SELECT earner_uuid, count(*) AS rows_estimate, (sum(count(*)) OVER ())::BIGINT AS ledger_rows
FROM earnings_core
WHERE earner_uuid IS NOT NULL
GROUP BY earner_uuid
QUALIFY rows_estimate > 0.002 * ledger_rows
