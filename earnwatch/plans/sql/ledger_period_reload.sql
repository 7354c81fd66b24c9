WITH reissue AS (SELECT * FROM $ledger_load WHERE period = '2026-03')
SELECT * FROM earnings_core WHERE period IS DISTINCT FROM '2026-03' OR NOT EXISTS (FROM reissue)
UNION ALL
SELECT * FROM reissue
