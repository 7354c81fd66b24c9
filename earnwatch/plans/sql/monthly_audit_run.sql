-- The reports over the delivered rows, which take the ledger's name here.
WITH delivered AS MATERIALIZED $ledger_load,
earnings_core AS (SELECT * FROM delivered)
SELECT * FROM $report_bundle
