-- The scored rows of the month under audit.
SELECT * FROM $scored_ledger WHERE period = '2026-03'
