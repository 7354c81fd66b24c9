SELECT earner_uuid, ledger_gross, entry_gross, ledger_iva, entry_iva,
       CASE WHEN entry_gross IS NULL THEN 'LEDGER_ONLY'
            WHEN ledger_gross IS NULL THEN 'ENTRIES_ONLY'
            WHEN ledger_gross <> entry_gross THEN 'GROSS_DIFFERS'
            WHEN abs(ledger_iva - entry_iva) > 1 THEN 'IVA_DIFFERS'
            ELSE 'MATCHED' END AS outcome
FROM (
    SELECT earner_uuid, sum(ifnull(gross_monthly_income, 0)) AS ledger_gross,
           sum(ifnull(iva_withheld, 0)) AS ledger_iva
    FROM $scored_month GROUP BY ALL
)
FULL JOIN (
    SELECT earner_uuid, sum(ifnull(amount, 0)) AS entry_gross,
           sum(ifnull(iva_withheld, 0)) AS entry_iva
    FROM (SELECT DISTINCT * FROM payout_entries)
    WHERE strftime(make_timestamp(epoch_us(earned_at)), '%Y-%m') = '2026-03'
    GROUP BY ALL
) USING (earner_uuid)
WHERE earner_uuid IS NOT NULL
