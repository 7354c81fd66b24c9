-- The ledger after each step takes the name earnings_core for the next.
WITH delivered AS MATERIALIZED (
    SELECT * FROM $ledger_period_reload
    UNION ALL
    SELECT * FROM $ledger_load WHERE period IS DISTINCT FROM '2026-03'
),
closed AS MATERIALIZED (WITH earnings_core AS (FROM delivered) FROM $ledger_corrections_merge)
FROM (
    WITH earnings_core AS (FROM closed),
    results AS $scored_month,
    nearest AS (
        FROM results
        ORDER BY abs(net - 9582.47) NULLS FIRST, earner_uuid NULLS FIRST,
                 vehicle_category NULLS FIRST, net
        LIMIT 10
    ),
    totals AS (
        SELECT unnest(['raw', 'cleansed', 'vehicle', 'classification', 'mapping', 'iva', 'referrals',
                       'presumptive', 'tax_alerts', 'edge_cases']) AS report,
               unnest([(SELECT sum(gross_monthly_income) FROM closed), sum(wide_base), sum(net),
                       count(*), count(*), sum(net) FILTER (clean), sum(net) FILTER (referral_case),
                       sum(net) FILTER (NOT mandatory), sum(net) FILTER (alert),
                       (SELECT sum(net) FROM nearest)]) AS total
        FROM results
    )
    SELECT report, row_count, ifnull(total, 0) AS control_total, export_name
    FROM $report_bundle JOIN totals USING (report)
)
