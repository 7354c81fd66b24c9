SELECT *
FROM (
    SELECT earner_uuid, count(*) FILTER (referral_case) AS referral_cases,
           count(*) FILTER (alert) AS tax_alerts
    FROM $scored_month WHERE referral_case OR alert GROUP BY ALL
)
JOIN (
    SELECT earner_uuid,
           list(struct_pack(period, row_count, highest_net, alert_rows) ORDER BY period) AS history
    FROM (
        SELECT earner_uuid, period, count(*) AS row_count, max(net) AS highest_net,
               count(*) FILTER (alert) AS alert_rows
        FROM $scored_ledger WHERE valid GROUP BY ALL
    )
    GROUP BY earner_uuid
) USING (earner_uuid)
