WITH months AS (
    SELECT earner_uuid, period, first_day, bool_or(alert) AS alert
    FROM $scored_ledger WHERE valid AND earner_uuid IS NOT NULL GROUP BY ALL
),
alerts AS (
    SELECT *, row_number() OVER (PARTITION BY earner_uuid ORDER BY period) AS nth
    FROM months WHERE alert
)
SELECT earner_uuid,
       (SELECT count(*) FROM months WHERE earner_uuid = a.earner_uuid)::INTEGER AS active_months,
       max(b.nth)::INTEGER AS alert_months, min(a.period) AS first_alert,
       max(b.period) AS last_alert, max(b.nth - a.nth + 1)::INTEGER AS longest_run
FROM alerts AS a JOIN alerts AS b USING (earner_uuid)
WHERE b.nth - a.nth = date_diff('month', a.first_day, b.first_day)
GROUP BY a.earner_uuid
HAVING max(b.nth) >= 3
