WITH months AS (
    SELECT period, first_day, count(*) AS total_earners,
           count(*) FILTER (mandatory) AS mandatory_defense,
           count(*) FILTER (wide_mandatory) AS mandatory_conservative,
           count(*) FILTER (referral_case) AS referral_cases, count(*) FILTER (alert) AS tax_alerts
    FROM $scored_ledger WHERE valid GROUP BY ALL
)
SELECT later.* EXCLUDE (first_day),
       later.mandatory_defense / later.total_earners AS mandatory_share,
       later.mandatory_defense - earlier.mandatory_defense AS mandatory_change
FROM months AS later
LEFT JOIN months AS earlier ON earlier.first_day + INTERVAL 1 MONTH = later.first_day
