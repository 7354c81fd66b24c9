-- The least mandatory income is found by trying the cents around threshold / multiplier.
SELECT earner_uuid, vehicle_category, gross_monthly_income, net AS net_income_defense_position,
       status AS imss_status_defense_position,
       (tipping - base - if(mandatory, 0.01, 0))::DECIMAL(20, 2) AS gross_change_to_flip
FROM $scored_month
JOIN (
    SELECT factor, min(cents * 0.01) FILTER (round(cents * 0.01 * factor, 2) >= 9582.47) AS tipping
    FROM (
        SELECT factor, (958247 / factor)::BIGINT + unnest(range(-9, 10)) AS cents
        FROM (SELECT DISTINCT factor FROM $scored_month)
    )
    GROUP BY factor
) USING (factor)
WHERE gross_monthly_income IS NOT NULL
