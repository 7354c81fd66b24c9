SELECT earner_uuid, period, net AS net_income, n::INTEGER AS months_averaged,
       ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::DECIMAL(22, 0) * 0.01)::DECIMAL(20, 2)
           AS rolling_net,
       if(net >= 9582.47, 'MANDATORY_FULL_IMSS', 'INDEPENDENT_RT_ONLY') AS monthly_status,
       if(rolling_net >= 9582.47, 'MANDATORY_FULL_IMSS', 'INDEPENDENT_RT_ONLY') AS rolling_status
FROM (
    SELECT *, count(*) OVER recent AS n, sum((net * 100)::HUGEINT) OVER recent AS cents
    FROM $earner_months
    WINDOW recent AS (PARTITION BY earner_uuid ORDER BY first_day RANGE INTERVAL 2 MONTH PRECEDING)
)
