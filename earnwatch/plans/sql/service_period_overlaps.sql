WITH statements AS (
    SELECT DISTINCT * FROM earnings_core
    WHERE earner_uuid IS NOT NULL AND service_period_start <= service_period_end
),
days AS (
    SELECT earner_uuid, day, count(*) AS covering
    FROM (
        SELECT earner_uuid,
               unnest(generate_series(service_period_start, service_period_end,
                                      INTERVAL 1 DAY))::DATE AS day
        FROM statements
    )
    GROUP BY ALL
)
SELECT earner_uuid,
       (SELECT count(*) FROM statements WHERE earner_uuid = days.earner_uuid) AS statements,
       count(*) AS covered_days, count(*) FILTER (covering > 1) AS overlap_days,
       min(day) FILTER (covering > 1) AS first_overlap, max(covering) AS peak_statements
FROM days
GROUP BY earner_uuid
HAVING max(covering) > 1
