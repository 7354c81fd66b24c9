SELECT cohort, months_elapsed, count(*) AS cohort_size,
       count(*) FILTER (wait <= months_elapsed) AS reached, reached / cohort_size AS reached_share
FROM (
    SELECT min(period) AS cohort,
           date_diff('month', min(first_day), min(first_day) FILTER (net >= 9582.47)) AS wait,
           unnest(range(date_diff('month', min(first_day), DATE '2026-04-01')))::INTEGER
               AS months_elapsed
    FROM $earner_months
    WHERE period <= '2026-03'
    GROUP BY earner_uuid
)
GROUP BY cohort, months_elapsed
