WITH merged AS MATERIALIZED $ledger_corrections_merge
SELECT period,
       count(*) FILTER (filed) AS filed_rows,
       count(*) FILTER (filed AND mandatory) AS filed_mandatory,
       sum(if(filed AND mandatory, net, 0)) AS filed_covered_net,
       count(*) FILTER (NOT filed) AS restated_rows,
       count(*) FILTER (NOT filed AND mandatory) AS restated_mandatory,
       sum(if(NOT filed AND mandatory, net, 0)) AS restated_covered_net
FROM (
    SELECT *, true AS filed FROM $scored_ledger
    UNION ALL
    (WITH earnings_core AS (SELECT * FROM merged) SELECT *, false FROM $scored_ledger)
)
WHERE valid
GROUP BY period
