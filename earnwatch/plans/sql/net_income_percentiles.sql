SELECT period, category_group, n AS total_earners,
       nets[(10 * n + 99) // 100] AS p10, nets[(25 * n + 99) // 100] AS p25,
       nets[(50 * n + 99) // 100] AS p50, nets[(75 * n + 99) // 100] AS p75,
       nets[(90 * n + 99) // 100] AS p90, nets[(99 * n + 99) // 100] AS p99,
       below / n AS share_below_threshold
FROM (
    SELECT period, category_group, count(*) AS n, count(*) FILTER (NOT mandatory) AS below,
           list(net ORDER BY net) AS nets
    FROM $scored_ledger
    WHERE valid AND net IS NOT NULL
    GROUP BY ALL
)
