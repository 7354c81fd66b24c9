SELECT category_group, stage_no,
       ['gross', 'tips', 'cash', 'referrals', 'vehicle'][stage_no] AS stage,
       sum(incomes[stage_no]) AS income_total,
       count(*) FILTER (incomes[stage_no] >= 9582.47) AS rows_reaching,
       count(*) FILTER (incomes[stage_no] < 9582.47 AND incomes[stage_no - 1] >= 9582.47)
           AS rows_dropped,
       count(*) FILTER (incomes[stage_no] >= 9582.47 AND incomes[stage_no - 1] < 9582.47)
           AS rows_lifted
FROM (
    SELECT category_group, unnest([1, 2, 3, 4, 5]) AS stage_no,
           [gross_monthly_income, wide_base + ifnull(cash_collections_adjustment, 0), wide_base,
            base, net] AS incomes
    FROM $scored_month
    WHERE gross_monthly_income IS NOT NULL
)
GROUP BY ALL
