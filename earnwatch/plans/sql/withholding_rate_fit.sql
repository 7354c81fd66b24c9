SELECT period, category_group, tax, count(*) AS fitted_rows,
       sum(x * y) / nullif(sum(x * x), 0) AS rate,
       sum(x * y) ** 2 / nullif(sum(x * x) * sum(y * y), 0) AS r_squared
FROM (
    SELECT period, category_group, net::DOUBLE AS x, unnest(['IVA', 'ISR']) AS tax,
           unnest([iva_withheld, isr_withheld])::DOUBLE AS y
    FROM $scored_ledger WHERE valid
)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY ALL
