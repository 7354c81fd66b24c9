SELECT period, category_group, band, (9582.47 + 250 * band)::DECIMAL(20, 2) AS band_start,
       count(*) AS total_earners,
       count(*) / sum(count(*)) OVER (PARTITION BY period, category_group) AS share
FROM (
    SELECT *, ((net - 9582.47) * 100)::BIGINT AS cents,
           cents // 25000 - (cents % 25000 < 0)::INTEGER AS band
    FROM $scored_ledger
    WHERE valid AND net IS NOT NULL
)
GROUP BY period, category_group, band
