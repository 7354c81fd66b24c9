SELECT make_timestamp(epoch_us(earned_at))::DATE AS earned_day,
       if(vehicle_category IN ('A', 'B', 'C'), vehicle_category, 'OTHER') AS category_group,
       count(*) AS entries,
       count(*) FILTER (posted_at > earned_at + INTERVAL 72 HOUR) AS late_entries,
       ifnull(sum(amount), 0) AS amount_total, ifnull(sum(iva_withheld), 0) AS iva_total,
       ifnull(sum(isr_withheld), 0) AS isr_total
FROM (SELECT DISTINCT * FROM payout_entries)
WHERE earned_at IS NOT NULL
GROUP BY ALL
