SELECT level::DECIMAL(18, 2) AS threshold,
       count(*) FILTER (net >= level) AS mandatory_defense,
       count(*) FILTER (wide_net >= level) AS mandatory_conservative,
       count(*) FILTER (wide_net >= level AND net < level) AS referral_cases,
       ifnull(sum(net) FILTER (net >= level), 0) AS covered_net_total
FROM generate_series(5000, 15000, 10) AS levels(level)
LEFT JOIN $scored_month ON greatest(net, wide_net) >= level
GROUP BY level
