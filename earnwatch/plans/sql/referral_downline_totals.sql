SELECT above AS earner_uuid, count(*) FILTER (steps = 1) AS direct_recruits,
       count(*) AS downline_size, max(steps)::INTEGER AS downline_depth,
       ifnull(sum(bonuses), 0) AS downline_bonuses
FROM $uplines
LEFT JOIN (
    SELECT earner_uuid AS recruit, sum(referral_bonuses) AS bonuses FROM $scored_month GROUP BY ALL
) USING (recruit)
GROUP BY above
