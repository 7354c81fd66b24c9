SELECT earner_uuid, period, case_rows, claimed, ifnull(sum(bonus_amount), 0) AS recorded,
       count(DISTINCT referred_uuid) AS recruits, greatest(claimed - recorded, 0) AS unsupported
FROM (
    SELECT earner_uuid, period, count(*) FILTER (referral_case) AS case_rows,
           sum(referral_bonuses) AS claimed
    FROM (SELECT DISTINCT * FROM $scored_ledger)
    WHERE valid AND earner_uuid IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (FROM earner_referrals WHERE referred_uuid <> referrer_uuid)
    ON referrer_uuid = earner_uuid AND bonus_period = period
WHERE case_rows > 0
GROUP BY earner_uuid, period, case_rows, claimed
