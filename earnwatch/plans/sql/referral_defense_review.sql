WITH rings AS MATERIALIZED $referral_rings,
records AS (
    SELECT referrer_uuid AS earner_uuid, bonus_period AS period, bonus_amount,
           referral_id IN (SELECT referral_id FROM $own_account_referrals)
               OR ifnull(a.ring_uuid = b.ring_uuid, false) AS is_tainted
    FROM earner_referrals
    LEFT JOIN rings a ON a.earner_uuid = referrer_uuid
    LEFT JOIN rings b ON b.earner_uuid = referred_uuid
    WHERE referrer_uuid <> referred_uuid
),
claims AS (
    SELECT earner_uuid, period, claimed,
           ifnull(sum(bonus_amount) FILTER (NOT is_tainted), 0) AS sound,
           ifnull(sum(bonus_amount) FILTER (is_tainted), 0) AS tainted,
           greatest(claimed - sound, 0) AS disallowed
    FROM $referral_bonus_support LEFT JOIN records USING (earner_uuid, period)
    GROUP BY earner_uuid, period, claimed
)
SELECT earner_uuid, period, claimed, sound, tainted, disallowed, max(net) AS defense_net,
       max(round((base + least(disallowed, referral_bonuses)::DECIMAL(24, 2)) * factor, 2))
           ::DECIMAL(20, 2) AS reviewed_net,
       reviewed_net < 9582.47 AS defense_holds
FROM claims JOIN $scored_ledger USING (earner_uuid, period)
WHERE referral_case
GROUP BY earner_uuid, period, claimed, sound, tainted, disallowed
