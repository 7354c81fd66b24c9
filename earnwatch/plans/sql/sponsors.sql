-- The first earner to have referred each recruit.
SELECT referred_uuid AS recruit, first(referrer_uuid ORDER BY referred_at, referral_id) AS sponsor
FROM earner_referrals
WHERE referrer_uuid <> referred_uuid
GROUP BY ALL
