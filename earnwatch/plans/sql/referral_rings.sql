WITH RECURSIVE arrows AS (SELECT * FROM earner_referrals WHERE referrer_uuid <> referred_uuid),
reach AS (
    SELECT referrer_uuid AS origin, referred_uuid AS reached FROM arrows
    UNION
    SELECT origin, referred_uuid FROM reach JOIN arrows ON referrer_uuid = reached
),
mutual AS (SELECT origin, reached FROM reach INTERSECT SELECT reached, origin FROM reach)
SELECT origin AS earner_uuid, min(reached) AS ring_uuid, count(DISTINCT reached) AS ring_size,
       ifnull(sum(bonus_amount), 0) AS bonus_within_ring
FROM mutual LEFT JOIN arrows ON referrer_uuid = origin AND referred_uuid = reached
GROUP BY origin
