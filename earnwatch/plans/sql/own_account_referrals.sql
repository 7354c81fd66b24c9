WITH RECURSIVE shown AS (
    SELECT DISTINCT earner_uuid, identifier_type, identifier_value
    FROM account_identifiers WHERE identifier_type <> '' AND identifier_value <> ''
),
pairs AS (
    SELECT unnest([earner_uuid, linked_uuid]) AS one, unnest([linked_uuid, earner_uuid]) AS other
    FROM account_links WHERE earner_uuid <> linked_uuid
    UNION
    SELECT a.earner_uuid, b.earner_uuid
    FROM shown a JOIN shown b USING (identifier_type, identifier_value)
    WHERE a.earner_uuid <> b.earner_uuid
),
reach AS (
    SELECT one AS origin, one AS account FROM pairs
    UNION
    SELECT origin, other FROM reach JOIN pairs ON one = account WHERE origin < other
),
holders AS (
    SELECT *, count(*) OVER (PARTITION BY holder_uuid) AS accounts
    FROM (SELECT account, min(origin) AS holder_uuid FROM reach GROUP BY ALL)
)
SELECT referral_id, referrer_uuid, referred_uuid, bonus_period, bonus_amount, a.holder_uuid, a.accounts
FROM earner_referrals
JOIN holders a ON a.account = referrer_uuid
JOIN holders b ON b.account = referred_uuid
WHERE referrer_uuid <> referred_uuid AND a.holder_uuid = b.holder_uuid
