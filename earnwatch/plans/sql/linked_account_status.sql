WITH RECURSIVE pairs AS (
    SELECT unnest([earner_uuid, linked_uuid]) AS one, unnest([linked_uuid, earner_uuid]) AS other
    FROM account_links WHERE earner_uuid <> linked_uuid
),
reach AS (
    SELECT one AS origin, one AS account FROM pairs
    UNION
    SELECT origin, other FROM reach JOIN pairs ON one = account WHERE origin < other
)
SELECT holder_uuid, count(*) AS accounts, count(net) AS active_accounts, max(net) AS highest_net,
       sum(net) AS combined_net,
       ifnull(sum(net) >= 9582.47 AND max(net) < 9582.47, false) AS hidden_mandatory
FROM (SELECT account AS earner_uuid, min(origin) AS holder_uuid FROM reach GROUP BY ALL)
LEFT JOIN (FROM $earner_months WHERE period = '2026-03') USING (earner_uuid)
GROUP BY holder_uuid
