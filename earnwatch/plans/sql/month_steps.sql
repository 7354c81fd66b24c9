-- Each earner's net in a month up to the audit and in the month before, where either exists.
SELECT earner_uuid, strftime(first_day, '%Y-%m') AS period, previous_net, net
FROM $earner_months
FULL JOIN (
    SELECT earner_uuid, (first_day + INTERVAL 1 MONTH)::DATE AS first_day, net AS previous_net
    FROM $earner_months
) USING (earner_uuid, first_day)
WHERE first_day <= DATE '2026-03-01'
