WITH statements AS (
    SELECT DISTINCT * FROM $scored_ledger WHERE valid AND earner_uuid IS NOT NULL AND net IS NOT NULL
),
spans AS (
    SELECT earner_uuid, net, service_period_start AS first, service_period_end AS last,
           unnest(generate_series(date_trunc('month', first), last, INTERVAL 1 MONTH))::DATE AS opens
    FROM statements WHERE first <= last
),
booked AS (
    SELECT earner_uuid, period, 'stated' AS way, net FROM statements
    UNION ALL
    SELECT earner_uuid, ifnull(strftime(payout_date, '%Y-%m'), period), 'paid', net FROM statements
    UNION ALL
    SELECT earner_uuid, period, 'worked', net
    FROM statements WHERE (service_period_start <= service_period_end) IS NOT TRUE
    UNION ALL
    SELECT earner_uuid, strftime(opens, '%Y-%m'), 'worked',
           (sign(net) * (((abs(net) * 200)::HUGEINT
                          * (least(last, last_day(opens)) - greatest(first, opens) + 1)
                          + (last - first + 1)) // (2 * (last - first + 1))))::DECIMAL(22, 0) * 0.01
    FROM spans
)
SELECT earner_uuid, period, ifnull(sum(net) FILTER (way = 'stated'), 0) AS stated_net,
       ifnull(sum(net) FILTER (way = 'paid'), 0) AS paid_net,
       ifnull(sum(net) FILTER (way = 'worked'), 0) AS worked_net
FROM booked
GROUP BY earner_uuid, period
HAVING greatest(stated_net, paid_net, worked_net) >= 9582.47
   AND least(stated_net, paid_net, worked_net) < 9582.47
