SELECT earner_uuid, period, net AS net_income, median_net,
       list_sort(list(abs(net - median_net)) OVER earner)[middle]::DECIMAL(20, 2)
           AS median_deviation,
       (net >= 9582.47) <> (median_net >= 9582.47) AS crosses_threshold
FROM (
    SELECT *, (count(*) OVER months + 1) // 2 AS middle,
           list_sort(list(net) OVER months)[middle] AS median_net
    FROM $earner_months
    WINDOW months AS (PARTITION BY earner_uuid)
    QUALIFY count(*) OVER months >= 6
)
WINDOW earner AS (PARTITION BY earner_uuid)
QUALIFY abs(net - median_net) > 5 * median_deviation
