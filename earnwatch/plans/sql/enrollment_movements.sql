SELECT earner_uuid, period, if(net >= 9582.47, 'ENROLL', 'WITHDRAW') AS movement, previous_net,
       net AS net_income
FROM $month_steps
WHERE ifnull(net >= 9582.47, false) <> ifnull(previous_net >= 9582.47, false)
