SELECT earner_uuid, net AS net_income_defense_position,
       round(implied, 2)::DECIMAL(20, 2) AS iva_reference_base,
       (SELECT count(*) FROM earnings_core WHERE earner_uuid = alerts.earner_uuid) AS ledger_rows
FROM $scored_month AS alerts
WHERE alert AND vehicle_category = 'B' AND net >= 5000
