SELECT earner_uuid, period, correction_id, issued_at, vehicle_category,
       net AS net_income_defense_position, status AS imss_status_defense_position
FROM $scored_corrections
WHERE stands AND change_type = 'UPSERT'
