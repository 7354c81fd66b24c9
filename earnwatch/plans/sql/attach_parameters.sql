SELECT *,
       ifnull(MAP {'A': 0.52, 'B': 0.68, 'C': 0.97}[vehicle_category], 1.00)::DECIMAL(7, 6)
           AS vehicle_multiplier,
       9582.47::DECIMAL(18, 2) AS threshold,
       0.05::DECIMAL(7, 6) AS tax_discrepancy_tolerance,
       0.08::DECIMAL(7, 6) AS iva_reference_rate,
       38329.88::DECIMAL(26, 8) AS presumptive_base
FROM $period_filter
