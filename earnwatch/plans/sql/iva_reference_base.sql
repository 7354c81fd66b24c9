SELECT earner_uuid, iva_withheld, 0.08::DECIMAL(7, 6) AS iva_reference_rate, iva_reference_base
FROM $final_results
