SELECT earner_uuid, vehicle_category, vehicle_multiplier FROM $final_results
