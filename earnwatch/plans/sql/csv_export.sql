SELECT * FROM $final_results
