SELECT * FROM $report_cleansed
