SELECT earner_uuid, '2026-03' AS period, * EXCLUDE (earner_uuid) FROM $report_iva_clean
