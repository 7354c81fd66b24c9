SELECT earner_uuid, '2026-03' AS period, * EXCLUDE (earner_uuid),
       'PRESUMPTIVE_OVERCLASSIFICATION_RISK' AS presumptive_risk_flag
FROM $report_presumptive
