SELECT policy_id, policy_name,
       count(*) FILTER (its_mandatory) AS mandatory_defense,
       count(*) FILTER (its_wide_mandatory) AS mandatory_conservative,
       count(*) FILTER (its_flat_mandatory) AS mandatory_presumptive,
       count(*) FILTER (its_alert) AS tax_alerts,
       count(*) FILTER (its_mandatory > mandatory) AS newly_mandatory,
       count(*) FILTER (its_mandatory < mandatory) AS newly_independent
FROM policy_parameters
LEFT JOIN (FROM $rows_under_policies WHERE period = '2026-03') USING (policy_id, policy_name)
GROUP BY ALL
