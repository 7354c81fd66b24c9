SELECT case_list, earner_uuid, period, vehicle_category, net AS net_income_defense_position,
       iva_withheld
FROM (
    SELECT *, unnest([clean, referral_case, NOT mandatory, alert]) AS belongs,
           unnest(['iva_clean_sample', 'referral_defense', 'presumptive_risk', 'tax_discrepancy'])
               AS case_list
    FROM $scored_ledger
)
WHERE belongs
