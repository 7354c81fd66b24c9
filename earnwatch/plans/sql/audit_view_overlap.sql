SELECT period, clean AS in_iva_clean, referral_case AS in_referral_defense,
       NOT mandatory AS in_presumptive_risk, alert AS in_tax_discrepancy, count(*) AS total_earners
FROM $scored_ledger
WHERE valid
GROUP BY ALL
