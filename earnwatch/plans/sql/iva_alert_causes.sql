SELECT earner_uuid, vehicle_category, net AS net_income_defense_position, iva_withheld,
       CASE WHEN net < 0 THEN 'NEGATIVE_NET'
            WHEN iva_withheld = 0 THEN 'NOTHING_WITHHELD'
            WHEN fits[1] THEN 'REFERRALS_TAXED'
            WHEN fits[2] THEN 'GROSS_TAXED'
            WHEN fits[3] THEN 'NO_VEHICLE_EXCLUSION'
            WHEN fits[4] OR fits[5] OR fits[6] THEN 'OTHER_CATEGORY'
            ELSE 'UNEXPLAINED' END AS cause
FROM (
    SELECT *, list_transform(
        [wide_net, gross_monthly_income::DECIMAL(24, 2) * factor, base,
         base * 0.52, base * 0.68, base * 0.97],
        lambda other: abs(round(other, 2) - implied) <= 0.05 * round(other, 2)) AS fits
    FROM $scored_month
    WHERE alert
)
