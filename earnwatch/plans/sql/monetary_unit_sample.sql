SELECT earner_uuid, iva_total, running_total,
       (((running_total + 5000) * 100)::HUGEINT // 1000000
        - ((running_total - iva_total + 5000) * 100)::HUGEINT // 1000000)::BIGINT AS hits
FROM (
    SELECT earner_uuid, sum(iva_withheld) AS iva_total,
           sum(sum(iva_withheld)) OVER (ORDER BY earner_uuid) AS running_total
    FROM $scored_month
    WHERE earner_uuid IS NOT NULL AND iva_withheld > 0
    GROUP BY earner_uuid
)
WHERE hits > 0
