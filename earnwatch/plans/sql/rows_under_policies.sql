-- Every dated ledger row under every policy, with nets, VAT base and alert by that policy.
SELECT *,
       CASE category_group WHEN 'A' THEN category_a_multiplier WHEN 'B' THEN category_b_multiplier
            WHEN 'C' THEN category_c_multiplier ELSE default_multiplier END AS its_factor,
       round(base * its_factor, 2)::DECIMAL(20, 2) AS its_net,
       round(wide_base * its_factor, 2)::DECIMAL(20, 2) AS its_wide_net,
       round(threshold::DECIMAL(20, 2) * presumptive_multiple * its_factor, 2)::DECIMAL(20, 2)
           AS its_flat_net,
       -- Whole cents and millionths keep the quotient exact.
       (iva_reference_rate * 1000000)::HUGEINT AS divisor,
       (iva_withheld::DECIMAL(28, 2) * 100000000)::HUGEINT * sign(divisor) AS dividend,
       (sign(dividend) * ((2 * abs(dividend) + abs(divisor)) // nullif(2 * abs(divisor), 0))
        )::DECIMAL(30, 0) * 0.01 AS its_iva_base,
       ifnull(divisor <> 0
              AND abs((its_net * 100)::HUGEINT * abs(divisor) - dividend) * 1000000
                  > (its_net * 100)::HUGEINT * abs(divisor)
                    * (tax_discrepancy_tolerance * 1000000)::HUGEINT, false) AS its_alert,
       ifnull(its_net >= threshold, false) AS its_mandatory,
       ifnull(its_wide_net >= threshold, false) AS its_wide_mandatory,
       its_flat_net >= threshold AS its_flat_mandatory
FROM (
    SELECT *, unnest((SELECT list(p) FROM policy_parameters AS p), recursive := true)
    FROM $scored_ledger
    WHERE valid
)
