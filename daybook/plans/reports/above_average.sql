-- week_sum minus a twelfth of quarter_sum, to four decimals, in exact whole-number arithmetic.
CAST(week_sum - CAST(sign(quarter_sum) * ((CAST(abs(quarter_sum) * 10000 AS HUGEINT) + 6) // 12)
                     AS DECIMAL(30, 0)) * 0.0001 AS DECIMAL(28, 4))
