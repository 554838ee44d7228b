-- Of several reasons, the last in the alphabet is given.
-- uses: balance_seed, turnover_period
WITH reasons (account_rk, reason) AS (
    SELECT account_rk, 'several_openings' FROM balance_seed GROUP BY ALL HAVING count(*) > 1
    UNION ALL
    SELECT account_rk, 'several_turnover_rows' FROM turnover_period
    GROUP BY account_rk, on_date HAVING count(*) > 1
    UNION ALL
    SELECT account_rk, 'both_types' FROM md_account_d a JOIN md_account_d p USING (account_rk)
    WHERE a.char_type = 'А' AND p.char_type = 'П'
      AND greatest(a.data_actual_date, p.data_actual_date, DATE '2018-01-01')
          <= least(a.data_actual_end_date, p.data_actual_end_date, DATE '2018-01-31')
)
SELECT DATE '2018-01-01' AS from_date, account_rk, max(reason) AS reason
FROM reasons
GROUP BY account_rk
