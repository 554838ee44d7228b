-- uses: one_balance_per_day
WITH paired AS (
    SELECT *, lag(account_out_sum) OVER (PARTITION BY account_rk ORDER BY effective_date) AS trusted
    FROM one_balance_per_day
)
SELECT account_rk, effective_date,
       if(account_in_sum <> trusted, trusted, account_in_sum) AS account_in_sum, account_out_sum,
       coalesce(paired.account_in_sum <> trusted, false) AS corrected
FROM paired
