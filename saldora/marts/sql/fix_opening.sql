-- uses: account_balance_turnover
WITH paired AS (
    SELECT *, lag(account_out_sum) OVER (
        PARTITION BY account_rk
        ORDER BY effective_date, account_out_sum, currency_name, department_rk, account_in_sum
    ) AS trusted
    FROM account_balance_turnover
)
SELECT * EXCLUDE (trusted)
       REPLACE (if(account_in_sum <> trusted, trusted, account_in_sum) AS account_in_sum)
FROM paired
