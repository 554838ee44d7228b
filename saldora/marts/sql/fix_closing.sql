-- uses: account_balance_turnover
WITH paired AS (
    SELECT *, lead(account_in_sum) OVER (
        PARTITION BY account_rk
        ORDER BY effective_date, account_out_sum, currency_name, department_rk, account_in_sum
    ) AS trusted
    FROM account_balance_turnover
)
SELECT * EXCLUDE (trusted)
       REPLACE (if(account_out_sum <> trusted, trusted, account_out_sum) AS account_out_sum)
FROM paired
