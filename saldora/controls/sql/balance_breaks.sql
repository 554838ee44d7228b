WITH paired AS (
    SELECT account_rk, effective_date, account_in_sum,
           lag(effective_date) OVER by_day AS previous_date,
           lag(account_out_sum) OVER by_day AS previous_out_sum
    FROM (SELECT DISTINCT * FROM rd_account_balance)
    WHERE account_rk IS NOT NULL AND effective_date IS NOT NULL
    WINDOW by_day AS (
        PARTITION BY account_rk ORDER BY effective_date, account_out_sum, account_in_sum
    )
)
SELECT *, (account_in_sum - previous_out_sum)::DECIMAL(23, 8) AS difference,
       CASE effective_date - previous_date
           WHEN 0 THEN 'repeated_day' WHEN 1 THEN 'next_day' ELSE 'missing_days'
       END AS cause
FROM paired
WHERE account_in_sum <> previous_out_sum
