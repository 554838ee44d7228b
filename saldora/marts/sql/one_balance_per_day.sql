-- Of an account's raw rows for a day, the one with the greatest closing, then opening.
SELECT * FROM rd_account_balance
WHERE account_rk IS NOT NULL AND effective_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_rk, effective_date
    ORDER BY account_out_sum DESC NULLS LAST, account_in_sum DESC NULLS LAST
) = 1
