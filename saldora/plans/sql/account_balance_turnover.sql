SELECT account_rk, coalesce(currency_name, '-1') AS currency_name, department_rk,
       effective_date, account_in_sum, account_out_sum
FROM rd_account
LEFT JOIN dict_currency USING (currency_cd)
LEFT JOIN rd_account_balance USING (account_rk)
