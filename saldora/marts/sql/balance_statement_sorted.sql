-- uses: account_balance_turnover
SELECT row_number() OVER (
           ORDER BY account_rk, effective_date,
                    account_out_sum, currency_name, department_rk, account_in_sum
       ) AS row_no, *
FROM account_balance_turnover
