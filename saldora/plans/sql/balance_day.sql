-- uses: balance_seed, turnover_period
WITH open_accounts AS (
    SELECT DISTINCT DATE '2018-01-01' AS on_date, account_rk, if(char_type = 'А', 1, -1) AS sign
    FROM md_account_d
    WHERE char_type IN ('А', 'П') AND on_date BETWEEN data_actual_date AND data_actual_end_date
)
SELECT a.on_date, a.account_rk,
       (coalesce(balance_out, 0)
           + coalesce(sign * (debet_amount - credit_amount), 0))::DECIMAL(23, 8) AS balance_out,
       (coalesce(balance_out_rub, 0)
           + coalesce(sign * (debet_amount_rub - credit_amount_rub), 0))::DECIMAL(23, 8)
           AS balance_out_rub
FROM open_accounts a
LEFT JOIN turnover_period USING (on_date, account_rk)
LEFT JOIN balance_seed USING (account_rk)
