-- uses: turnover_all_movements
WITH accounts AS (
    SELECT account_rk, left(account_number, 5) AS ledger_account, char_type, currency_code
    FROM md_account_d
    WHERE data_actual_date <= '2018-01-31' AND data_actual_end_date >= '2018-01-01'
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY account_rk)
), rates AS (
    SELECT currency_rk, reduced_cource FROM md_exchange_rate_d
    WHERE DATE '2017-12-31' BETWEEN data_actual_date AND coalesce(data_actual_end_date, 'infinity')
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY currency_rk)
), openings AS (
    SELECT account_rk,
           round(balance_out * coalesce(reduced_cource, 1)::DECIMAL(14, 8), 8) AS opening
    FROM ft_balance_f LEFT JOIN rates USING (currency_rk)
    WHERE on_date = '2017-12-31'
), moved AS (
    SELECT account_rk, sum(debet_amount_rub) AS debit, sum(credit_amount_rub) AS credit
    FROM turnover_all_movements WHERE on_date BETWEEN '2018-01-01' AND '2018-01-31' GROUP BY ALL
)
SELECT accounts.*, coalesce(opening, 0)::DECIMAL(23, 8) AS opening_rub,
       coalesce(debit, 0)::DECIMAL(23, 8) AS debet_rub,
       coalesce(credit, 0)::DECIMAL(23, 8) AS credit_rub,
       (opening_rub + if(char_type = 'А', 1, -1) * (debet_rub - credit_rub))::DECIMAL(23, 8)
           AS closing_rub
FROM accounts LEFT JOIN openings USING (account_rk) LEFT JOIN moved USING (account_rk)
WHERE char_type IN ('А', 'П')
