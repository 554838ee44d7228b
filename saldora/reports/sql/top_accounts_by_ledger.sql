-- uses: turnover_all_movements
WITH monthly AS (
    SELECT date_trunc('month', on_date)::DATE AS month_start, account_rk,
           sum(debet_amount_rub + credit_amount_rub)::DECIMAL(23, 8) AS turnover_rub
    FROM turnover_all_movements GROUP BY ALL
), ledgers AS (
    SELECT account_rk, left(arg_max(account_number, data_actual_date), 5) AS ledger_account
    FROM md_account_d GROUP BY ALL
)
SELECT month_start, ledger_account,
       (row_number() OVER (ledger ORDER BY turnover_rub DESC, account_rk))::INTEGER AS rank_no,
       account_rk, turnover_rub, turnover_rub / sum(turnover_rub) OVER ledger AS turnover_share
FROM monthly JOIN ledgers USING (account_rk)
WHERE turnover_rub > 0
WINDOW ledger AS (PARTITION BY month_start, ledger_account)
QUALIFY rank_no <= 10
