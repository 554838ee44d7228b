-- uses: posting_legs
WITH pairs AS (
    SELECT on_date, account_rk, balance_out,
           lag(on_date) OVER by_day AS previous_date, lag(balance_out) OVER by_day AS previous
    FROM ft_balance_f
    WINDOW by_day AS (PARTITION BY account_rk ORDER BY on_date)
    QUALIFY previous_date IS NOT NULL
), moved AS (
    SELECT p.*, coalesce(sum(if(side = 'debet', amount, -amount)), 0) AS net_debit
    FROM pairs p
    LEFT JOIN posting_legs l
      ON l.account_rk = p.account_rk AND oper_date > previous_date AND oper_date <= on_date
    GROUP BY ALL
)
SELECT on_date, m.account_rk, previous_date,
       (previous + CASE char_type WHEN 'А' THEN net_debit WHEN 'П' THEN -net_debit END)
           ::DECIMAL(23, 8) AS expected_balance,
       (balance_out - expected_balance)::DECIMAL(23, 8) AS difference,
       CASE WHEN difference = 0 THEN 'ok' WHEN difference <> 0 THEN 'break' ELSE 'unchecked' END
           AS status
FROM moved m
ASOF LEFT JOIN md_account_d a ON a.account_rk = m.account_rk AND data_actual_date <= on_date
