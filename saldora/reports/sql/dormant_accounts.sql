-- uses: posting_legs
WITH quiet AS (
    SELECT account_rk FROM md_account_d
    WHERE DATE '2018-03-31' BETWEEN data_actual_date AND data_actual_end_date
    EXCEPT
    SELECT account_rk FROM posting_legs WHERE oper_date BETWEEN '2018-03-02' AND '2018-03-31'
), last_postings AS (
    SELECT account_rk, max(oper_date) AS last_posting_date
    FROM posting_legs WHERE oper_date < '2018-03-02' GROUP BY ALL
), last_snapshots AS (
    SELECT account_rk, balance_out FROM ft_balance_f WHERE on_date <= '2018-03-31'
    QUALIFY on_date = max(on_date) OVER (PARTITION BY account_rk)
)
SELECT account_rk, last_posting_date,
       (DATE '2018-03-31' - last_posting_date)::INTEGER AS idle_days, balance_out
FROM quiet LEFT JOIN last_postings USING (account_rk) LEFT JOIN last_snapshots USING (account_rk)
