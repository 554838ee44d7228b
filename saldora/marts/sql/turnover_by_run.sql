-- The turnover mart of each run.
-- uses: posting_legs, mart_runs
WITH sums AS (
    SELECT run, oper_date AS on_date, account_rk,
           (sum(amount) FILTER (side = 'credit'))::DECIMAL(23, 8) AS credit_amount,
           (sum(amount) FILTER (side = 'debet'))::DECIMAL(23, 8) AS debet_amount
    FROM posting_legs
    JOIN mart_runs
      ON (first_day IS NULL OR oper_date BETWEEN first_day AND last_day)
     AND (cut_off IS NULL OR loaded_at < cut_off)
    WHERE account_rk IN (SELECT account_rk FROM md_account_d)
    GROUP BY ALL
), rated AS (
    SELECT sums.*, coalesce(r.reduced_cource, 1)::DECIMAL(14, 8) AS rate
    FROM sums
    LEFT JOIN md_account_d a
      ON a.account_rk = sums.account_rk
     AND on_date BETWEEN a.data_actual_date AND a.data_actual_end_date - 1
    LEFT JOIN md_exchange_rate_d r
      ON r.currency_rk = a.currency_rk
     AND on_date BETWEEN r.data_actual_date AND coalesce(r.data_actual_end_date - 1, 'infinity')
    WHERE credit_amount + debet_amount IS NOT NULL
)
SELECT run, on_date, account_rk,
       credit_amount, round(credit_amount * rate, 8)::DECIMAL(23, 8) AS credit_amount_rub,
       debet_amount, round(debet_amount * rate, 8)::DECIMAL(23, 8) AS debet_amount_rub
FROM rated
