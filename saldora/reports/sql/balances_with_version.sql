-- The month's balances, each with the newest typed account version that holds on its day.
-- uses: balance_period
SELECT * FROM balance_period JOIN md_account_d USING (account_rk)
WHERE on_date >= '2018-01-01' AND char_type IN ('А', 'П')
  AND on_date BETWEEN data_actual_date AND data_actual_end_date
QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY account_rk, on_date)
