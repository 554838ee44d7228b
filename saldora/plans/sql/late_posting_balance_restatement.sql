-- uses: balances_by_run
SELECT on_date, account_rk,
       closed.balance_out AS balance_before, restated.balance_out AS balance_after,
       closed.balance_out_rub AS balance_rub_before, restated.balance_out_rub AS balance_rub_after
FROM balances_by_run closed JOIN balances_by_run restated USING (on_date, account_rk)
WHERE closed.run = 'month as closed' AND restated.run = 'month'
  AND (balance_before IS DISTINCT FROM balance_after
       OR balance_rub_before IS DISTINCT FROM balance_rub_after)
