-- uses: balances_by_run
SELECT * EXCLUDE (run) FROM balances_by_run
WHERE run = 'month' OR run = 'two months' AND on_date >= '2018-02-01'
