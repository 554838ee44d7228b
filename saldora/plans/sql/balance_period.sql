-- uses: balances_by_run
SELECT * EXCLUDE (run) FROM balances_by_run WHERE run = 'month'
