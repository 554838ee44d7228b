-- uses: turnover_by_run
SELECT * EXCLUDE (run) FROM turnover_by_run WHERE run = 'month'
