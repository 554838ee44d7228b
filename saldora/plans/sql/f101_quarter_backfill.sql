-- uses: form101_by_run
SELECT * EXCLUDE (run) FROM form101_by_run WHERE run = 'quarter'
