-- uses: turnover_period
SELECT * FROM turnover_period WHERE on_date = '2018-01-09'
