-- uses: turnover_period, balance_period, f101_report
WITH written (step, proc_name, on_date) AS (
    SELECT 1, 'ds.fill_account_turnover_f', on_date FROM turnover_period
    UNION ALL
    SELECT 2, if(on_date = '2017-12-31', 'ds.fill_account_balance_2017_12_31_f',
                 'ds.fill_account_balance_f'), on_date
    FROM balance_period
    UNION ALL
    SELECT 3, 'dm.fill_f101_round_f', to_date + 1 FROM f101_report
)
SELECT proc_name, on_date, count(*) AS row_count,
       row_number() OVER (ORDER BY step DESC, on_date DESC) AS recency
FROM written
GROUP BY step, proc_name, on_date
