-- The balance mart of each run that has a first and last day, rolled one day at a time.
-- uses: mart_runs, turnover_by_run, balance_seed
WITH RECURSIVE run_days AS (
    SELECT run, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS on_date
    FROM mart_runs
), open_days AS (
    SELECT DISTINCT run, on_date, account_rk, if(char_type = 'А', 1, -1) AS sign
    FROM run_days
    JOIN md_account_d ON on_date BETWEEN data_actual_date AND data_actual_end_date
    WHERE char_type IN ('А', 'П')
), steps AS MATERIALIZED (
    SELECT run, on_date, account_rk,
           coalesce(sign * (debet_amount - credit_amount), 0)::DECIMAL(23, 8) AS change,
           coalesce(sign * (debet_amount_rub - credit_amount_rub), 0)::DECIMAL(23, 8) AS change_rub
    FROM open_days LEFT JOIN turnover_by_run USING (run, on_date, account_rk)
    UNION ALL
    SELECT run, balance_seed.* FROM mart_runs JOIN balance_seed ON on_date = first_day - 1
), ambiguous AS (
    SELECT run, account_rk FROM steps GROUP BY run, account_rk, on_date HAVING count(*) > 1
    UNION
    SELECT run, account_rk FROM turnover_by_run
    GROUP BY run, account_rk, on_date HAVING count(*) > 1
), clear AS MATERIALIZED (
    SELECT * FROM steps ANTI JOIN ambiguous USING (run, account_rk)
), rolled (run, on_date, account_rk, balance_out, balance_out_rub) AS (
    SELECT today.*
    FROM clear today
    ANTI JOIN clear eve
      ON eve.run = today.run AND eve.account_rk = today.account_rk
     AND eve.on_date = today.on_date - 1
    UNION ALL
    SELECT today.run, today.on_date, today.account_rk,
           coalesce(balance_out, 0) + change, coalesce(balance_out_rub, 0) + change_rub
    FROM rolled eve
    JOIN clear today
      ON eve.run = today.run AND eve.account_rk = today.account_rk
     AND eve.on_date = today.on_date - 1
)
SELECT * FROM rolled
