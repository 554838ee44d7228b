-- Form 101 for each month of each run.
-- uses: mart_runs, turnover_by_run, balances_by_run
WITH run_months AS (
    SELECT run, unnest(generate_series(first_day, last_day, INTERVAL 1 MONTH))::DATE AS from_date
    FROM mart_runs
), members AS (
    SELECT run, from_date, account_rk, ledger_account::VARCHAR AS ledger, chapter, char_type,
           currency_code IN ('643', '810') AS domestic
    FROM run_months
    JOIN md_account_d
      ON data_actual_date <= last_day(from_date) AND data_actual_end_date >= from_date
    JOIN md_ledger_account_s ON ledger_account::VARCHAR = left(account_number, 5)
), amounts (run, from_date, account_rk, measure, amount) AS (
    SELECT run, on_date + 1, account_rk, 'in', balance_out_rub FROM balances_by_run
    UNION ALL
    SELECT run, date_trunc('month', on_date)::DATE, account_rk, 'out', balance_out_rub
    FROM balances_by_run WHERE on_date = last_day(on_date)
    UNION ALL
    SELECT run, date_trunc('month', on_date)::DATE, account_rk,
           unnest(['deb', 'cre']), unnest([debet_amount_rub, credit_amount_rub])
    FROM turnover_by_run
), cells AS MATERIALIZED (
    SELECT run, from_date, ledger, measure,
           if(measure = 'in', chapter, NULL) AS row_chapter,
           if(measure = 'in', char_type, NULL) AS row_type,
           [sum(if(domestic, amount, 0)), sum(if(domestic, 0, amount)), sum(amount)]
               ::DECIMAL(23, 8)[] AS sums
    FROM members JOIN amounts USING (run, from_date, account_rk)
    GROUP BY ALL
), openings AS (
    SELECT * FROM cells WHERE measure = 'in'
), per_ledger AS (
    SELECT run, from_date, ledger,
           first(sums) FILTER (measure = 'deb') AS debit,
           first(sums) FILTER (measure = 'cre') AS credit,
           first(sums) FILTER (measure = 'out') AS closing
    FROM cells GROUP BY ALL
), unopened AS (
    SELECT * FROM per_ledger ANTI JOIN openings USING (run, from_date, ledger)
), report AS (
    SELECT run, from_date, row_chapter, ledger, row_type, sums AS opening, debit, credit, closing
    FROM openings JOIN per_ledger USING (run, from_date, ledger)
    UNION ALL BY NAME
    SELECT run, from_date, debit, credit FROM unopened WHERE debit IS NOT NULL
    UNION ALL BY NAME
    SELECT run, from_date, closing FROM unopened WHERE closing IS NOT NULL
)
SELECT run, from_date, last_day(from_date) AS to_date,
       row_chapter AS chapter, ledger AS ledger_account, row_type AS characteristic,
       opening[1] AS balance_in_rub, opening[2] AS balance_in_val, opening[3] AS balance_in_total,
       coalesce(debit[1], 0) AS turn_deb_rub,
       coalesce(debit[2], 0) AS turn_deb_val,
       coalesce(debit[3], 0) AS turn_deb_total,
       coalesce(credit[1], 0) AS turn_cre_rub,
       coalesce(credit[2], 0) AS turn_cre_val,
       coalesce(credit[3], 0) AS turn_cre_total,
       coalesce(closing[1], 0) AS balance_out_rub,
       coalesce(closing[2], 0) AS balance_out_val,
       coalesce(closing[3], 0) AS balance_out_total
FROM report
