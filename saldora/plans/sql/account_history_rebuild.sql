WITH cuts AS (
    SELECT DISTINCT account_rk, unnest([data_actual_date, data_actual_end_date + 1]) AS first_day
    FROM md_account_d
), pieces AS (
    SELECT *, lead(first_day) OVER (PARTITION BY account_rk ORDER BY first_day) - 1 AS last_day
    FROM cuts
), states AS (
    SELECT pieces.*, account_number, char_type, currency_rk, currency_code
    FROM pieces JOIN md_account_d USING (account_rk)
    WHERE first_day BETWEEN data_actual_date AND data_actual_end_date
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY account_rk, first_day)
), runs AS (
    SELECT *, last_day - (sum(last_day - first_day + 1) OVER (
        PARTITION BY account_rk, account_number, char_type, currency_rk, currency_code
        ORDER BY first_day
    ))::INTEGER AS run
    FROM states
)
SELECT min(first_day) AS data_actual_date, max(last_day) AS data_actual_end_date,
       account_rk, account_number, char_type, currency_rk, currency_code
FROM runs
GROUP BY account_rk, account_number, char_type, currency_rk, currency_code, run
