-- uses: one_balance_per_day
WITH calendar AS (
    SELECT account_rk,
           unnest(generate_series(min(effective_date), max(effective_date), INTERVAL 1 DAY))::DATE
               AS effective_date
    FROM one_balance_per_day GROUP BY account_rk
), days AS (
    SELECT *, kept.account_rk IS NULL AS is_filled,
           last_value(account_out_sum IGNORE NULLS)
               OVER (PARTITION BY account_rk ORDER BY effective_date) AS carried
    FROM calendar LEFT JOIN one_balance_per_day kept USING (account_rk, effective_date)
)
SELECT account_rk, effective_date, if(is_filled, carried, account_in_sum) AS account_in_sum,
       if(is_filled, carried, account_out_sum) AS account_out_sum, is_filled
FROM days
