-- uses: balance_period
WITH negative AS (
    SELECT *, lag(on_date) OVER (PARTITION BY account_rk ORDER BY on_date)
                  IS DISTINCT FROM on_date - 1 AS begins
    FROM balance_period WHERE balance_out < 0
), spells AS (
    SELECT *, max(on_date) FILTER (begins) OVER (PARTITION BY account_rk ORDER BY on_date)
                  AS from_date
    FROM negative
)
SELECT account_rk, from_date, max(on_date) AS to_date, count(*)::INTEGER AS day_count,
       min(balance_out) AS lowest_balance,
       first(on_date ORDER BY balance_out, on_date) AS lowest_date
FROM spells
GROUP BY ALL
