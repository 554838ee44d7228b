-- uses: posting_legs
WITH fates AS (
    SELECT *, CASE
        WHEN account_rk NOT IN (SELECT account_rk FROM md_account_d) THEN 'unknown_account'
        WHEN amount IS NULL THEN 'no_amount'
        WHEN count(amount) OVER (PARTITION BY account_rk, oper_date)
             = count(amount) OVER (PARTITION BY account_rk, oper_date, side) THEN 'one_sided'
        ELSE 'counted'
    END AS fate
    FROM posting_legs
)
SELECT oper_date, side, fate, count(*) AS legs, count(DISTINCT account_rk) AS accounts,
       coalesce(sum(amount), 0)::DECIMAL(23, 8) AS amount
FROM fates
GROUP BY ALL
