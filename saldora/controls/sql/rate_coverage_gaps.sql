-- uses: posting_legs
WITH currencies AS (
    SELECT account_rk, oper_date, currency_rk, currency_code
    FROM (SELECT DISTINCT account_rk, oper_date FROM posting_legs)
    JOIN md_account_d USING (account_rk)
    WHERE oper_date BETWEEN data_actual_date AND data_actual_end_date
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY account_rk, oper_date)
), volumes AS (
    SELECT oper_date, currency_rk, count(*) AS legs,
           coalesce(sum(amount), 0)::DECIMAL(23, 8) AS amount
    FROM posting_legs JOIN currencies USING (account_rk, oper_date)
    WHERE currency_code NOT IN ('643', '810')
    GROUP BY ALL
), covered AS (
    SELECT v.*, count(r.currency_rk) AS rate_versions, count(reduced_cource) AS rates
    FROM volumes v
    LEFT JOIN md_exchange_rate_d r
      ON r.currency_rk = v.currency_rk
     AND oper_date BETWEEN data_actual_date AND coalesce(data_actual_end_date - 1, 'infinity')
    GROUP BY ALL
)
SELECT oper_date, currency_rk,
       CASE rate_versions WHEN 0 THEN 'missing' WHEN 1 THEN 'null_rate' ELSE 'overlap' END
           AS problem,
       rate_versions, legs, amount
FROM covered
WHERE NOT (rate_versions = 1 AND rates = 1)
