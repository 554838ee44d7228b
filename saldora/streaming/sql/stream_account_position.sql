-- uses: posting_legs
WITH moved AS (
    SELECT account_rk, count(*) AS legs, max(oper_date) AS last_oper_date,
           coalesce(sum(amount) FILTER (side = 'credit'), 0)::DECIMAL(23, 8) AS credit_amount,
           coalesce(sum(amount) FILTER (side = 'debet'), 0)::DECIMAL(23, 8) AS debet_amount
    FROM posting_legs WHERE oper_date > '2017-12-31' GROUP BY ALL
), signs AS (
    SELECT account_rk,
           CASE arg_max(char_type, data_actual_date) WHEN 'А' THEN 1 WHEN 'П' THEN -1 END AS sign
    FROM md_account_d GROUP BY ALL
)
SELECT moved.*,
       (coalesce(balance_out, 0) + sign * (debet_amount - credit_amount))::DECIMAL(23, 8) AS balance
FROM moved
LEFT JOIN signs USING (account_rk)
LEFT JOIN (SELECT * FROM ft_balance_f WHERE on_date = '2017-12-31') USING (account_rk)
