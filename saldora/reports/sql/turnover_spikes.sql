WITH days AS (
    SELECT debet_account_rk AS account_rk, oper_date,
           sum(debet_amount)::DECIMAL(23, 8) AS debet_amount
    FROM ft_posting_f WHERE debet_amount > 0 GROUP BY ALL
), compared AS (
    SELECT d.*, count(*) AS prior_days, sum(p.debet_amount)::DECIMAL(23, 8) AS prior_amount
    FROM days d
    JOIN days p ON p.account_rk = d.account_rk AND d.oper_date - p.oper_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT * FROM compared WHERE prior_days >= 5 AND debet_amount * prior_days > 5 * prior_amount
