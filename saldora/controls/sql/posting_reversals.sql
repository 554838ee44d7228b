WITH candidates AS MATERIALIZED (
    SELECT * EXCLUDE (loaded_at), row_number() OVER () AS id
    FROM ft_posting_f
    WHERE credit_account_rk <> debet_account_rk AND credit_amount > 0 AND debet_amount > 0
), mirrors AS (
    SELECT b.*, max(a.oper_date) AS original_date, count(*) AS originals
    FROM candidates b
    JOIN candidates a
      ON b.credit_account_rk = a.debet_account_rk AND b.credit_amount = a.debet_amount
     AND b.debet_account_rk = a.credit_account_rk AND b.debet_amount = a.credit_amount
     AND b.oper_date - a.oper_date BETWEEN 0 AND 7
    GROUP BY ALL
)
SELECT * EXCLUDE (id) FROM mirrors
