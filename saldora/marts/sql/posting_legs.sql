-- The credit leg and the debit leg of every posting.
SELECT oper_date, loaded_at, 'credit' AS side, credit_account_rk AS account_rk,
       credit_amount AS amount
FROM ft_posting_f
UNION ALL
SELECT oper_date, loaded_at, 'debet', debet_account_rk, debet_amount
FROM ft_posting_f
