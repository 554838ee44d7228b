SELECT oper_date, count(*) AS row_count,
       coalesce(sum(credit_amount), 0)::DECIMAL(23, 8) AS credit_total,
       coalesce(sum(debet_amount), 0)::DECIMAL(23, 8) AS debet_total,
       2 * count(*) - count(credit_amount) - count(debet_amount) AS null_amounts
FROM ft_posting_f
GROUP BY oper_date
