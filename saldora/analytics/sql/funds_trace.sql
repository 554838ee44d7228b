WITH RECURSIVE payments AS (
    SELECT DISTINCT debet_account_rk AS payer, credit_account_rk AS payee, oper_date
    FROM ft_posting_f WHERE debet_amount > 0
), chains (account_rk, hops, arrival) AS (
    SELECT payee, 1, oper_date FROM payments
    WHERE payer NOT IN (SELECT account_rk FROM md_account_d)
    UNION
    SELECT payee, hops + 1, oper_date
    FROM chains JOIN payments ON payer = account_rk AND oper_date >= arrival
    WHERE hops < 5
)
SELECT account_rk, min(hops) AS hops, min(arrival) AS earliest_date
FROM chains
WHERE account_rk IN (SELECT account_rk FROM md_account_d)
GROUP BY account_rk
