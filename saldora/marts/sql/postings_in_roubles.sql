-- uses: posting_legs
WITH terms AS (
    SELECT d.account_rk, d.oper_date, left(account_number, 5) AS ledger,
           if(currency_code IN ('643', '810'), 1, reduced_cource)::DECIMAL(14, 8) AS rate
    FROM (SELECT DISTINCT account_rk, oper_date FROM posting_legs) d
    ASOF JOIN md_account_d a ON a.account_rk = d.account_rk AND a.data_actual_date <= d.oper_date
    ASOF LEFT JOIN (SELECT * FROM md_exchange_rate_d WHERE reduced_cource IS NOT NULL) r
      ON r.currency_rk = a.currency_rk AND r.data_actual_date <= d.oper_date
)
SELECT p.* EXCLUDE (loaded_at), c.ledger AS credit_ledger, d.ledger AS debet_ledger,
       round(credit_amount * c.rate, 8)::DECIMAL(23, 8) AS credit_amount_rub,
       round(debet_amount * d.rate, 8)::DECIMAL(23, 8) AS debet_amount_rub
FROM ft_posting_f p
LEFT JOIN terms c ON c.account_rk = p.credit_account_rk AND c.oper_date = p.oper_date
LEFT JOIN terms d ON d.account_rk = p.debet_account_rk AND d.oper_date = p.oper_date
