-- Turnover with all movements, and the rate applied to each row.
-- uses: posting_legs
WITH sums AS (
    SELECT oper_date AS on_date, account_rk,
           coalesce(sum(amount) FILTER (side = 'credit'), 0)::DECIMAL(23, 8) AS credit_amount,
           coalesce(sum(amount) FILTER (side = 'debet'), 0)::DECIMAL(23, 8) AS debet_amount
    FROM posting_legs
    WHERE account_rk IN (SELECT account_rk FROM md_account_d)
    GROUP BY ALL
), rated AS (
    SELECT sums.*, coalesce(r.reduced_cource, 1)::DECIMAL(14, 8) AS rate
    FROM sums
    LEFT JOIN md_account_d a
      ON a.account_rk = sums.account_rk
     AND on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    LEFT JOIN md_exchange_rate_d r
      ON r.currency_rk = a.currency_rk
     AND on_date BETWEEN r.data_actual_date AND coalesce(r.data_actual_end_date, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY on_date, sums.account_rk
        ORDER BY a.data_actual_date DESC, r.data_actual_date DESC
    ) = 1
)
SELECT on_date, account_rk,
       credit_amount, round(credit_amount * rate, 8)::DECIMAL(23, 8) AS credit_amount_rub,
       debet_amount, round(debet_amount * rate, 8)::DECIMAL(23, 8) AS debet_amount_rub, rate
FROM rated
